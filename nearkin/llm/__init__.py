"""Operators that turn a web corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and ``html``.
Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as empty, and text is never truncated.
- The id is the primary key. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
  maximum text value.
- Extra columns are ignored regardless of their names; operators that filter or rewrite rows pass them through.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
