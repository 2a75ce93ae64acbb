import pytest

from tests.frames import table


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a ``(doc_id, text)`` DataFrame from a dict, or from a list using indices as ids."""

    def make_documents(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return table(spark, list(rows), "doc_id bigint, text string")

    return make_documents
