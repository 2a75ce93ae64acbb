"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, *posts* is a DataFrame with a unique, non-null, orderable
``id`` and an array column ``tokens``. Additional columns are passed through unchanged.
"""
