"""Text corpus preparation for language model training. No other part of the library depends on it.

Document operators follow these conventions; see their docstrings for specifics:

- The id and text are read from ``id_column`` and ``text_column``, so other columns may have any
  name. The output id column is named ``doc_id``.
- Null text is treated as an empty string, and input text is never truncated.
- Rows with a null id are dropped from any result keyed by id.
- An empty input produces an empty result with the usual schema.
"""
