"""Corpus preprocessing for LLM training: cleaning, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

* A report returns ``doc_id`` and its own columns, one row per input row. A filter returns the input
  columns unchanged. Extra input columns therefore never cause name collisions.
* Rows with the same id and text are duplicates of one document; rows that share only the id are
  distinct documents. A null id is treated like any other id.
* An empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
