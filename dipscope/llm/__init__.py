"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` and share these conventions:

* Null text is treated as an empty string, and empty input produces empty output.
* Row-wise operators return a result for every row, regardless of its ``doc_id``.
  Operators that reference documents by id first apply ``documents.deduplicate_documents``.
* An output column overwrites any input column of the same name. Other input columns never
  affect the result, regardless of their names.

Nothing else in the library imports this package.
"""
