"""Prepare a text corpus for language model training: extract, filter, deduplicate, tokenize.

Every operator takes and returns a DataFrame. Unless documented otherwise, it follows these rules:

- Each input row produces one output row, so empty input produces empty output.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
- Ids are integers. Where order matters, ids are sorted ascending with nulls last.
- A document is identified by its id and text. Rows that match on both are one document and get the
  same result; rows that share only the id are separate documents.
"""
