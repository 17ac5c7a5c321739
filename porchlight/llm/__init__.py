"""Operators for preparing language model training data from crawled documents.

Operators take a DataFrame with an integer `doc_id` column and a `text` column, and follow these conventions:

- Each input row produces one output row with the operator's columns added. Other columns pass through,
  unless overwritten by an added column of the same name. Empty input produces empty output.
- Null text is treated as an empty string, but remains null wherever text is returned.
- Text is never truncated, regardless of length.
- When ids break ties between documents, rows with a null id sort after all ids below 2**62, in an order
  determined by their text. Each operator documents how it handles duplicate ids.
"""
