"""Text corpus preprocessing for language model training.

Operators either take a DataFrame with `doc_id` and `text` columns or are column functions on a text
column. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are always
  processed in full, regardless of length.
- Reports have one row per input row, including duplicates and rows with a null `doc_id`. Empty
  input produces an empty result.
- Extra columns are ignored regardless of their names, and filters pass them through unchanged.

Nothing else in the library depends on this package.
"""
