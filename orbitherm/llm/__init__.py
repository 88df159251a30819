"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text` columns, and:

- processes each text without truncation, treating null as empty and replacing invalid UTF-8 bytes
  with U+FFFD;
- returns one row per input row, so duplicate rows give duplicate results, a null `doc_id` is
  preserved, and empty input gives empty output;
- ignores all other columns, regardless of name. Filters pass them through unchanged.
"""
