"""Corpus preprocessing for language-model training. Not imported by the rest of the library.

Operators read ``doc_id`` and ``text`` unless documented otherwise, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row: duplicates are preserved, rows with a null ID are
  processed normally, and empty input produces empty output.
- Other input columns are ignored, regardless of name. The ``drop_...`` filters return the
  retained rows with all columns unchanged.
"""
