"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with ``doc_id`` and ``text`` columns, and follow these
conventions unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
- Documents are processed in full. Each task needs enough memory for a few megabytes of text or
  one document, whichever is larger.
- Extra columns are ignored regardless of name. Operators that return documents preserve them.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
