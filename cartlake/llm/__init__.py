"""Operators that turn a document corpus into training data for language models.

Document operators read the ``text`` column and add their results as columns. Unless their
docstrings say otherwise, they share these rules:

* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
* Texts are processed in full, regardless of length.
* Each input row produces one output row: duplicates are kept, and empty input gives empty output.
* Other columns pass through unchanged, including nulls. A column with the same name as a result
  column is overwritten, as with ``withColumn``.
"""
