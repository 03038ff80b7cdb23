"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

* A document has an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
* Words are delimited by spaces and the ASCII control characters from tab to carriage return.
* Texts are always processed in full. A task's memory usage scales only with its longest text.
* An output column overwrites an input column of the same name. Other columns are passed through
  or ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to ``spark.checkpoint.dir``, so results are resilient to
  executor loss.
"""
