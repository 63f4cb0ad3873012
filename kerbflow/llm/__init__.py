"""Prepare text corpora for language model training: filtering, deduplication, redaction and tokenization.

Inputs are DataFrames with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* Null text is treated as empty, and text is never truncated.
* Reports have one row per input row, including duplicate rows and null ids. Empty input gives an empty result.
* Reports read only their documented columns, and filters pass all columns through unchanged, so extra columns
  may have any name.
"""
