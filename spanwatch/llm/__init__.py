"""Text preprocessing for language model training: archiving, filtering, deduplication and mixing.

Operators take a DataFrame with `doc_id` (bigint) and `text`. Unless documented otherwise:

* Every input row is returned with result columns added. A result column replaces any input column
  of the same name, and all other columns pass through regardless of their names.
* Null text is treated as an empty string, and texts are never truncated.
* `doc_id` may be null or duplicated. Rows with the same id and text get the same result.
* Empty input produces an empty DataFrame with the usual output schema.

A word is a sequence of characters other than ASCII whitespace.
"""
