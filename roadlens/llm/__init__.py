"""Text corpus preparation for language model training: filtering, deduplication, archiving and packing.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents with
an integer ``doc_id`` column and a ``text`` column, and follow these rules unless documented otherwise:

- Null text is treated as empty. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. They are passed through when an operator returns its input rows,
  and overwritten when it adds a column with the same name.
- Ties are broken by the lowest ``doc_id``.
"""
