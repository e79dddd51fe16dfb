"""Training corpus preparation: scanning, deduplication, filtering and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and processes texts of any
length without truncation. The following rules apply to all operators; see their docstrings for specifics.

- A null text is treated as empty. A null ``doc_id`` is preserved and sorts last.
- Empty input produces an empty result with the usual schema.
- Duplicate rows and duplicate ids are allowed, and every input row gets its own result.
- Extra columns never cause conflicts, regardless of their names. The ``drop_*`` functions pass them through.
"""
