"""Operators that turn a raw text corpus into training data for language models.

The rest of the library doesn't depend on this subpackage. These rules hold for every operator:

- Texts are processed in full, without truncation. A null text is treated as an empty string.
- IDs are integers. Rows with null or duplicate IDs are treated as separate rows, except in search
  operators.
- An empty input produces an empty result with the usual schema.
- Extra columns may have any name. On a name collision, the result column replaces the input column.
- Results don't depend on row order or partitioning.
"""
