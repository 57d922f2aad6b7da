"""Text preprocessing for language model training: archives, filtering, deduplication, search and tokenization.

Operators take DataFrames and read only their documented columns, so other columns may have any
name. Reporting operators return their own schema; operators that filter or rewrite documents preserve
the input schema. Null text is treated as empty, and an empty input produces an empty result.
"""
