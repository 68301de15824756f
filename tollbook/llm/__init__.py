"""LLM training data preparation: text extraction, filtering, deduplication, search and mixing.

Nothing else in the library depends on this package. Its operators select only the columns they need and
return their own output columns, so extra input columns have no effect, regardless of their names.
"""
