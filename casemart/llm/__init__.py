"""Text corpus preparation for language model training: filtering, deduplication, mixing and output.

The operators accept and return DataFrames. Nothing else in casemart depends on this package.
"""
