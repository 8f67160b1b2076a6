"""Operators for preparing text corpora: token counts, encoding, near-duplicate
search, quality and toxicity scores, URL rules, web archives and line dedup.

Each module holds one operator with its own general interface, followed by the
job that applies it to a whole table folder. Nothing else in the library
imports this subpackage.
"""
