"""Operators for preparing text corpora: filtering, deduplication, scoring and tokenization.

Each module holds one operator that works on any DataFrame of the right
shape; :mod:`transitlake.llm.queries` applies them to the tables of a data
folder.  Nothing outside this package imports it.
"""
