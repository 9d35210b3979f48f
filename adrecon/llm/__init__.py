"""Operators for preparing text corpora, pages and vectors at scale.

Each module holds one operator with its own general interface;
``adrecon.llm.queries`` applies them with production parameters to a folder
of tables.
"""
