"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator with its own general interface;
:mod:`candlewick.llm.jobs` applies them to the standard tables.
"""
