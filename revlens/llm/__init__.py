"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to stored tables.  Code that runs in Python workers is imported
there, so executors need this package on their Python path (``--py-files``).
"""
