"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames and, below them, the
job ``(spark, data_dir) -> DataFrame`` that applies it to a whole corpus. Texts
are read whole; a missing text counts as an empty one unless a docstring says
otherwise.
"""
