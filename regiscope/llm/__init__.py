"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and returns a DataFrame; `queries` applies them to the
tables of a data folder.
"""
