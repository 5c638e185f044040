"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
them to the tables of one source folder.
"""
