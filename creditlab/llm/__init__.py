"""Operators that prepare text and vectors for training language models.

Each module holds one operator over plain DataFrames, and the query that
applies it to the tables of a data folder.  Columns are named by arguments, so
inputs may carry any others.
"""
