"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame. Text is always processed whole.
"""
