"""Preparing text corpora for language-model training.

Each module holds one operator: it takes DataFrames and parameters and returns
DataFrames.  ``jobs`` applies the operators to the tables of a folder.
"""
