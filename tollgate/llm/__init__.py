"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames; :mod:`tollgate.llm.queries`
applies them to the tables of a folder.
"""
