"""Operators for text corpora that train language models.

Each module holds one operator: a function from DataFrames to DataFrames with
its parameters spelled out. ``queries`` binds them to a folder of tables.
"""
