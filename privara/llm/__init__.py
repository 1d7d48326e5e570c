"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to a folder of tables with production parameters.
"""
