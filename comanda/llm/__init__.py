"""Operators that turn a text corpus into training data: cleaning, near and exact
deduplication, scoring, mixing, packing, search and chat formatting.

Each module holds one operator as a plain function over DataFrames.  ``queries`` applies
them to a folder of Parquet tables with production parameters.
"""
