"""Operators that prepare training text: deduplication, selection, mixing and packing.

Each module holds one operator that takes and returns DataFrames, and the packaged
query that applies it to the tables of a folder with production parameters.
"""
