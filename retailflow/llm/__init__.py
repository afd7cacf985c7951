"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames and a thin query of
(spark, tables_dir) that applies it to a whole table.
"""
