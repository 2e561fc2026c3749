"""Operators that turn raw web text into language-model training data.

Each module holds one operator over DataFrames; ``runs`` applies them, with
their production settings, to a folder of tables.
"""
