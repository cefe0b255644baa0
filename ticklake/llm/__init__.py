"""Operators that turn raw text tables into language-model training data.

Each module holds one operator as DataFrame functions.  ``jobs`` applies them
to a folder of tables with production parameters.
"""
