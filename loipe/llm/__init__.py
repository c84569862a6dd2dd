"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer `doc_id` and a `text`. Unless documented otherwise, an operator
returns one row per input row, including duplicates, treats null text as an empty string, and
overwrites input columns that have the same name as an output column.
"""
