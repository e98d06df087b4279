"""Preparing text for language-model training: filters, deduplication, search and mixing.

Each module holds one operator with a general interface over DataFrames and a
thin query that applies it to a folder of tables.
"""
