"""Preparation of text corpora for language-model training, as Spark jobs over whole tables.

Every operator takes DataFrames and returns one; ``jobs`` applies them to a folder of tables.
"""
