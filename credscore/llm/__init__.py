"""Preparing text corpora for language-model training, one module for each step.

Every operator takes DataFrames and column names and returns a DataFrame. ``queries`` applies them
to the tables ``documents``, ``pages`` and ``benchmark`` of a folder.
"""
