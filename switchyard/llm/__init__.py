"""Operators that prepare text for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to the ``documents``, ``benchmark``, ``labels`` and
``pages`` tables of a data folder.
"""
