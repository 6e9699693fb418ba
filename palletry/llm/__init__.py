"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its own parameters;
``jobs`` applies them to whole tables.
"""
