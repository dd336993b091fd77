"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and names its id and text columns as arguments.
``jobs`` applies each one to the tables of a folder.
"""
