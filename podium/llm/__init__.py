"""Operators that prepare text for training language models.

Each module is one operator on DataFrames of documents; :mod:`podium.llm.jobs`
applies them to the tables of a folder. Nothing else in the library imports
this package.
"""
