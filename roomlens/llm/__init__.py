"""Operators that turn raw pages and documents into training data.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to a folder with the tables ``documents``, ``pages``
and ``labels``.
"""
