"""Operators that turn a document table into language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a source folder.  Nothing outside this package
imports it.
"""
