"""Operators for preparing language-model training text.

Each module holds one operator with a general interface and the job that
applies it to the tables of a folder.  Nothing else in the library imports
this package.
"""
