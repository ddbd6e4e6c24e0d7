"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Appended columns replace input columns with the same
names, and all other columns pass through. Nothing else in the library depends on this
subpackage.
"""
