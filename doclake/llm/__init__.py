"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns. Other columns may
have any name. Operators that return their input rows pass those columns through unchanged, unless
a name collides with one of the operator's output columns, in which case the column is overwritten.
"""
