"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Document operators take a DataFrame with an
integer ``doc_id`` column and a ``text`` column. They select these first, so extra input columns
never collide with their internal ones.
"""
