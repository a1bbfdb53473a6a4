"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
stored tables, and ``stages`` defines the corpus pipeline stages.
"""
