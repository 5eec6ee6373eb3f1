"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame and the names of the columns it reads, picks
those columns first (so further columns can't clash with its own), and returns
a DataFrame. ``queries`` applies each operator to the stored tables.
"""
