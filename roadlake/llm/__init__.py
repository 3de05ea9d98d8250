"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Their inputs are read by name, so further
columns, also such as clash with the names used inside, never disturb them.
"""
