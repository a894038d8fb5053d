"""Preparation of text corpora for training language models: scoring, cleaning, deduplication and mixing.

Operators take a DataFrame with `doc_id` and `text`, or with `conv_id`, `turn`, `role` and `text`. Those that return
their input rows pass all other columns through, overwriting one only if its name matches an added column.
"""
