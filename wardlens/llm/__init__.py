"""Preparation of text corpora for language-model training, as Spark jobs.

Functions take DataFrames (``documents``: doc_id, text, ...; ``conversations``:
conv_id, turn, role, text) and return DataFrames.  ``queries`` applies them to
whole tables in a folder.
"""
