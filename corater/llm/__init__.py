"""Preparing text corpora for language-model training: filtering, de-duplication, scoring, packing.

Every operator takes and returns DataFrames and covers whole tables and whole texts.  Nothing
outside this package imports it.
"""
