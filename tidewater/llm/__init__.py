"""Preparing text corpora for language-model training.

Quality scoring, language identification, near-duplicate grouping, source
mixing, token counting, packing, token files, sharding and vector search.
Every operator takes and returns DataFrames; ``tables`` applies each of them to
whole tables.
"""
