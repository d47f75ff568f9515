"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: quality filters,
exact and near deduplication, language identification, scoring, licence and
benchmark scans, and packing into fixed-length sequences. ``queries`` applies
them to a folder of tables.
"""
