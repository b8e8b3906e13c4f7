"""Preparing text corpora for language-model training.

Operators over a table of documents: sharding, tokenising, exact and near
duplicate detection, quality and language classification, fingerprints,
packing, indexed token files, and main-text extraction from web pages.
``clickwell.llm.jobs`` applies them to a folder of Parquet tables.
"""
