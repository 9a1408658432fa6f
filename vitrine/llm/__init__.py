"""Preparing text and vectors for language-model training, as Spark jobs.

Packing, near-duplicate and line deduplication, quality scoring, licence and
secret scans, sharding, tokenization and vector search. Nothing else in the
library imports this package.
"""
