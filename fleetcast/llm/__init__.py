"""Preparation of text corpora for language-model training: sharding, deduplication,
language and toxicity scoring, mixing, tokenisation, chat formatting and fingerprints.

Every operator takes and returns DataFrames and keeps its working tables in the shared
folder that ``spark.checkpoint.dir`` names.
"""
