"""Preparing text corpora for language-model training: language identification,
near-duplicate removal, benchmark decontamination, personal data, quality,
packing, sharding, WARC archives, chat formatting and vector search.

Each module holds one operator with its own interface, followed by a ready-made
job that applies it to a whole table.
"""
