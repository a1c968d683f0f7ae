"""Preparing text collections for language-model training.

Each module is one operator over DataFrames: language identification,
chat transcripts, benchmark decontamination, sharding, toxicity, repeated
passages, near-duplicate vectors and documents, token files, packing,
collocations, quality rules and a manifest with proofs.
`queries` applies each of them to the tables of a data folder.
"""
