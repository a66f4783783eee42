"""Preparation of language-model training text on Spark.

Each module holds one operator over a table of documents: fingerprints, secret
scans, quality rules, license scans, packing, removal of repeated passages,
tool-call formatting, byte-level BPE, near-duplicate removal and toxicity
scores.  Operators take DataFrames and the names of the id and text columns,
ignore all other columns, and keep intermediate tables in the cluster's shared
folder (``spark.checkpoint.dir``), so that a lost executor costs a retry and
not the run.
"""
