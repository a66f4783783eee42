"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, as written to the
shared folder, and returns them with its decisions applied.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.llm.near_duplicates import one_of_each
from jamcurve.llm.packing import packed, token_pieces
from jamcurve.llm.quality import judged
from jamcurve.llm.repeats import without_repeats
from jamcurve.llm.secrets import masked
from jamcurve.llm.tables import read_documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the fixed limits or are outliers of their language and source."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text", "lang", "source")
    return judged(whole).where("kept").select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 400 bytes or over 50 words that occur several times; a document of nothing else stays, empty."""
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    left = without_repeats(docs.select("text", rest), words=51).select("rest.*", F.col("kept_text").alias("text"))
    return with_text(docs, left, F.col("text"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of passwords, keys and tokens."""
    return with_text(docs, docs, masked("text"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return packed(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def with_text(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` with a new text and its length."""
    new = changed.withColumn("text", text)
    return new.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns))


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("repeated passages", repeated_passages), ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
