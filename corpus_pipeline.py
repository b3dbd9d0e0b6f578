"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept. `run` stores every stage's result
as Parquet in the session's shared folder and reads it back, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.near_duplicates import link_documents
from martforge.llm.packing import pack_documents
from martforge.llm.quality import judge_documents
from martforge.llm.substrings import remove_repeated_substrings
from martforge.llm.templates import drop_recurring_lines
from martforge.tables import read_table
from martforge.workspace import fresh_dir


def _identity(docs: DataFrame) -> Column:
    """The id of each row; one without an id is known by its text, which gives it a negative id."""
    return F.coalesce(docs["doc_id"].cast("bigint"), F.xxhash64(docs["text"]).bitwiseOR(F.lit(-(2**63)).cast("bigint")))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _identity(docs))


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """All rows but those that an operator, given the identified documents, doesn't want."""
    unwanted = unwanted.select(F.col("doc_id").alias("unwanted_id"))
    return docs.join(unwanted, _identity(docs) == unwanted["unwanted_id"], "left_anti")


def _with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents with new texts. Rows that share an id also share the other columns of one of them."""
    kept = [name for name in docs.columns if name not in ("text", "n_chars")]
    old = docs.dropDuplicates(["doc_id"]).select(F.struct(*[docs[name] for name in kept]).alias("old"))
    new = texts.select(F.struct("doc_id", F.col("kept_text").alias("text"), F.length("kept_text").alias("n_chars")).alias("new"))
    joined = new.join(old, F.col("new.doc_id").eqNullSafe(F.col("old.doc_id")))
    return joined.select([
        F.col("old" if field.name in kept else "new").getField(field.name).cast(field.dataType).alias(field.name)
        for field in docs.schema
    ])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, not repetitive, and more than their host's boilerplate."""
    return _without(docs, judge_documents(_identified(docs)).where("NOT kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs in many of them."""
    return _with_texts(docs, drop_recurring_lines(docs, texts=True))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return _without(docs, link_documents(_identified(docs)).where("class_id != doc_id"))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that occurred before."""
    return _with_texts(docs, remove_repeated_substrings(docs, texts=True))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of a document in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table under a folder."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
