"""Turns a folder of corpus tables into packed training sequences.

Five stages run in order, each on all that the one before it kept: quality
rules and a quality classifier drop documents, near duplicates are reduced to
one document each, secrets are cut out of the texts, and what is left is packed
into sequences of 2048 tokens. Every result is written as Parquet in the shared
work folder and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopstack.llm import bin_completion, divergence_rules, jaccard_join, quality_network, secret_ledger
from hoopstack.llm.storage import stored
from hoopstack.sources.workspace import scratch_path


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column is called so."""
    while name.lower() in {column.lower() for column in docs.columns}:
        name += "_"
    return name


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose measures and histograms pass the quality rules."""
    return divergence_rules.accepted_documents(docs)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network finds good.

    It learns from all labelled documents of the folder: hardly any bad ones
    are left among ``docs``, which passed the rules.
    """
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    network = quality_network.fit_quality_network(documents, labels)
    score = _unused(docs, "score")
    return quality_network.with_quality_score(docs, network, score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates.

    A document is an id with a text: different texts under one id are
    different documents, and a row that repeats both is the same one, of which
    the least row stays.
    """
    key = _unused(docs, "document")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = jaccard_join.similar_texts(keyed.select(F.col(key).alias("doc_id"), "text"))
    first = found.where(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias(key)).distinct()
    least = F.min(F.struct(*docs.columns)).alias("row")
    return keyed.join(first, key, "left_semi").groupBy(key, "doc_id").agg(least).select("row.*")


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret in their texts."""
    found = secret_ledger.scan_versions(docs, scratch_path(spark, "secret-ledger"))
    clean = found.withColumn("text", secret_ledger.redacted(F.col("text"), F.col("secret_spans")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return bin_completion.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_similar),
    ("secret scans", cut_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
