"""Token totals by source, language and tokenizer, maintained from changes.

A batch of changes is reduced to signed sums: inserted documents and the new
counts of revised ones add, deleted documents and the old counts of revised
ones subtract. Totals are the sums over all committed batches, so no batch
rereads the corpus. Every attempt at a batch writes its sums under a name of its
own and then records itself; one recorded attempt per batch counts. A batch that is
repeated, or was stopped half way, is therefore never counted twice.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopstack.llm.storage import share_package, slices

KEYS = ("source", "lang", "tokenizer")
ADDED, REMOVED = ("insert", "update_postimage"), ("delete", "update_preimage")
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"
COMMITS = "batch string, attempt string"
# How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def with_token_counts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole text; none for a null text."""
    spark = docs.sparkSession
    share_package(spark)
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks.value)
        for texts in slices(batches):
            yield pd.Series([len(encoding.encode_ordinary(text)) if text else 0 for text in texts], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that turn the counted documents ``old`` into ``new``.

    Both have ``doc_id``, the keys and ``n_tokens``. A document with another count, source,
    language or tokenizer is taken out with its old values and put in with its new ones.
    Repeated rows count each, and nulls equal each other.
    """
    columns = ["doc_id", *KEYS, "n_tokens"]
    old, new = old.select(*columns), new.select(*columns)
    removed = old.exceptAll(new).withColumn("change", F.lit("delete"))
    return new.exceptAll(old).withColumn("change", F.lit("insert")).unionByName(removed)


def signed_sums(changes: DataFrame) -> DataFrame:
    """Documents and tokens to add to each total; groups that cancel out are left out.

    ``changes`` has ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and
    ``change``: ``insert``, ``delete``, or ``update_preimage`` and
    ``update_postimage`` for a revised document's old and new count. Nulls in
    the keys form groups of their own, a null count is 0 and rows with another
    ``change`` are ignored. Repeated rows count each.
    """
    sign = F.when(F.col("change").isin(*ADDED), 1).when(F.col("change").isin(*REMOVED), -1)
    signed = changes.select(*KEYS, "n_tokens", sign.cast("long").alias("sign")).where(F.col("sign").isNotNull())
    sums = signed.groupBy(*KEYS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).alias("tokens")
    )
    return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, made empty if it is missing."""
    columns = [part.split() for part in schema.split(", ")]
    empty = spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in columns])
    empty.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def commit_batch(changes: DataFrame, rollup_dir: str, batch: str) -> bool:
    """Adds the batch to the totals unless one of that name was committed; says whether it did."""
    spark = changes.sparkSession
    commits = _table(spark, f"{rollup_dir}/commits", COMMITS)
    if commits.where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    sums = signed_sums(changes).withColumn("attempt", F.lit(attempt))
    sums.write.mode("append").parquet(f"{rollup_dir}/deltas")
    record = spark.range(1, numPartitions=1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    record.write.mode("append").parquet(f"{rollup_dir}/commits")
    return True


def token_totals(spark: SparkSession, rollup_dir: str) -> DataFrame:
    """``documents`` and ``tokens`` by ``source``, ``lang`` and ``tokenizer``; empty groups are left out."""
    commits = _table(spark, f"{rollup_dir}/commits", COMMITS)
    counted = commits.groupBy("batch").agg(F.min("attempt").alias("attempt")).select("attempt")
    deltas = _table(spark, f"{rollup_dir}/deltas", DELTAS).join(counted, "attempt", "left_semi")
    totals = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where((F.col("documents") != 0) | (F.col("tokens") != 0))
