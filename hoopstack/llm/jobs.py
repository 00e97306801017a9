"""Every corpus job: a folder of Parquet tables in, a DataFrame out.

Each function takes ``(spark, source_dir)``; the folder holds one
``<table>.parquet`` per table (``documents``, ``labels``, ``embeddings``,
``pages``). The operators themselves take DataFrames and have more options.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopstack.llm import (
    bin_completion,
    byte_codec,
    divergence_rules,
    jaccard_join,
    kernel_language,
    main_text,
    periodic_runs,
    piece_codec,
    quality_network,
    secret_ledger,
    token_alignment,
    token_rollup,
    vantage_search,
)
from hoopstack.llm.storage import stored
from hoopstack.sources.workspace import scratch_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def divergence_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether its histograms fit a known language."""
    return divergence_rules.divergence_verdicts(_table(spark, source_dir, "documents"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token count of every document with its source, language and tokenizer, stored once."""
    version = "byte_bpe_50k"
    counted = token_rollup.with_token_counts(_table(spark, source_dir, "documents"), _tokenizer(f"{version}.tiktoken"))
    return stored(counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens"), "token-counts")


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens by source and language, committed as one batch of inserts."""
    rollup = scratch_path(spark, "token-rollup")
    changes = token_counts(spark, source_dir).withColumn("change", F.lit("insert"))
    token_rollup.commit_batch(changes, rollup, "documents")
    return token_rollup.token_totals(spark, rollup)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of good quality of every document, from a network trained on the labels."""
    docs = _table(spark, source_dir, "documents")
    network = quality_network.fit_quality_network(docs, _table(spark, source_dir, "labels"))
    scored = quality_network.with_quality_score(docs.select("doc_id", "text"), network)
    held_out = quality_network.is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from a string kernel trained on the known ones."""
    docs = _table(spark, source_dir, "documents")
    predicted = kernel_language.with_language(docs, kernel_language.fit_language_kernel(docs))
    return predicted.select("doc_id", kernel_language.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100."""
    vectors = _table(spark, source_dir, "embeddings")
    return vantage_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    return bin_completion.pack_documents(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many other texts it is linked to."""
    return jaccard_join.similar_texts(_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.main_texts(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, scanned once per distinct text into a new ledger."""
    found = secret_ledger.scan_versions(
        _table(spark, source_dir, "documents").select("doc_id", "text"), scratch_path(spark, "secret-ledger")
    )
    base = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(secret_ledger.span_list(of(*base)), 256).alias("base_sha256"),
        secret_ledger.span_list(F.col("secret_spans")).alias("spans"),
    )


def coded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and digests of every document's piece ids and of the text they decode to."""
    coded = piece_codec.encode_and_decode(_table(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def byte_coded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and digests of every document's byte-level ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = byte_codec.decode_ids(byte_codec.encode_texts(_table(spark, source_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    pieces = _tokenizer("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = stored(aligned.select("doc_id", "n_a", "n_b", digest, "links"), "token-alignment")
    scored = token_alignment.with_link_scores(
        kept, token_alignment.link_counts(kept), token_alignment.piece_count(pieces)
    )
    n_links = (F.length("links") / 8).cast("long")  # as many as groups: each group ends with one
    return scored.select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the most repeated one, and digests of all and of the rest."""
    found = periodic_runs.periodic_runs(docs).withColumn("most", periodic_runs.most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
