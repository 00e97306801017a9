"""Similarity join of texts by the Jaccard similarity of their word n-grams.

Texts with the same words are one text. Texts that share a band of MinHash
values with a text picked for that band, and are not clearly unlike it, form
neighbourhoods. Inside each, all pairs are compared: MinHash values a few at a
time, dropping a pair once the probability that it reaches the threshold is
below a tolerance, and the n-grams themselves for the pairs that remain. Large
neighbourhoods are cut into blocks, and each pair of blocks is one unit of work,
so no list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopstack.llm.components import connected_components
from hoopstack.llm.storage import share_package, slices, stored

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
NEIGHBOURHOOD = 0.35
HASHES = 128
BAND = 5
BANDS = HASHES // BAND
STEPS = (16, 32, 64, 128)
BLOCK = 1024
ID_MAP_BITS = 1 << 27


def split_words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def ngrams(words: list[str], size: int = WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of the word n-grams, sorted; a shorter text is one n-gram."""
    if not words:
        return np.zeros(0, dtype="uint64")
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    windows = max(1, len(codes) - size + 1)
    mixed = np.zeros(windows, dtype="uint64")
    for i in range(min(size, len(codes))):
        mixed = (mixed ^ codes[i : i + windows]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    odd = random.integers(0, 1 << 63, HASHES, dtype="uint64") * np.uint64(2) + np.uint64(1)
    return odd[:, None], random.integers(0, 1 << 63, HASHES, dtype="uint64")[:, None]


def minhashes(grams: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of 32 bits."""
    factor, shift = _multipliers()
    least = np.full(HASHES, np.iinfo("uint64").max, dtype="uint64")
    for start in range(0, len(grams), 4096):
        mixed = grams[None, start : start + 4096] * factor + shift
        np.minimum(least, mixed.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("uint32")


@lru_cache(maxsize=4)
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """Matches needed after each of ``STEPS`` comparisons to stay a candidate.

    With a uniform prior, ``m`` matches in ``n`` leave the probability of at
    most ``m`` successes in ``n + 1`` draws at ``threshold`` that the similarity reaches it.
    """

    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return tuple(next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in STEPS)


def candidates(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two equally long tables of MinHash bytes remain candidates."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), dtype=int), 0
    for step, needed in zip(STEPS, least_matches(threshold), strict=True):
        matches = matches + (left[alive, done:step] == right[alive, done:step]).sum(axis=1)
        kept = matches >= needed
        alive, matches, done = alive[kept], matches[kept], step
    return alive


def _sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="uint8").reshape(-1, HASHES)


def linked_pairs(sketches: np.ndarray, grams: list[np.ndarray], split: int, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row below ``split``, the later rows that are similar enough, exactly.

    With ``split`` less than the number of rows, only pairs across it count.
    """
    count = len(grams)
    across = split < count
    sizes = np.array([len(x) for x in grams])
    vocabulary, places = np.unique(np.concatenate(grams), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.zeros(len(vocabulary), dtype=bool)
    for row in range(split):
        others = np.arange(split if across else row + 1, count)
        others = others[np.minimum(sizes[others], sizes[row]) >= threshold * np.maximum(sizes[others], sizes[row])]
        if not len(others):
            continue
        others = others[candidates(np.broadcast_to(sketches[row], (len(others), HASHES)), sketches[others], threshold)]
        own = places[starts[row] : starts[row + 1]]
        inside[own] = True
        shared = np.array([np.count_nonzero(inside[places[starts[i] : starts[i + 1]]]) for i in others], dtype=int)
        inside[own] = False
        yield row, others[shared >= threshold * (sizes[row] + sizes[others] - shared)]


def _unit_links(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Link counts in one unit of work, and for each text the one it hangs on."""
    frame = frame.sort_values(["side", "text_id"], ignore_index=True)
    grams = [np.frombuffer(x, dtype="uint64") for x in frame["grams"]]
    split = int((frame["side"] == 0).sum())
    links, parent = np.zeros(len(frame), dtype=int), list(range(len(frame)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for row, others in linked_pairs(_sketches(frame["sketch"]), grams, split, threshold):
        links[row] += len(others)
        links[others] += 1
        for other in others.tolist():
            a, b = root(row), root(other)
            parent[max(a, b)] = min(a, b)
    ids = frame["text_id"].to_numpy()
    return pd.DataFrame({"text_id": ids, "links": links, "hangs_on": ids[[root(i) for i in range(len(frame))]]})


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the id, size, MinHash bytes and band keys of its text."""

    @F.pandas_udf("text_id binary, sketch binary, bands array<bigint>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            rows = []
            for text in texts:
                words = split_words(text)
                values = minhashes(ngrams(words))
                rows.append((_text_id(words), (values & 255).astype("uint8").tobytes(), _band_keys(values)))
            yield pd.DataFrame(rows, columns=["text_id", "sketch", "bands"])

    return docs.select("doc_id", signed("text").alias("signed")).select("doc_id", "signed.*")


def _text_id(words: list[str]) -> bytes:
    return blake2b(" ".join(words).encode(), digest_size=16).digest() if words else b""


def _band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype="uint64")
    for column in values[: BANDS * BAND].reshape(BANDS, BAND).T.astype("uint64"):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view("int64")


def _with_likely_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every row of ``docs`` whose ``doc_id`` is in ``wanted``, and few others.

    The ids mark bits of a map of at most ``ID_MAP_BITS`` (16 MB), small enough
    to broadcast at any size, so that the join on the ids need not shuffle the
    texts of all other rows. A full map only lets more rows through.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_MAP_BITS)) + 1
    part, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    id_map = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.withColumn("part", part).join(F.broadcast(id_map), "part").where(marked).select(*docs.columns)


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """The class and the number of links of every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked if the Jaccard similarity of their sets of five words
    in a row, in lower case, is at least ``threshold``. ``class_id`` is the
    least ``doc_id`` reachable over links and copies; ``n_links`` counts the
    different texts linked to the row's own, so copies add none. Texts without
    words are linked to nothing and, like rows without an id, are a class of
    their own with their own id. Repeated rows each get a row; other columns
    are ignored.
    """
    share_package(docs.sparkSession)
    rows = stored(_signatures(docs), "text-signatures")
    usable = F.col("doc_id").isNotNull() & (F.length("text_id") > 0)
    texts = rows.where(usable).groupBy("text_id").agg(
        F.min("doc_id").alias("first_id"), F.min_by(F.struct("sketch", "bands"), "doc_id").alias("signed")
    ).select("text_id", "first_id", "signed.*")
    texts = stored(texts, "distinct-texts")

    # In every band bucket, one text picked by hash stands for the others.
    banded = texts.select("text_id", F.explode("bands").alias("band"))
    pick = F.struct(F.xxhash64("text_id", "band").alias("order"), "text_id")
    picked = banded.groupBy("band").agg(F.min(pick)["text_id"].alias("picked"), F.count("*").alias("members"))
    pairs = banded.join(picked.where(F.col("members") > 1), "band").where(F.col("text_id") != F.col("picked"))
    pairs = pairs.select("text_id", "picked").distinct()

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        found = np.zeros(len(left), dtype=bool)
        if len(left):
            found[candidates(_sketches(left), _sketches(right), NEIGHBOURHOOD)] = True
        return pd.Series(found)

    sketch_of = texts.select(F.col("text_id").alias("picked"), F.col("sketch").alias("picked_sketch"))
    close = (
        pairs.join(texts.select("text_id", "sketch"), "text_id").join(sketch_of, "picked")
        .where(near("sketch", "picked_sketch"))
        .select(F.col("text_id").alias("a"), F.col("picked").alias("b"))
    )
    places = stored(
        connected_components(close).withColumnRenamed("node", "text_id")
        .join(texts, "text_id").select("text_id", "root", "first_id", "sketch"),
        "neighbourhoods",
    )

    # Small neighbourhoods share units of work; large ones are cut into blocks.
    sizes = places.groupBy("root").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / block).cast("int")
    units = max(1, -(-places.count() // block))
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    dealt = places.join(sizes.withColumn("blocks", blocks), "root").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("*", other).select(
        "text_id", "first_id", "sketch", "root",
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(units))).otherwise(F.xxhash64("root", "own", "other")).alias("any"),
    )
    unit = F.when(F.col("low") == F.col("high"), F.col("any")).otherwise(F.xxhash64("root", "low", "high"))

    @F.pandas_udf("text_id binary, grams binary")
    def gram_sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            # One text's words at a time; those of a whole batch would take many times its size.
            rows = [(_text_id(words), ngrams(words).tobytes()) for words in map(split_words, texts)]
            yield pd.DataFrame(rows, columns=["text_id", "grams"])

    # Declared nondeterministic, or Spark would also run it on all texts, to filter them before the join.
    wanted = places.select(F.col("first_id").alias("doc_id")).distinct()
    likely = _with_likely_ids(docs.select("doc_id", "text"), wanted)
    sets = likely.join(wanted, "doc_id").select(gram_sets.asNondeterministic()("text").alias("own")).select("own.*")
    work = dealt.withColumn("unit", unit).join(sets.dropDuplicates(["text_id"]), "text_id")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [_unit_links(part, threshold) for _, part in frame.groupby(["root", "low", "high"])]
        return pd.concat(parts, ignore_index=True)

    columns = ["unit", "root", "low", "high", "side", "text_id", "sketch", "grams"]
    found = stored(
        work.select(*columns).groupBy("unit").applyInPandas(compare, "text_id binary, links long, hangs_on binary"),
        "text-links",
    )
    links = found.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("text_id").alias("a"), F.col("hangs_on").alias("b")))
    members = texts.select("text_id", "first_id").join(groups.withColumnRenamed("node", "text_id"), "text_id")
    classes = members.groupBy("root").agg(F.min("first_id").alias("class_id"))
    linked = members.join(classes, "root").select("text_id", "class_id").join(links, "text_id")
    alone = texts.select("text_id", "first_id").join(linked, "text_id", "left")
    answers = alone.select("text_id", F.coalesce("class_id", "first_id").alias("class_id"), "n_links")
    return rows.select("doc_id", F.when(usable, F.col("text_id")).alias("text_id")).join(answers, "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
