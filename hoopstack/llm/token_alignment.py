"""Alignment of the tokens of two tokenizers over the same texts.

The places where a token of each tokenizer ends cut a text's tokens into
groups. Groups of a byte range can be closed without seeing the rest of the
text, except at its edges: a fragment therefore holds the tokens before the
range's first common end, the groups up to its last one, and the tokens after
it. Joining neighbouring fragments is associative, so fragments of a very long
text are built and joined by many tasks, a few at a time.

Tokenizing starts anew at every space between two words, so each byte range is
tokenized from the last such space before it to the first one after it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hoopstack.llm.byte_codec import BYTE_LEVEL_SPLIT, SPLIT_CHARACTERS, WORD_GAP, byte_characters
from hoopstack.llm.storage import share_package, slices, stored

RANGE_CHARACTERS = 1 << 16
JOINED_AT_A_TIME = 16
SPACE = "▁"


def rank_encoding(byte_level: str) -> tiktoken.Encoding | None:
    """The byte-level tokenizer of a JSON text, as an encoder by token ranks, which is several times faster.

    None if the tokenizer does more than split a text and merge bytes, or if its
    merges are not in the order of their ids: then ranks might give other ids.
    """
    source = json.loads(byte_level)
    model, split = source["model"], source["pre_tokenizer"] or {}
    merges = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model.get("merges", [])]
    characters, vocabulary = byte_characters(), model["vocab"]
    plain = (
        model.get("type") == "BPE" and not source["normalizer"] and not source.get("truncation")
        and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        and all(token["special"] for token in source["added_tokens"])
        and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and set(characters) <= vocabulary.keys()
    )
    if not plain:
        return None
    ids = [vocabulary[token] for token in merges]
    if any(first >= second for first, second in zip(ids, ids[1:])):
        return None
    byte_of = {character: byte for byte, character in enumerate(characters)}
    ranks = {bytes([byte_of[c] for c in token]): vocabulary[token] for token in [*characters, *merges]}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _last_gap(text: str, start: int, end: int) -> int | None:
    """The last space between two words from ``start`` to ``end``."""
    at = text.rfind(" ", start, end + 1)
    while at >= 0 and not WORD_GAP.match(text, at):
        at = text.rfind(" ", start, at)
    return at if at >= 0 else None


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """The text, a space before it, in ranges of about ``size`` characters.

    Each comes as the words around it and the bytes of these where the range
    begins and ends. A range grows until it holds a space between words, so
    that no word is read more than three times.
    """
    marked = " " + text
    words = low = 0
    while low < len(marked):
        high = min(low + size, len(marked))
        gap = _last_gap(marked, low + 1, high)
        if gap is None:
            found = WORD_GAP.search(marked, high)
            gap = high = found.start() if found else len(marked)
        after = WORD_GAP.search(marked, high)
        end = after.start() if after and high < len(marked) else len(marked)
        before = len(marked[words:low].encode())
        yield marked[words:end], before, before + len(marked[low:high].encode())
        words, low = gap, high


@dataclass
class Fragment:
    """Aligned tokens of a byte range. ``links`` has a number for every common end."""

    exact: bool  # whether both tokenizers return the range's own bytes
    n_a: int
    n_b: int
    links: bytes
    head_a: bytes
    head_b: bytes
    closed: str
    tail_a: bytes
    tail_b: bytes


def _group(a: bytes, b: bytes) -> str:
    first, second = (",".join(map(str, np.frombuffer(ids, dtype="<u4").tolist())) for ids in (a, b))
    return f"{first}|{second};"


def link_number(a: np.ndarray, b: np.ndarray, n_b_ids: int) -> np.ndarray:
    """One number for each pair of an id of A and an id of B, of which there are ``n_b_ids``."""
    return a * n_b_ids + b


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    head, closed, tail = (left.head_a, left.head_b), left.closed, (left.tail_a, left.tail_b)
    if not left.links:
        head = left.head_a + right.head_a, left.head_b + right.head_b
        closed, tail = right.closed, (right.tail_a, right.tail_b)
    elif not right.links:
        tail = left.tail_a + right.head_a, left.tail_b + right.head_b
    else:
        closed += _group(left.tail_a + right.head_a, left.tail_b + right.head_b) + right.closed
        tail = right.tail_a, right.tail_b
    return Fragment(
        left.exact and right.exact, left.n_a + right.n_a, left.n_b + right.n_b, left.links + right.links,
        *head, closed, *tail,
    )


def finished(whole: Fragment) -> tuple[int, int, str, bytes]:
    """Token counts, groups and links of a whole text; nothing if a tokenizer changed its bytes."""
    if not whole.exact or not whole.links:
        return 0, 0, "", b""
    return whole.n_a, whole.n_b, (_group(whole.head_a, whole.head_b) + whole.closed)[:-1], whole.links


class Aligner:
    """Builds fragments with a byte-level tokenizer (JSON) and a SentencePiece model (bytes)."""

    def __init__(self, byte_level: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their names inside a text are ordinary text
        self.by_rank = rank_encoding(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        bytes_a = [b""] * self.a.get_vocab_size()
        for name, i in self.a.get_vocab().items():
            bytes_a[i] = bytes([byte_of[c] for c in name]) if set(name) <= byte_of.keys() else name.encode()
        bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            bytes_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode())
        self.surface = bytes_a, bytes_b
        self.sizes = tuple(np.array([len(x) for x in surface]) for surface in self.surface)
        # Every id as text, with the mark that follows it inside a group and at its end.
        marks = [f"{i}{mark}" for i in range(len(bytes_a)) for mark in ",|"]
        self.names = np.array(marks + [f"{i}{mark}" for i in range(len(bytes_b)) for mark in ",;"], dtype=object)

    def _closed(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> str:
        """Text of whole groups; ``a_ends`` and ``b_ends`` mark the last token of each."""
        last_a, last_b = np.flatnonzero(a_ends), np.flatnonzero(b_ends)
        before_b = np.concatenate(([0], last_b + 1))  # tokens of b in all groups before
        place = np.empty(len(a) + len(b), dtype=np.int64)
        place[np.arange(len(a)) + before_b[np.cumsum(a_ends) - a_ends]] = 2 * a + a_ends
        place[np.arange(len(b)) + last_a[np.cumsum(b_ends) - b_ends] + 1] = 2 * (b + len(self.surface[0])) + b_ends
        return "".join(self.names[place].tolist())

    def _fragment(self, text: str, low: int, high: int, ids_a: list[int], ids_b: list[int]) -> Fragment:
        raw = text.encode()
        if any(b"".join([surface[i] for i in ids]) != raw for surface, ids in zip(self.surface, (ids_a, ids_b))):
            return Fragment(False, 0, 0, b"", b"", b"", "", b"", b"")
        a, b = np.array(ids_a, dtype=np.int64), np.array(ids_b, dtype=np.int64)
        ends_a, ends_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        (a, ends_a), (b, ends_b) = (
            (ids[(inside := slice(*np.searchsorted(ends, (low, high), side="right")))], ends[inside])
            for ids, ends in ((a, ends_a), (b, ends_b))
        )
        marks = np.zeros((2, len(raw) + 1), dtype=bool)
        marks[0, ends_a] = marks[1, ends_b] = True
        close_a, close_b = marks[1, ends_a], marks[0, ends_b]
        last_a, last_b = np.flatnonzero(close_a), np.flatnonzero(close_b)

        def packed(ids: np.ndarray) -> bytes:
            return ids.astype("<u4").tobytes()

        if not len(last_a):
            return Fragment(True, len(a), len(b), b"", packed(a), packed(b), "", b"", b"")
        (first_a, end_a), (first_b, end_b) = ((last[0] + 1, last[-1] + 1) for last in (last_a, last_b))
        closed = self._closed(
            a[first_a:end_a], b[first_b:end_b], close_a[first_a:end_a].astype(int), close_b[first_b:end_b].astype(int)
        )
        links = link_number(a[last_a], b[last_b], len(self.surface[1])).astype("<u8").tobytes()
        return Fragment(
            True, len(a), len(b), links, packed(a[:first_a]), packed(b[:first_b]), closed,
            packed(a[end_a:]), packed(b[end_b:]),
        )

    def ids_a(self, text: str) -> list[int]:
        """Ids of ``text`` by the byte-level tokenizer."""
        if self.by_rank and len(text) <= SPLIT_CHARACTERS:
            return self.by_rank.encode_ordinary(text)
        return self.a.encode(text, add_special_tokens=False).ids

    def fragments(self, ranges: list[tuple[str, int, int]]) -> Iterator[Fragment]:
        """The fragment of each range as :func:`byte_ranges` returns it."""
        # The SentencePiece model puts a space before a text itself.
        coded_b = self.b.encode([text[1:] for text, _, _ in ranges], num_threads=1)
        for (text, low, high), b in zip(ranges, coded_b, strict=True):
            yield self._fragment(text, low, high, self.ids_a(text), b)


FRAGMENT = (
    "exact boolean, n_a long, n_b long, links binary, head_a binary, head_b binary, closed string, "
    "tail_a binary, tail_b binary"
)
ALIGNED = "n_a long, n_b long, groups string, links binary"


@lru_cache(maxsize=1)
def _aligner(byte_level: str, piece_model: bytes) -> Aligner:
    """One per Python worker, so its tables serve all tasks that run there."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the worker has one core
    return Aligner(byte_level, piece_model)


def _aligned_at_once(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Texts that are one range each."""

    @F.pandas_udf(ALIGNED)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*tokenizers.value)
        for texts in slices(batches, 50):
            ranges = [(f" {text}", 0, len(text.encode()) + 1) if text else ("", 0, 0) for text in texts]
            rows = [finished(fragment) for fragment in aligner.fragments(ranges)]
            yield pd.DataFrame(rows, columns=["n_a", "n_b", "groups", "links"])

    return docs.select("doc_id", aligned("text").alias("aligned")).select("doc_id", "aligned.*")


def _aligned_by_ranges(docs: DataFrame, tokenizers: Broadcast, size: int) -> DataFrame:
    """Longer texts: each range is a row of its own until its fragment is joined to its neighbours'."""

    @F.pandas_udf("array<struct<text string, low long, high long>>")
    def ranges(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"text": x, "low": low, "high": high} for x, low, high in byte_ranges(text, size)])

    @F.pandas_udf(FRAGMENT)
    def fragment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*tokenizers.value)
        for parts in slices(batches, 50):
            rows = parts[["text", "low", "high"]].itertuples(index=False, name=None)
            yield pd.DataFrame(list(aligner.fragments(list(rows))), columns=list(Fragment.__annotations__))

    @F.pandas_udf(FRAGMENT)
    def joined(neighbours: pd.Series) -> pd.DataFrame:
        whole = []
        for parts in neighbours:
            found = Fragment(**parts[0]["fragment"])
            for part in parts[1:]:
                found = join(found, Fragment(**part["fragment"]))
            whole.append(found)
        return pd.DataFrame(whole, columns=list(Fragment.__annotations__))

    @F.pandas_udf(ALIGNED)
    def aligned(wholes: pd.DataFrame) -> pd.DataFrame:
        rows = [finished(Fragment(**whole)) for whole in wholes.to_dict("records")]
        return pd.DataFrame(rows, columns=["n_a", "n_b", "groups", "links"])

    # Numbers tell repeated rows apart; they are stored, as they would change when a task is repeated.
    texts = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "long-texts")
    left = (texts.agg(F.max(F.length("text"))).first()[0] or 0) // size + 1
    parts = (
        texts.select("doc_id", "row", F.posexplode(ranges("text")).alias("part", "range"))
        .repartition("row", "part")
        .select("doc_id", "row", "part", fragment("range").alias("fragment"))
    )
    while left > 1:
        together = F.sort_array(F.collect_list(F.struct("part", "fragment")))
        parts = (
            parts.groupBy("doc_id", "row", F.floor(F.col("part") / JOINED_AT_A_TIME).alias("next"))
            .agg(together.alias("neighbours"))
            .select("doc_id", "row", F.col("next").alias("part"), joined("neighbours").alias("fragment"))
        )
        left = -(-left // JOINED_AT_A_TIME)
    return parts.select("doc_id", aligned("fragment").alias("aligned")).select("doc_id", "aligned.*")


def align_tokens(
    docs: DataFrame, byte_level_path: str, piece_model_path: str, range_characters: int = RANGE_CHARACTERS
) -> DataFrame:
    """Tokens of every text by a byte-level tokenizer (A) and a SentencePiece model (B), in aligned groups.

    Both read the text after one space. Returns ``doc_id``; ``n_a`` and ``n_b``,
    the numbers of tokens; ``groups``, such as ``5,7|3;8|4,9`` for the ids of A
    and B in two groups; and ``links``, one little-endian 64-bit number for each
    pair of tokens that end together, made of their ids by :func:`link_number`.

    A text that is null, empty or changed by a tokenizer has no tokens. Repeated
    rows are aligned each; other columns are ignored. Both files are read on the
    Spark driver and sent to the executors.
    """
    share_package(docs.sparkSession)
    with open(byte_level_path, encoding="utf-8") as first, open(piece_model_path, "rb") as second:
        tokenizers = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    is_long = F.coalesce(F.length("text") > range_characters, F.lit(False))
    short = _aligned_at_once(docs.where(~is_long), tokenizers)
    return short.unionByName(_aligned_by_ranges(docs.where(is_long), tokenizers, range_characters))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each pair of ids: ``link`` and ``count``.

    One token of a linked pair ends with the bytes of the other, so there are at
    most as many pairs as the two vocabularies have bytes, however many texts.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        for batch in batches:
            for links in slices(iter([batch["links"]])):
                found = np.unique(np.frombuffer(b"".join(links), dtype="<u8").astype("int64"), return_counts=True)
                total = total.add(pd.Series(found[1], index=found[0]), fill_value=0)
        yield pd.DataFrame({"link": total.index.astype("int64"), "count": total.to_numpy(dtype="int64")})

    parts = aligned.select("links").mapInPandas(counted, "link long, count long")
    return parts.groupBy("link").agg(F.sum("count").alias("count"))


def piece_count(piece_model_path: str) -> int:
    """How many ids a SentencePiece model has."""
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path).get_piece_size()


def with_link_scores(aligned: DataFrame, counts: DataFrame, n_b_ids: int) -> DataFrame:
    """``aligned`` with how usual its links are among ``counts``.

    Adds ``n_best``, the links whose pair is the most frequent one of its B id
    (ties included), and ``count_sum``, the sum of the counts of all links.
    ``n_b_ids`` is the number of ids of B. The counts are broadcast: their number
    is bounded by the vocabularies.
    """
    table = counts.orderBy("link").toPandas()
    highest = table.groupby(table["link"] % n_b_ids)["count"].transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["link"].to_numpy(), table["count"].to_numpy(), (table["count"] == highest).to_numpy())
    )

    @F.pandas_udf("n_best long, count_sum long")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, count, best = shared.value
        for column in slices(batches):
            rows = []
            for links in column:
                at = np.searchsorted(known, np.frombuffer(links, dtype="<u8").astype("int64"))
                rows.append((int(best[at].sum()), int(count[at].sum())))
            yield pd.DataFrame(rows, columns=["n_best", "count_sum"], dtype="int64")

    return aligned.withColumn("scores", scores("links")).select(*aligned.columns, "scores.*")
