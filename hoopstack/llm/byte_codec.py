"""Byte-level byte-pair encoding and decoding from a file of token ranks.

Texts are encoded by the ranks themselves. Only a stretch too long to be split by
pattern goes through the tokenizers library, which gives the same ids but takes
several times as long. It works on characters, so every byte stands for one
printable character in its vocabulary. A token may end inside a character of the text: its bytes come back
exactly, and :func:`readable` shows what is left of cut characters as U+FFFD.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from hoopstack.llm.storage import share_package, slices

# How byte-level tokenizers split a text into words, unless they name another pattern.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split by that pattern can run out of stack in longer texts, such as one of a million line breaks.
SPLIT_CHARACTERS = 200_000

# Characters encoded at a time; longer texts are cut.
BATCH_CHARACTERS = 100_000

# A space between two words. No token spans one, so texts can be cut before it.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return [chr(byte) if byte in shown else chr(256 + hidden.index(byte)) for byte in range(256)]


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of a base64 token and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two parts that the merges before the token's own leave of it, or more if they get stuck."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [(ranks[both], i) for i in range(len(parts) - 1) if (both := parts[i] + parts[i + 1]) in ranks]
        if not pairs:
            break
        at = min(pairs)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that joins the neighbours of the lowest joint rank first, like one that works on ranks.

    Its merges have to be named. Merges inside a token's bytes happen in the
    same order in every text, so one pair of parts is enough for each token.
    """
    characters = byte_characters()
    named = {token: "".join([characters[byte] for byte in token]) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        if len(token) > 1 and len(parts := _last_merge(token, ranks)) == 2:
            merges.append((named[parts[0]], named[parts[1]]))
    vocabulary = {named[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


def cut_at_gaps(text: str, size: int) -> list[tuple[int, str]]:
    """The text in parts of ``size`` characters or a few more, each with its place.

    Every part but the first begins with the space between two words; a text
    without such spaces stays whole.
    """
    cuts = [0]
    while cuts[-1] + size < len(text) and (gap := WORD_GAP.search(text, cuts[-1] + size)):
        cuts.append(gap.start())
    return [(start, text[start:end]) for start, end in zip(cuts, [*cuts[1:], None], strict=True)]


class ByteCodec:
    """Encoder and decoder for a tokenizer made by :func:`tokenizer_from_ranks`, given as the library's JSON."""

    def __init__(self, tokenizer: str):
        self.source = tokenizer
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        ranks = {bytes([byte_of[character] for character in name]): i for name, i in vocabulary.items()}
        self.by_rank = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.surface = np.full(max(ranks.values(), default=-1) + 1, None, dtype=object)
        self.sizes = np.zeros(len(self.surface), dtype=np.int64)
        for raw, i in ranks.items():
            self.surface[i], self.sizes[i] = raw, len(raw)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer, for stretches that are too long to be split by pattern."""
        return Tokenizer.from_str(self.source)

    def _ids(self, text: str) -> list[int]:
        if len(text) <= SPLIT_CHARACTERS:
            return self.by_rank.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _coded(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text, and the character in which each begins."""
        ids = np.array(self._ids(text), dtype="<u4")
        ends = self.sizes[ids].cumsum()
        begins = np.append(0, ends[:-1])[: len(ends)]
        if not text.isascii():  # from bytes to characters: all but the first byte of each continue one
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            begins = (((raw & 0xC0) != 0x80).cumsum() - 1)[begins]
        return ids, begins

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of each text, and the character of the text in which each id begins."""
        ids, starts = [], []
        for text in texts:
            parts = [(start, *self._coded(part)) for start, part in cut_at_gaps(text, BATCH_CHARACTERS)]
            ids.append(b"".join([found.tobytes() for _, found, _ in parts]))
            starts.append(b"".join([(begins + start).astype("<u4").tobytes() for start, _, begins in parts]))
        return ids, starts

    def decode(self, packed: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self.surface[np.frombuffer(packed, dtype="<u4")].tolist())


@lru_cache(maxsize=1)
def _codec(tokenizer: str) -> ByteCodec:
    """One codec per Python worker, so it serves all tasks that run there."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the worker has one core
    return ByteCodec(tokenizer)


@lru_cache(maxsize=2)
def _tokenizer_json(ranks_file: bytes) -> str:
    return tokenizer_from_ranks(read_ranks(ranks_file)).to_str()


def _shared_tokenizer(spark: SparkSession, ranks_path: str) -> Broadcast:
    share_package(spark)
    with open(ranks_path, "rb") as file:
        return spark.sparkContext.broadcast(_tokenizer_json(file.read()))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text, and where they begin in it.

    Returns ``doc_id``, ``ids`` and ``starts``, both binary: little-endian
    32-bit integers, one per token. ``starts`` counts characters of the text;
    tokens that share a character share its place. Marks of special tokens in a
    text are ordinary text. A null text counts as empty and has no tokens;
    repeated rows are encoded each; other columns are ignored. The file of ranks
    is read on the Spark driver and sent to the executors.
    """
    tokenizer = _shared_tokenizer(docs.sparkSession, ranks_path)

    @F.pandas_udf("ids binary, starts binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(tokenizer.value)
        for texts in slices(batches):
            ids, starts = codec.encode([text or "" for text in texts])
            yield pd.DataFrame({"ids": ids, "starts": starts})

    return docs.select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.*")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for.

    The ids may be any stretch of a text's. Null ids give null.
    """
    tokenizer = _shared_tokenizer(encoded.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(tokenizer.value)
        for ids in slices(batches):
            yield ids.map(codec.decode, na_action="ignore")

    return encoded.withColumn("decoded", decoded("ids"))


def readable(decoded: Column) -> Column:
    """Decoded bytes as text, with U+FFFD for what is left of a character cut at either end."""
    return F.make_valid_utf8(decoded.cast("string"))
