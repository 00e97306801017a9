"""Packing tokenized documents into sequences of fixed capacity.

Pieces are dealt evenly into groups of bounded size and each group is packed by
bin completion: the longest piece left opens a sequence, the fillings around it
that no other filling dominates are tried in order of waste, and a branch ends
when its waste exceeds what an improvement on the best packing allows. The
first best packing is best-fit decreasing.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hoopstack.llm.storage import share_package, slices, stored

CAPACITY = 2048
GROUP_PIECES = 50_000
MAX_WORDS = 400_000
COMMON_WORDS = 150_000
SEPARATOR = "\x01"
END_ID = 0
CONTROLS = re.compile("[\x1c-\x1f]")
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")  # Latin ones; the capital I with a dot is two characters when small
NOT_SPACE = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")


class WordTokens:
    """Ids of whole texts, from remembered ids of their words.

    Serves tokenizers that split at white space before anything else, where a
    text's ids are those of its words in a row. Where the tokenizer ignores the
    case of Latin letters and parts a closing mark from them, such words are
    remembered once, without case and mark.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words: dict[str, bytes] = {}
        self.marks = pa.array([b"", *(self._ids(self.tokenizer, mark) for mark in ".,")], pa.large_binary())
        # Small letters need no cleaning and no splitting, which take longer than finding their ids.
        rules = json.loads(tokenizer)
        before = rules["pre_tokenizer"] or {}
        as_bytes = [part for part in before.get("pretokenizers", [before])
                    if part.get("type") == "ByteLevel" and not part["use_regex"]]
        rules |= {"normalizer": None, "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *as_bytes]}}
        self.letters = Tokenizer.from_str(json.dumps(rules))
        letters = [letter for letter in map(chr, range(0x250)) if LETTERS.fullmatch(letter)]
        self.plain_letters = all(
            self._ids(self.tokenizer, f"{text}.") == self._ids(self.letters, f"{text.lower()} .")
            for text in ("".join(letters), " ".join(letters)))

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        letters, others = [], []
        for word in words:
            if self.plain_letters and LETTERS.fullmatch(word):
                letters.append(word)
            elif SEPARATOR in word:
                self.words[word] = self._ids(self.tokenizer, word)
            else:
                others.append(word)
        self._learn_some(letters, self.letters, ".")
        self._learn_some(others, self.tokenizer, SEPARATOR)

    def _learn_some(self, words: list[str], tokenizer: Tokenizer, separator: str) -> None:
        """Encodes words many at a time, a separator after each."""
        mark = tokenizer.encode(separator, add_special_tokens=False).ids[0]
        for first in range(0, len(words), 5000):
            part = words[first : first + 5000]
            lines = [f" {separator} ".join(part[i : i + 500]) + f" {separator}" for i in range(0, len(part), 500)]
            ids = np.concatenate([line.ids for line in tokenizer.encode_batch_fast(lines, add_special_tokens=False)]).astype("<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(part, (np.flatnonzero(ids == mark) * 4).tolist(), strict=True):
                self.words[word] = data[start:end]
                start = end + 4

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of different words."""
        mark = None
        if self.plain_letters:
            plain = pc.match_substring_regex(words, f"^{LETTERS.pattern}[.,]?$")
            full_stop, comma = (pc.and_(plain, pc.ends_with(words, closing)) for closing in ".,")
            mark = self.marks.take(pc.if_else(full_stop, 1, pc.if_else(comma, 2, 0)))
            words = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, ".,")), words)
        met = words.dictionary_encode()
        cores = met.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.words.get, cores))
        new = [core for core, known in zip(cores, ids, strict=True) if known is None]
        if len(self.words) + len(new) > MAX_WORDS:
            # Common words are met, and so remembered, before rare ones.
            self.words = dict(islice(self.words.items(), COMMON_WORDS))
        self._learn(new)
        ids = [self.words[core] if known is None else known for core, known in zip(cores, ids, strict=True)]
        found = pa.array(ids, pa.large_binary()).take(met.indices)
        return found if mark is None else pc.binary_join_element_wise(found, mark, pa.scalar(b"", found.type))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        if any(map(CONTROLS.search, texts)):  # four control characters that are no white space here
            split = pa.array([NOT_SPACE.findall(text) for text in texts], split.type)
        met = split.flatten().dictionary_encode()
        if not len(met):
            yield from [b""] * len(texts)
            return
        # The ids of all words in a row; each text's are a slice of them.
        _, places, data = self._word_ids(met.dictionary).take(met.indices).buffers()
        ends = np.frombuffer(places, "i8")[split.offsets.to_numpy()].tolist()
        yield from (data[first:last].to_pybytes() for first, last in pairwise(ends))


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str) -> WordTokens:
    """One per Python worker, so its words serve all tasks that run there."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the worker has one core
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Documents as token ids followed by id 0, cut where longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (binary, little-endian
    32-bit). A null or empty text is its single closing id; repeated rows are
    cut each; other columns are ignored.
    """
    share_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _word_tokens(tokenizer.value)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for texts in slices(batches):
            yield pd.Series([ids + end for ids in words.encode_all([text or "" for text in texts])])

    n_ids = (F.length("ids") / 4).cast("long")
    last = F.floor((n_ids - 1) / capacity).cast("int")
    start = F.col("piece").cast("long") * capacity
    length = F.least(n_ids - start, F.lit(capacity))
    return (
        docs.select("doc_id", tokens("text").alias("ids"))
        .select("doc_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
        .select(
            "doc_id", "piece", start.alias("start"), length.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        )
    )


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that still takes it."""
    open_bins: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence with room r exists
    bins = []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(length)
        if room > length:
            open_bins[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


class _Stock:
    """Counts of the lengths still to pack, and the longest that fits a room."""

    def __init__(self, lengths: list[int], capacity: int):
        self.counts = np.bincount(np.array(lengths, dtype=int), minlength=capacity + 1)
        self._refresh()

    def _refresh(self) -> None:
        self.present = np.flatnonzero(self.counts)
        marks = np.zeros(len(self.counts), dtype=int)
        marks[self.present] = self.present
        self.fits = np.maximum.accumulate(marks)

    def move(self, lengths: tuple[int, ...], by: int) -> None:
        for length in lengths:
            self.counts[length] += by
            if self.counts[length] == max(by, 0):
                self._refresh()

    def fillings(self, room: int, keep: int) -> list[tuple[int, ...]]:
        """Undominated fillings of ``room``, least waste first.

        While three of the longest fitting pieces would leave room, the longest
        is taken. Then the best single piece and, for each first piece, its
        longest partner are compared; a filling whose pieces would fit into a
        single one is dominated by it. If none is full, the longest piece is
        also tried with every filling of the room beside it.
        """
        taken: list[int] = []
        while (longest := int(self.fits[room])) and longest * 3 <= room:
            taken.append(longest)
            room -= longest
            self.move((longest,), -1)
        single = int(self.fits[room])
        found = [(room - single, (single,) if single else ())]
        if single:
            first = self.present[: np.searchsorted(self.present, room, side="right")]
            second = np.minimum(self.fits[room - first], first)
            spare = (second < first) | (self.counts[first] > 1)
            second = np.where(spare, second, self.fits[np.maximum(first - 1, 0)])
            both = first + second
            better = np.flatnonzero((second > 0) & (both > single) & (both <= room))
            for i in better[np.argsort(-both[better], kind="stable")[:keep]].tolist():
                found.append((room - int(both[i]), (int(first[i]), int(second[i]))))
        if single and min(found)[0] and self.present[0] <= room - single:
            self.move((single,), -1)
            for filling in self.fillings(room - single, keep):
                found.append((room - single - sum(filling), (single, *filling)))
            self.move((single,), 1)
        self.move(tuple(taken), 1)
        return [(*taken, *pieces) for _, pieces in sorted(found, key=lambda x: (x[0], len(x[1])))[:keep]]


def complete_bins(lengths: list[int], capacity: int, keep: int = 4, effort: int = 3) -> list[list[int]]:
    """``lengths`` in as few bins of ``capacity`` as the search finds.

    ``keep`` fillings are tried per bin, and the search ends after ``effort``
    visits per bin of the best-fit packing and 1000 more, or when a packing meets the lower
    bound; the best one found is returned, never worse than best-fit decreasing.
    """
    lengths = sorted(lengths, reverse=True)
    best = _best_fit(lengths, capacity)
    total = sum(lengths)
    bound = max(-(-total // capacity), sum(2 * length > capacity for length in lengths))
    stock, left = _Stock(lengths, capacity), len(lengths)
    chosen: list[tuple[int, ...]] = []
    options: list[Iterator[tuple[int, ...]]] = []
    waste, visits = 0, effort * len(best) + 1000
    while len(best) > bound and visits > 0:
        visits -= 1
        if len(options) == len(chosen):  # a new sequence, around the longest piece left
            longest = int(stock.present[-1])
            stock.move((longest,), -1)
            fillings = stock.fillings(capacity - longest, keep)
            stock.move((longest,), 1)
            options.append(iter([(longest, *filling) for filling in fillings]))
        filling = next(options[-1], None)
        allowed = (len(best) - 1) * capacity - total
        if filling is None or waste + (gap := capacity - sum(filling)) > allowed and left > len(filling):
            options.pop()
            if not chosen:
                break
            undone = chosen.pop()
            stock.move(undone, 1)
            left += len(undone)
            waste -= capacity - sum(undone)
            continue
        stock.move(filling, -1)
        chosen.append(filling)
        left -= len(filling)
        waste += gap
        if not left:
            if len(chosen) < len(best):
                best = [list(pieces) for pieces in chosen]
            undone = chosen.pop()
            stock.move(undone, 1)
            left += len(undone)
            waste -= capacity - sum(undone)
    return best


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces are dealt evenly into groups of about ``group_pieces``, whatever
    their keys, and each group is packed by one task; a corpus wastes at most
    about one sequence per group more than a single packing would. Sequence
    ids are unique over all groups, and offsets leave no gaps.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        group = pd.concat(parts, ignore_index=True)
        waiting: dict[int, list[int]] = {}
        for row, length in enumerate(group["length"].tolist()):
            waiting.setdefault(length, []).append(row)
        sequence = np.empty(len(group), dtype="int64")
        offset = np.empty(len(group), dtype="int64")
        first = TaskContext.get().partitionId() << 32
        whole = waiting.pop(capacity, [])
        bins = [[capacity]] * len(whole) + complete_bins([n for n, rows in waiting.items() for _ in rows], capacity)
        waiting[capacity] = whole
        for number, lengths in enumerate(bins):
            at = 0
            for length in lengths:
                row = waiting[length].pop()
                sequence[row], offset[row] = first + number, at
                at += length
        yield group.assign(sequence_id=sequence, offset=offset)

    return pieces.repartition(groups).mapInPandas(packed, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (CRC-32
    of the piece's ids), ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(narrow, "token-pieces"), capacity)
