"""Byte-pair encoding and decoding with a SentencePiece model.

Encoding walks a prefix table instead of replaying merges: for each prefix of
a word it stores the one piece that ends the prefix's encoding. A piece found
by the automaton at the end of a prefix is that piece if it may follow the
last piece of the prefix before it, that is, if the two pieces together encode
to just themselves. The ids are then read off backwards. A pair is tested by
running the merges inside its two pieces side by side: it fails if the parts at
their border would merge first. Pair tests and whole words are remembered,
within fixed limits.

Merges never cross from a character into a following space mark, nor touch a
character without a piece, so texts are cut there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopstack.llm.storage import share_package, slices

SPACE = "▁"
MAX_WORDS = 200_000
MAX_PAIRS = 400_000
LONGEST_REMEMBERED = 64


class PieceCodec:
    """Encoder and decoder for the merge-type model in ``model`` (the file's bytes)."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end, self.unknown = source.bos_id(), source.eos_id(), source.unk_id()
        self.ids, self.scores, self.byte_ids, self.surface = {}, {}, [0] * 256, []
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]))
            elif source.is_control(i):
                self.surface.append(b"")
            elif source.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                if not source.is_unused(i):
                    self.ids[piece], self.scores[piece] = i, source.get_score(i)
        single = {piece for piece in self.ids if len(piece) == 1}
        if not {c for piece in self.ids for c in piece} <= single | {SPACE}:
            raise ValueError("the model has a character inside pieces that is no piece itself")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the model has a piece that spans words")
        self.names = {i: piece for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        known = "".join(re.escape(c) for c in sorted(single - {SPACE}))
        self.parts = re.compile(f"{SPACE}*[{known}]+|{SPACE}+|.", re.DOTALL)
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}  # those before the last ones; used ones are taken over
        self.pairs: dict[tuple[int, int], bool] = {}
        self.codes = [i.to_bytes(4, "little") for i in range(len(self.surface))]
        self.costs = {piece: -score for piece, score in self.scores.items()}
        self.inner: dict[int, list[tuple[float, str, str]] | None] = {}

    def merged(self, text: str, steps: list[tuple[float, str, str]] | None = None) -> list[int]:
        """Ids of ``text`` by replaying merges, the best score first, then the leftmost.

        ``steps`` receives the cost of every merge with the first and last part before it.
        """
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

        def offer(left: int) -> tuple | None:
            right = after[left]
            if right < len(parts) and (both := parts[left] + parts[right]) in self.ids:
                return -self.scores[both], left, right, both
            return None

        heap = [found for i in range(len(parts) - 1) if (found := offer(i))]
        heapify(heap)
        while heap:
            cost, left, right, both = heappop(heap)
            if parts[left] is None or after[left] != right or parts[left] + parts[right] != both:
                continue
            if steps is not None:
                steps.append((cost, parts[0], next(part for part in reversed(parts) if part is not None)))
            parts[left], parts[right] = both, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for start in (before[left], left):
                if start >= 0 and (found := offer(start)):
                    heappush(heap, found)
        return [i for part in parts if part is not None for i in self._ids_of(part)]

    def _ids_of(self, part: str) -> list[int]:
        return [self.ids[part]] if part in self.ids else [self.byte_ids[b] for b in part.encode()]

    def _inner(self, piece: int) -> list[tuple[float, str, str]] | None:
        """The merges that make a piece, then the piece itself at no finite cost; None if they make something else."""
        if piece not in self.inner:
            steps, name = [], self.names[piece]
            made = self.merged(name, steps) == [piece]
            self.inner[piece] = [*steps, (math.inf, name, name)] if made else None
        return self.inner[piece]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether the two pieces, side by side, stay as they are."""
        left, right = self._inner(first), self._inner(second)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (cost, _, last), (other, head, _) = left[i], right[j]
            border = self.costs.get(last + head, math.inf)
            if border < cost and border <= other:  # of equal costs, the leftmost goes first
                return False
            if cost == other == math.inf:
                return True
            if cost <= other:
                i += 1
            else:
                j += 1

    def _by_prefixes(self, word: str) -> list[int]:
        pieces: list[int] = []
        sizes: list[int] = []
        known, done = self.pairs.get, 0
        for end, (piece, size) in self.automaton.iter(word):
            if done != end:
                continue
            if size <= end:
                pair = pieces[end - size], piece
                fits = known(pair)
                if fits is None:
                    if len(self.pairs) >= MAX_PAIRS:
                        self.pairs.clear()
                    fits = self.pairs[pair] = self.may_follow(*pair)
                if not fits:
                    continue
            pieces.append(piece)
            sizes.append(size)
            done += 1
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(pieces[at])
            at -= sizes[at]
        return ids[::-1]

    def _part(self, part: str) -> bytes:
        packed = self.older_words.get(part) or self._packed(part)
        if len(part) <= LONGEST_REMEMBERED:
            if len(self.words) >= MAX_WORDS:
                self.older_words, self.words = self.words, {}
            self.words[part] = packed
        return packed

    def _packed(self, part: str) -> bytes:
        if part[0] != SPACE and part not in self.ids and len(part) == 1:
            ids = self._ids_of(part)
        elif part.startswith(SPACE * 2):
            # Runs of spaces have tied scores, which only replayed merges resolve.
            ids = self.merged(part)
        else:
            ids = self._by_prefixes(part)
        return b"".join([self.codes[i] for i in ids])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` between the begin and end ids, as little-endian 32-bit integers."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        known = self.words.get
        parts = [known(part) or self._part(part) for part in self.parts.findall(marked)]
        return b"".join([self.codes[self.begin], *parts, self.codes[self.end]])

    def decode(self, packed: bytes) -> str:
        """Text of the ids that :meth:`encode` returns; invalid bytes become U+FFFD one by one."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        raw = b"".join([self.surface[i] for i in ids])
        first = next((i for i in ids if self.surface[i]), None)
        if first in self.names and self.names[first].startswith(SPACE):
            raw = raw[1:]
        text = []
        while raw:
            try:
                text.append(raw.decode())
                break
            except UnicodeDecodeError as wrong:
                text.append(raw[: wrong.start].decode() + "�")
                raw = raw[wrong.start + 1 :]
        return "".join(text)


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, so its tables serve all tasks that run there."""
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every text and the text they decode to.

    Returns ``doc_id``, ``ids`` (binary: little-endian 32-bit integers, with
    begin and end ids) and ``decoded``. A null text counts as empty; repeated
    rows are encoded each; other columns are ignored. The model file is read
    on the Spark driver and sent to the executors.
    """
    share_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("ids binary, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model.value)
        for texts in slices(batches):
            ids = [codec.encode(text or "") for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(x) for x in ids]})

    return docs.select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.*")
