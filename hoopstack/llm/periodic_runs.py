"""Periodic runs: stretches of a text in which the same words come round again and again.

A run of period q repeats its words q places later, so its first word and the
one q places on begin the same long sequence of words. Suffixes of the text are
sorted, and neighbours in that order are united from the longest common prefix
to the shortest, as Kruskal's algorithm unites trees. Each class keeps its
positions in order. Two positions that become neighbours in a class, no further
apart than the common prefix is long, are the seed of a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopstack.llm.storage import share_package, slices

LEAST_WORDS = 24
LEAST_ROUNDS = 3


def _word_numbers(words: list[bytes]) -> np.ndarray:
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))


def _sorted_suffixes(numbers: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the common prefix of each with the next one.

    Ranks of all stretches of 1, 2, 4 ... words are found by doubling. If
    no stretch of ``least`` words or fewer comes twice, nothing is returned.
    """
    size, length, levels = len(numbers), 1, []
    ranks = numbers
    while True:
        # One more rank, below all others, stands for the end of the text.
        levels.append(np.append(ranks, -1).astype(np.int32))
        if int(ranks.max()) + 1 == size:
            break
        behind = np.full(size, -1, dtype=np.int64)
        behind[: max(size - length, 0)] = ranks[length:]
        ranks = np.unique(ranks * (size + 1) + behind + 1, return_inverse=True)[1]
        length *= 2
    if length <= least:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    order = np.argsort(ranks)
    first, second = order[:-1], order[1:]
    common = np.zeros(size - 1, dtype=np.int64)
    for ranks in reversed(levels):
        common += length * (ranks[first + common] == ranks[second + common])
        length //= 2
    return order, common


def _merged(large: list[int], small: list[int]) -> list[int]:
    if len(small) * 32 < len(large):
        for position in small:
            large.insert(bisect_left(large, position), position)
    else:
        large += small
        large.sort()
    return large


def find_runs(
    numbers: np.ndarray, least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS
) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a sequence of word numbers, by start and period.

    A run is a stretch with smallest period q, of ``least_words`` words and
    ``least_rounds`` (2 or more) times q at least, that cannot be extended.
    """
    # The words of a run that come again q places later are at least so many.
    least = -(-least_words * (least_rounds - 1) // least_rounds)
    if len(numbers) < least_words:
        return []
    order, common = _sorted_suffixes(numbers, least)
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    class_of: dict[int, int] = {}
    positions: dict[int, list[int]] = {}

    def class_with(position: int) -> int:
        top = position
        while (above := class_of.setdefault(top, top)) != top:
            top = above
        while position != top:
            class_of[position], position = top, class_of[position]
        return top

    periods: dict[tuple[int, int], int] = {}
    for left, right, prefix in zip(
        order[edges].tolist(), order[edges + 1].tolist(), common[edges].tolist(), strict=True
    ):
        one, other = class_with(left), class_with(right)
        large, small = positions.pop(one, [one]), positions.pop(other, [other])
        if len(large) < len(small):
            one, other, large, small = other, one, small, large
        for position in small:
            at = bisect_left(large, position)
            for low, high in ((large[at - 1] if at else None, position), (position, large[at] if at < len(large) else None)):
                if low is None or high is None or (period := high - low) > prefix:
                    continue
                length = period + prefix
                if length < max(least_words, least_rounds * period) or low and numbers[low - 1] == numbers[high - 1]:
                    continue
                # Several of its periods may be found for a run; the smallest one counts.
                periods[low, length] = min(period, periods.get((low, length), period))
        class_of[other] = one
        positions[one] = _merged(large, small)
    return sorted(((start, length, period) for (start, length), period in periods.items()), key=lambda x: (x[0], x[2]))


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without the later rounds of any run."""
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS) -> DataFrame:
    """Every run of every text, and the text with one round of each.

    Words are what white space of ASCII separates. Returns ``doc_id``; ``runs``,
    an array of ``start`` (a word's number from 0), ``length`` and ``period``, by
    start and period; and ``collapsed``, the words outside the later rounds of
    all runs, joined by single spaces. A null or empty text has no runs and
    collapses to an empty one. Repeated rows are read each; other columns are
    ignored.
    """
    share_package(docs.sparkSession)

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            rows = []
            for text in texts:
                words = (text or "").encode().split()
                runs = find_runs(_word_numbers(words), least_words, least_rounds)
                named = [{"start": start, "length": length, "period": period} for start, length, period in runs]
                rows.append((named, _kept(words, runs)))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def most_repeated(runs: Column) -> Column:
    """The run with the most rounds for its period, the first of equal ones; null if there is none.

    Rounds are compared exactly, as fractions.
    """

    def earlier(one: Column, other: Column) -> Column:
        more = one["length"] * other["period"] - other["length"] * one["period"]
        tied = F.when(one["start"] != other["start"], one["start"] - other["start"]).otherwise(one["period"] - other["period"])
        return F.signum(F.when(more != 0, -more).otherwise(tied)).cast("int")

    return F.get(F.array_sort(runs, earlier), 0)
