import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopstack.llm import periodic_runs as pr


def plain_runs(words, least_words, least_rounds):
    """Every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_rounds * period):
                found.setdefault((start, end - start), period)
            start = max(end - period + 1, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def sequences():
    rng = random.Random(5)
    for case in range(1500):
        letters = rng.choice(["a", "ab", "abc", "abcdefgh"])
        words = [rng.choice(letters) for _ in range(rng.randrange(60))]
        if case % 2:
            unit = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 12)[: rng.randrange(80)]
        yield words


@pytest.mark.parametrize(("least_words", "least_rounds"), [(24, 3), (2, 2), (6, 3)])
def test_runs_equal_a_search_of_all_periods(least_words, least_rounds):
    some = 0
    for words in sequences():
        numbers = pr._word_numbers(words)
        expected = plain_runs(words, least_words, least_rounds)
        assert pr.find_runs(numbers, least_words, least_rounds) == expected, words
        some += len(expected)
    assert some > 500


def test_long_monotonous_texts_end_soon():
    one = np.zeros(100_000, dtype=np.int64)
    assert pr.find_runs(one) == [(0, 100_000, 1)]
    lines = np.tile(np.arange(1000), 100)
    assert pr.find_runs(lines) == [(0, 100_000, 1000)]


def test_collapsed_texts_and_most_repeated_runs(spark):
    chant = "la di da " * 10
    texts = {
        1: f"before {chant}after",
        2: f"{chant} break\n {'x ' * 30}end",
        3: "nothing\tcomes \x0b twice",
        4: None,
        5: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = pr.periodic_runs(docs).withColumn("most", pr.most_repeated(F.col("runs")))
    rows = {row.doc_id: row for row in found.collect()}
    assert [tuple(run) for run in rows[1].runs] == [(1, 30, 3)]
    assert rows[1].collapsed == "before la di da after"
    assert [tuple(run) for run in rows[2].runs] == [(0, 30, 3), (32, 29, 1)]
    assert rows[2].collapsed == "la di da break  x x end"
    assert tuple(rows[2].most) == (32, 29, 1)
    assert [rows[i].collapsed for i in (3, 4, 5)] == ["nothing comes twice", "", ""]
    assert all(rows[i].runs == [] and rows[i].most is None for i in (3, 4, 5))


def test_most_repeated_run_is_chosen_exactly(spark):
    rng = random.Random(6)
    table = [
        [(rng.randrange(5), rng.choice([24, 30, 90, 10**6]), rng.choice([3, 7, 8, 333_333])) for _ in range(rng.randrange(1, 7))]
        for _ in range(100)
    ]
    runs = spark.createDataFrame([(x,) for x in table], "runs array<struct<start: long, length: long, period: long>>")
    for row in runs.withColumn("most", pr.most_repeated(F.col("runs"))).collect():
        assert tuple(row.most) == min(map(tuple, row.runs), key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))


def test_odd_tables(spark):
    schema = "doc_id long, text string, runs int, collapsed string"
    docs = spark.createDataFrame([(None, "a " * 24, 1, "x"), (1, "b", None, None), (1, "b", None, None)], schema)
    assert sorted((row.doc_id or 0, row.collapsed) for row in pr.periodic_runs(docs).collect()) == [(0, "a"), (1, "b"), (1, "b")]
    assert pr.periodic_runs(docs.limit(0)).collect() == []
