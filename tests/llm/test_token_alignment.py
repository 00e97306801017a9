import json
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hoopstack.llm import token_alignment as ta

TEXTS = [
    None, "", " ", "plain words only", "It's 12,345.67 naïve cafés — 東京タワー 🏀🏀", "two  spaces \n and\tlines",
    "a ▁ mark", "<|endoftext|> and </s> <0x41>", "xyz" * 60, "a\x00b \x85 \xa0 c", " leading",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner(paths):
    with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
        return ta.Aligner(a.read(), b.read())


def plainly_aligned(text, paths, surface, _loaded={}):
    """Counts, groups and linked ids of a text, token by token."""
    if not _loaded:
        _loaded["a"] = Tokenizer.from_file(paths[0])
        _loaded["a"].encode_special_tokens = True
        _loaded["b"] = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    if not text:
        return 0, 0, "", []
    whole = (" " + text).encode()
    ids = _loaded["a"].encode(" " + text, add_special_tokens=False).ids, _loaded["b"].encode(text)
    if any(b"".join(surface[k][i] for i in ids[k]) != whole for k in (0, 1)):
        return 0, 0, "", []
    ends = []
    for k in (0, 1):
        at, places = 0, {}
        for i in ids[k]:
            at += len(surface[k][i])
            places[at] = i
        ends.append(places)
    groups, links, before = [], [], 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        inside = [",".join(str(i) for place, i in ends[k].items() if before < place <= end) for k in (0, 1)]
        groups.append("|".join(inside))
        links.append((ends[0][end], ends[1][end]))
        before = end
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("size", [1 << 16, 40])
def test_groups_links_and_scores_equal_plain_code(spark, sf_tiny, paths, aligner, size):
    rng = random.Random(2)
    real = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text").limit(40).collect()
    made_up = ["".join(rng.choices("ab  \n'st.,19éж中🏀", k=rng.randrange(150))) for _ in range(60)]
    texts = TEXTS + made_up + [row.text for row in real] + [real[0].text] * 2
    expected = [plainly_aligned(text, paths, aligner.surface) for text in texts]
    counts = Counter(link for _, _, _, links in expected for link in links)
    highest = Counter()
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)

    aligned = ta.align_tokens(documents(spark, texts), *paths, size).persist()
    scored = ta.with_link_scores(aligned, ta.link_counts(aligned), len(aligner.surface[1]))
    found = {row.doc_id: row for row in scored.collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[i]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups), texts[i]
        numbers = [a * len(aligner.surface[1]) + b for a, b in links]
        assert np.frombuffer(row.links, dtype="<u8").tolist() == numbers
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)


def test_ranks_give_the_ids_of_the_tokenizer(aligner, paths):
    # Made-up texts of letters, signs and white space that meet every branch of the split.
    rng = random.Random(5)
    texts = TEXTS[1:] + ["".join(rng.choices("abestvr'  \n\u3000é漢🏀1٣!\u0300", k=rng.randrange(60))) for _ in range(3000)]
    assert aligner.by_rank is not None
    for text, coded in zip(texts, aligner.a.encode_batch(texts, add_special_tokens=False), strict=True):
        assert aligner.by_rank.encode_ordinary(text) == aligner.ids_a(text) == coded.ids, text
    assert sum(len(aligner.surface[0][i]) for i in aligner.ids_a("\n" * 1_500_000)) == 1_500_000


def test_other_byte_level_tokenizers_are_not_read_as_ranks(paths):
    with open(paths[0], encoding="utf-8") as file:
        source = json.load(file)
    merges = source["model"]["merges"]
    source["model"]["merges"] = [merges[1], merges[0], *merges[2:]]
    assert ta.rank_encoding(json.dumps(source)) is None
    source["model"]["merges"] = merges
    source["pre_tokenizer"]["add_prefix_space"] = True
    assert ta.rank_encoding(json.dumps(source)) is None


def test_joining_fragments_is_associative(aligner):
    text = "Some longer words, cut anywhere: internationalisation naïveté 東京タワー and 1234567890."
    whole = (" " + text, 0, len(text.encode()) + 1)
    rng = random.Random(3)
    for _ in range(50):
        cuts = sorted(rng.sample(range(1, whole[2]), 6))
        ranges = [(whole[0], low, high) for low, high in zip([0, *cuts], [*cuts, whole[2]], strict=True)]
        parts = list(aligner.fragments(ranges))
        while len(parts) > 1:  # in any order
            at = rng.randrange(len(parts) - 1)
            parts[at : at + 2] = [ta.join(parts[at], parts[at + 1])]
        assert ta.finished(parts[0]) == ta.finished(next(aligner.fragments([whole])))


def test_ranges_cover_a_text_once_and_reread_little():
    rng = random.Random(4)
    for size in (1, 3, 10):
        for _ in range(200):
            text = "".join(rng.choices("aé ", weights=[9, 2, rng.choice([0, 1, 4])], k=rng.randrange(1, 90)))
            ranges = list(ta.byte_ranges(text, size))
            assert b"".join(words.encode()[low:high] for words, low, high in ranges) == f" {text}".encode()
            longest = max(map(len, text.split(" ")))
            assert all(len(words) <= 3 * (size + longest) + text.count("  ") + 3 for words, _, _ in ranges)


def test_odd_tables(spark, paths):
    schema = "doc_id long, text string, links string, n_a int"
    docs = spark.createDataFrame([(None, "word", "x", 1), (2**60 + 1, "a b c " * 30, None, None), (2**60 + 1, "a b c " * 30, None, None)], schema)
    for table, rows in ((docs, 3), (docs.limit(0), 0)):
        aligned = ta.align_tokens(table, *paths, 50)
        scored = ta.with_link_scores(aligned, ta.link_counts(aligned), 32_000)
        assert sorted(row.doc_id or 0 for row in scored.collect()) == [0, 2**60 + 1, 2**60 + 1][:rows]
