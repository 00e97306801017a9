import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from hoopstack.llm import byte_codec

# The split that the rank files of byte-level tokenizers are meant for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "", " ", "   \n\n  two  spaces ", "It's we'll THEY'RE 'til", "naïve café — 東京 🏀🏀 12345 ½²",
    "a<|endoftext|>b", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "\x00\x1c\x1d\x85\xa0 x", "é‍👩‍👩‍👧",
]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = byte_codec.read_ranks(file.read())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def numbers(packed):
    return np.frombuffer(packed, dtype="<u4").tolist()


def test_ids_and_bytes_equal_the_rank_based_library(spark, sf_tiny, ranks_path, library):
    rng = random.Random(1)
    alphabet = "ab  \n'st.,19éßжשع中🏀́ \xa0"
    made_up = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)]
    real = [row.text for row in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text").collect()]
    texts = TEXTS + made_up + real
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    coded = byte_codec.decode_ids(byte_codec.encode_texts(docs, ranks_path), ranks_path)
    found = {row.doc_id: row for row in coded.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert numbers(found[i].ids) == library.encode_ordinary(text or ""), text
        assert found[i].decoded == (text or "").encode()


def test_starts_are_the_characters_where_tokens_begin(ranks_path, library):
    tokenizer = byte_codec.tokenizer_from_ranks(library._mergeable_ranks).to_str()
    codec = byte_codec.ByteCodec(tokenizer)
    ids, starts = codec.encode(TEXTS)
    for text, packed, places in zip(TEXTS, ids, starts, strict=True):
        character_of_byte = [i for i, character in enumerate(text) for _ in character.encode()]
        sizes = [len(codec.surface[i]) for i in numbers(packed)]
        first_bytes = np.cumsum([0, *sizes])[:-1]
        assert numbers(places) == [character_of_byte[byte] for byte in first_bytes], text


def test_long_texts_are_cut_without_a_trace(monkeypatch, ranks_path, library):
    codec = byte_codec.ByteCodec(byte_codec.tokenizer_from_ranks(library._mergeable_ranks).to_str())
    texts = ["one two  three 'll four's \n five\x1c six " * 20, "x" * 300, "", "a b c d e f g h " * 9]
    whole = codec.encode(texts)
    for size in (1, 7, 50):
        monkeypatch.setattr(byte_codec, "BATCH_CHARACTERS", size)
        assert codec.encode(texts) == whole
    assert numbers(whole[0][0]) == library.encode_ordinary(texts[0])


def test_only_stretches_too_long_to_split_need_the_slower_tokenizer(monkeypatch, ranks_path, library):
    codec = byte_codec.ByteCodec(byte_codec.tokenizer_from_ranks(library._mergeable_ranks).to_str())
    texts = [*TEXTS, "one two " * 50_000]
    ids, _ = codec.encode(texts)
    assert "tokenizer" not in vars(codec)
    assert [numbers(packed) for packed in ids[:-1]] == [library.encode_ordinary(text) for text in TEXTS]
    breaks = "\n" * 1_000_000
    (long_ids,), _ = codec.encode([breaks])
    assert "tokenizer" in vars(codec)
    assert codec.decode(long_ids) == breaks.encode()
    monkeypatch.setattr(byte_codec, "SPLIT_CHARACTERS", 0)
    assert codec.encode(texts)[0] == ids


def test_characters_cut_between_tokens_are_marked(spark, ranks_path):
    docs = spark.createDataFrame([(1, "x 🏀"), (2, None)], "doc_id long, text string")
    coded = byte_codec.encode_texts(docs, ranks_path)
    # All but the last token: the ball's last byte or bytes are missing.
    cut = coded.withColumn("ids", F.expr("substring(ids, 1, greatest(length(ids) - 4, 0))"))
    rows = byte_codec.decode_ids(cut, ranks_path).withColumn("text", byte_codec.readable(F.col("decoded"))).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert texts == {1: "x �", 2: ""}


def test_odd_tables(spark, ranks_path):
    schema = "doc_id long, text string, ids string, starts int, decoded string"
    docs = spark.createDataFrame([(None, "a", "x", 1, "y"), (1, None, None, None, None), (1, "b", "", 0, ""), (1, "b", "", 0, "")], schema)
    for table, rows in ((docs, 4), (docs.limit(0), 0)):
        coded = byte_codec.decode_ids(byte_codec.encode_texts(table, ranks_path), ranks_path)
        assert coded.columns == ["doc_id", "ids", "starts", "decoded"]
        assert coded.count() == rows
    assert sorted(bytes(row.decoded) for row in byte_codec.decode_ids(byte_codec.encode_texts(docs, ranks_path), ranks_path).collect()) == [b"", b"a", b"b", b"b"]
