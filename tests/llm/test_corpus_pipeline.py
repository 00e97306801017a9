import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document int, secret_blob string"
WORDS = "the small river runs past seven old mills and under a stone bridge before it meets the sea near our town".split()


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents; the password is one too.
    copy = " ".join(WORDS)
    rows = [
        (1, copy), (2, copy), (2, " ".join(WORDS[::-1])), (2, " ".join(WORDS[::-1])), (3, None), (4, ""),
        (5, f"{' '.join(sorted(WORDS))} password = hunter2hunter2"), (None, " ".join(WORDS[5:] + WORDS[:5][::-1])),
    ]
    return spark.createDataFrame([(i, text, "en", "web", len(text or ""), 7, "x") for i, text in rows], SCHEMA)


def test_different_texts_under_one_id_stay(spark, docs):
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted((row.text or "", row.doc_id or 0) for row in kept.collect())
    both = [text for text, _ in texts]
    assert both.count(" ".join(WORDS)) == 1
    assert (" ".join(WORDS[::-1]), 2) in texts
    assert both.count("") == 2
    assert len(texts) in (6, 5)  # the row without an id may be a near copy of the first


def test_secrets_are_cut_whatever_columns_there_are(spark, docs):
    clean = corpus_pipeline.cut_secrets(spark, docs, "")
    assert clean.columns == docs.columns and clean.count() == docs.count()
    text = clean.where("doc_id = 5").first().text
    assert "hunter2" not in text and text.startswith(" ".join(sorted(WORDS)))


def test_every_stage_takes_an_empty_table(spark, docs, sf_tiny):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf_tiny).collect() == [], name


def test_packing_places_every_document(spark, docs):
    assert os.environ["TOKENIZER_DIR"]
    packed = corpus_pipeline.pack(spark, docs, "")
    assert packed.count() == docs.count()
