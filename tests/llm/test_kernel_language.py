import random

from hoopstack.llm import kernel_language


def test_every_language_of_a_corpus_is_learned(spark):
    rng = random.Random(9)
    # Made-up languages, each with letters of its own beside common ones.
    rows = []
    for number in range(70):
        letters = "aeo" + "".join(chr(0x4E00 + 40 * number + i) for i in range(12))
        for i in range(12):
            text = " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
            rows.append((len(rows), text, f"l{number:02}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predicted = kernel_language.with_language(docs, kernel_language.fit_language_kernel(docs)).collect()
    assert {row.lang_pred for row in predicted} == {f"l{number:02}" for number in range(70)}
    known = {doc_id: lang for doc_id, _, lang in rows}
    assert sum(row.lang_pred == known[row.doc_id] for row in predicted) > 0.95 * len(rows)

    odd = spark.createDataFrame([(1, "½ ² 12 _"), (2, None), (3, ""), (4, "ª")], "doc_id long, text string")
    found = kernel_language.with_language(odd, kernel_language.fit_language_kernel(docs)).collect()
    assert [row.lang_pred == "und" for row in sorted(found, key=lambda row: row.doc_id)] == [True, True, True, False]
