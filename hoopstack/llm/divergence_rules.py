"""Quality rules from distribution divergence, in DataFrame functions only.

Every document gets a histogram of character classes and one of common words.
Each is compared with references for the languages of the corpus by
Jensen-Shannon distance; a document far from every language is rejected. The
common words and the references, which are medians, come from the corpus
itself, so junk that makes up less than half of a language does not shift them. Very short texts have noisy histograms and are
only judged above minimum lengths.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopstack.llm.storage import bound, stored

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8

COMMON_WORDS = 12
CHAR_CLASSES = ("lower", "upper", "digit", "space", "punctuation", "other")


@dataclass(frozen=True)
class DivergenceLimits:
    """Largest accepted distances (0 to 1) and the lengths from which they apply."""

    max_class_distance: float = 0.20
    min_chars: int = 300
    max_word_distance: float = 0.25
    min_words: int = 100


@dataclass(frozen=True)
class LanguageReference:
    """Usual shares of the character classes, and of the common words and then all others."""

    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), WORD_GAP)


def common_words(docs: DataFrame, min_words: int = 100) -> dict[str, list[str]]:
    """The most widespread words of every ``lang``, at most ``COMMON_WORDS`` each.

    Only words in more than half of a language's texts of ``min_words`` words
    count, as the median share of any other is 0. What reaches the Spark driver
    is one row per language.
    """
    words = docs.where(F.col("lang").isNotNull()).select("lang", _words(F.col("text")).alias("words"))
    # No word of a longer text is empty, so the empty string counts the texts.
    each = F.explode(F.array_append(F.array_distinct("words"), F.lit(""))).alias("word")
    found = words.where(F.size("words") >= min_words).select("lang", each).groupBy("lang", "word").agg(F.count("*").alias("n"))
    spread = stored(found, "word-spread")
    texts = spread.where(F.col("word") == "").select("lang", F.col("n").alias("texts"))
    usual = spread.where(F.col("word") != "").join(F.broadcast(texts), "lang").where(2 * F.col("n") > F.col("texts"))
    order = F.struct((-F.col("n")).alias("n"), F.length("word").alias("length"), "word")
    first = F.slice(F.sort_array(F.collect_list(order)), 1, COMMON_WORDS)["word"].alias("words")
    return {row["lang"]: row["words"] for row in usual.groupBy("lang").agg(first).collect()}


def _repeated_words(hashes: Column) -> Column:
    """Words covered by 8-word windows that occur at least twice in the text.

    ``hashes`` holds a 64-bit hash of every window, in text order. Only texts
    with a repeat pay for the sort that finds which windows they are.
    """

    def covered(ordered: Column) -> Column:
        def repeats(entry: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            return F.coalesce(before == entry["hash"], F.lit(False)) | F.coalesce(after == entry["hash"], F.lit(False))

        starts = F.sort_array(F.transform(F.filter(ordered, repeats), lambda entry: entry["at"]))
        # Each start adds its window, less what the window before it covers.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda acc, at: F.struct(
                (at + WINDOW).alias("end"),
                (acc["words"] + at + WINDOW - F.greatest(acc["end"], at)).alias("words"),
            ),
            lambda acc: acc["words"],
        )

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bound(ordered, covered)).otherwise(0)


def measure_texts(docs: DataFrame, *keep: str, vocabulary: Iterable[str] = ()) -> DataFrame:
    """Word, line and repetition counts and both histograms of every text.

    Returns the columns named in ``keep``, then ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_chars``,
    ``class_counts`` (in the order of ``CHAR_CLASSES``) and ``word_counts`` (a
    map of the words of ``vocabulary`` that occur). A null text counts as an empty one. Other
    columns of ``docs`` are not read.
    """
    kept = F.struct(*keep).alias("kept")
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    # What remains without its lower-case letters is short in most scripts.
    rest = F.regexp_replace("text", r"\p{Ll}+", "").alias("rest")
    words = _words(F.col("text")).alias("words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def without(pattern: str) -> Column:
        return F.length("rest") - F.length(F.regexp_replace("rest", pattern, ""))

    def joined(codes: Column, span: int) -> Column:
        # Hashes of twice as many words, from those of ``span`` words each.
        later = F.slice(codes, span + 1, F.greatest(F.size(codes) - span, F.lit(0)))
        return F.zip_with(codes, later, lambda a, b: F.xxhash64(a, b))

    def windows(codes: Column) -> Column:
        whole = F.greatest(F.size(codes) - (WINDOW - 1), F.lit(0))
        pairs = bound(codes, lambda c: joined(c, 1))
        fours = bound(pairs, lambda c: joined(c, 2))
        return F.slice(bound(fours, lambda c: joined(c, 4)), F.lit(1), whole)

    def occurrences(common: Column) -> Column:
        def counted(names: Column) -> Column:
            return F.map_from_arrays(names, F.transform(names, lambda name: F.size(F.filter(common, lambda w: w == name))))

        return bound(F.array_distinct(common), counted)

    split = docs.select(kept, text).select(
        "kept", F.length("text").alias("n_chars"), rest, words, (trimmed == "").alias("blank"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    )
    counted = split.select(
        "kept", "n_chars", "n_dup_lines",
        F.when(F.col("blank"), 0).otherwise(F.size("words")).alias("n_words"),
        without(WORD_GAP).alias("space"),
        without(r"\p{Lu}+").alias("upper"),
        without(r"\p{N}+").alias("digit"),
        without(r"[.,;:!?'\"()-]+").alias("punctuation"),
        without(r"[#*$%&|<>]+").alias("n_symbols"),
        F.length("rest").alias("n_rest"),
        bound(F.transform("words", lambda w: F.xxhash64(w)), windows).alias("hashes"),
        bound(F.filter("words", lambda w: w.isin(*vocabulary)), occurrences).alias("word_counts"),
    )
    lower = F.col("n_chars") - F.col("n_rest")
    other = F.col("n_rest") - F.col("space") - F.col("upper") - F.col("digit") - F.col("punctuation")
    return counted.select(
        *[F.col("kept")[name].alias(name) for name in keep],
        F.col("n_words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("space")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        bound(F.col("hashes"), _repeated_words).cast("long").alias("n_repeat_words"),
        F.col("n_chars").cast("long").alias("n_chars"),
        F.array(lower, F.col("upper"), F.col("digit"), F.col("space"), F.col("punctuation"), other).alias("class_counts"),
        "word_counts",
    )


def base_failed() -> Column:
    """Too few words, or more than 30 percent of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _normalized(shares: list[float | None]) -> list[float]:
    values = [share or 0.0 for share in shares]
    total = sum(values)
    return [value / total for value in values] if total else values


def _with_rest(shares: list[float | None]) -> list[float]:
    values = [share or 0.0 for share in shares]
    return [*values, max(0.0, 1.0 - sum(values))]


def language_references(
    measured: DataFrame, common: dict[str, list[str]], min_words: int = 100
) -> dict[str, LanguageReference]:
    """Median class and common-word shares of every language.

    ``measured`` is the result of :func:`measure_texts` with ``lang`` kept and
    all words of ``common`` counted. The medians come from one aggregation over
    all rows; what reaches the Spark driver is one row per language. A language
    without rows of ``min_words`` words has no reference.
    """
    lists = [part for lang, words in common.items() for part in (F.lit(lang), F.lit(words))]
    own = F.create_map(*lists)[F.col("lang")] if lists else F.array().cast("array<string>")
    classes = [
        F.percentile_approx(F.col("class_counts")[i] / F.col("n_chars"), 0.5).alias(f"class_{i}")
        for i in range(len(CHAR_CLASSES))
    ]
    words = [
        F.percentile_approx(F.coalesce(F.col("word_counts")[F.get("own", F.lit(i))], F.lit(0)) / F.col("n_words"), 0.5).alias(f"word_{i}")
        for i in range(COMMON_WORDS)
    ]
    usable = F.col("lang").isNotNull() & (F.col("n_words") >= min_words) & ~base_failed()
    rows = measured.where(usable).withColumn("own", own).groupBy("lang").agg(*classes, *words).collect()
    return {
        row["lang"]: LanguageReference(
            _normalized([row[f"class_{i}"] for i in range(len(CHAR_CLASSES))]),
            common.get(row["lang"], []),
            _with_rest([row[f"word_{i}"] for i in range(len(common.get(row["lang"], [])))]),
        )
        for row in sorted(rows, key=lambda row: row["lang"])
    }


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def jensen_shannon(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of shares of the same bins."""

    def part(p: Column, q: Column) -> Column:
        def own(share: Column) -> Column:
            return F.when(share > 0, share * F.log2(2 * share / (p + q))).otherwise(0.0)

        return own(p) + own(q)

    return F.sqrt(F.greatest(_total(F.zip_with(shares, reference, part)) / 2, F.lit(0.0)))


def _wordless_distance(reference: LanguageReference) -> float:
    """Distance of a text with none of the common words."""
    rest = reference.word_shares[-1]
    both = log2(2 / (1 + rest)) + (rest * log2(2 * rest / (1 + rest)) if rest else 0.0)
    return sqrt(max(0.0, 1 - rest + both) / 2)


def judge(
    measured: DataFrame, references: dict[str, LanguageReference], limits: DivergenceLimits = DivergenceLimits()
) -> DataFrame:
    """Adds ``base_failed``, both distances to the nearest language and ``kept``.

    A language whose common words are so rare that a text without them would
    pass tells nothing by its words: no text is compared with them, and the
    texts of that language have no word distance. Without references (an empty
    corpus, or no known language) the distances are null and only the base
    rules decide.
    """
    characters = F.greatest(F.col("n_chars"), F.lit(1))
    n_words = F.greatest(F.col("n_words"), F.lit(1))
    telling = {lang: r for lang, r in references.items() if _wordless_distance(r) > limits.max_word_distance}
    class_distance = word_distance = F.lit(None).cast("double")
    if references:
        known = F.array(*[F.lit(r.class_shares) for r in references.values()])
        classes = F.transform("class_counts", lambda count: count / characters)
        class_distance = bound(classes, lambda c: F.array_min(F.transform(known, lambda r: jensen_shannon(c, r))))
    if telling:
        lists = F.array(*[
            F.struct(F.lit(r.words).alias("words"), F.lit(r.word_shares).alias("shares")) for r in telling.values()
        ])

        def distance(reference: Column) -> Column:
            shares = F.transform(reference["words"], lambda w: F.coalesce(F.col("word_counts")[w], F.lit(0)) / n_words)
            whole = bound(shares, lambda s: F.array_append(s, F.greatest(1 - _total(s), F.lit(0.0))))
            return jensen_shannon(whole, reference["shares"])

        compared = F.col("lang").isNull() | F.col("lang").isin(*telling)
        word_distance = F.when(compared, F.array_min(F.transform(lists, distance)))

    def accepted(distance: str, most: float) -> Column:
        return F.coalesce(F.col(distance) <= most, F.lit(True))

    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("class_distance", class_distance)
        .withColumn("word_distance", word_distance)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & ((F.col("n_chars") < limits.min_chars) | accepted("class_distance", limits.max_class_distance))
            & ((F.col("n_words") < limits.min_words) | accepted("word_distance", limits.max_word_distance)),
        )
    )


def _judged(docs: DataFrame, keep: str, limits: DivergenceLimits) -> DataFrame:
    common = common_words(docs)
    vocabulary = sorted({word for words in common.values() for word in words})
    measured = stored(measure_texts(docs, keep, "lang", vocabulary=vocabulary), "text-measures")
    return judge(measured, language_references(measured, common), limits)


def divergence_verdicts(docs: DataFrame, limits: DivergenceLimits = DivergenceLimits()) -> DataFrame:
    """One verdict per row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``class_distance`` and ``word_distance``. Null and empty texts have no
    words and fail the base rules; repeated rows each get their own row;
    further columns are ignored. A document is compared with every
    language, whatever its ``lang``; see :func:`judge` for the exception.
    """
    return _judged(docs, "doc_id", limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance",
    )


def accepted_documents(docs: DataFrame, limits: DivergenceLimits = DivergenceLimits()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all of their columns."""
    whole = docs.select(F.struct("*").alias("row"), "text", "lang")
    return _judged(whole, "row", limits).where("kept").select("row.*")
