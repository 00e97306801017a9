"""Secret scans over an incremental ledger of text versions.

Every version of every text is addressed by the hash of its content. The ledger
keeps the findings of each content under each version of the rules, so a scan
reads only contents it has not seen under the current rules, once each, and
joins the findings back to all places that hold the content. Everything runs as
DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopstack.llm.storage import bound


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count if ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KEY_LABEL = r"[A-Z ]{0,40}PRIVATE KEY-----"
# Between the lines or words of a key: white space, also as escapes, and the signs of quoted text.
KEY_GAP = r"""(?:[\s"',>#]|\\[nrt])"""
# All up to the END line. Without one, header fields, then long runs of base64 and the short one that ends the last line.
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_LABEL}"
    rf"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END {KEY_LABEL}"
    rf"|(?:{KEY_GAP}*+(?:Proc-Type|DEK-Info|Comment): [^\n\\]*+)*+"
    rf"(?:(?:{KEY_GAP}*+[A-Za-z0-9+/=]{{16,}}+)++"
    rf"(?:{KEY_GAP}++[A-Za-z0-9+/=]++(?:(?<==)|(?=[\x20\t]*+(?:$|[\r\n\\\"']))))?+)?+)"
)

RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def rules_version(rules: tuple[SecretRule, ...] = RULES) -> str:
    """A name for these rules that changes whenever one of them does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _spans_of(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of the rule's matches, in code points, from the text between them."""

    def located(gaps: Column) -> Column:
        matched = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        lengths = F.zip_with(
            F.transform(matched, F.length), F.transform(tested, F.length),
            lambda whole, part: F.struct(whole.alias("whole"), part.alias("part")),
        )
        steps = F.zip_with(
            F.slice(gaps, F.lit(1), F.size(gaps) - 1), lengths,
            lambda gap, size: F.struct(F.length(gap).alias("gap"), size["whole"].alias("whole"), size["part"].alias("part")),
        )

        def step(acc: Column, match: Column) -> Column:
            start = acc["at"] + match["gap"]
            end = start + match["whole"]
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            spans = F.when(match["part"] >= rule.min_length, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
            return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

        empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(steps, empty, step, lambda acc: acc["spans"])

    gaps = F.split(text, rule.pattern, -1)
    return bound(gaps, lambda gaps: F.when(F.size(gaps) > 1, located(gaps)).otherwise(F.array().cast(SPANS)))


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All spans of ``text`` by start, then by the order of the rules."""
    found = F.concat(*[_spans_of(text, rule, rank) for rank, rule in enumerate(rules)])
    return F.sort_array(found)


def scan_versions(versions: DataFrame, ledger_dir: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``versions`` with ``secret_spans``, scanning only contents new to the ledger.

    ``versions`` has a ``text`` column; all of its columns and rows are kept,
    and a column called ``secret_spans`` is replaced. A null text counts as
    empty. ``ledger_dir`` is a Parquet folder, made if missing, to which the
    findings of new contents are added; a stopped run adds none and can be
    repeated. One run may write to a ledger at a time.
    """
    spark = versions.sparkSession
    version = rules_version(rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    nothing = spark.range(0).select(
        F.lit("").alias("blob_id"), F.lit("").alias("rule_version"), F.array().cast(SPANS).alias("spans")
    )
    nothing.write.mode("append").parquet(ledger_dir)
    ledger = spark.read.schema(nothing.schema).parquet(ledger_dir)
    seen = ledger.where(F.col("rule_version") == version).select("blob_id")
    blobs = versions.select(F.sha2(text, 256).alias("blob_id"), text.alias("text")).dropDuplicates(["blob_id"])
    unseen = blobs.join(seen, "blob_id", "left_anti")
    unseen.select(
        "blob_id", F.lit(version).alias("rule_version"), secret_spans(F.col("text"), rules).alias("spans")
    ).write.mode("append").parquet(ledger_dir)

    found = (
        spark.read.schema(nothing.schema).parquet(ledger_dir)
        .where((F.col("rule_version") == version) & (F.size("spans") > 0))
        .select(F.col("blob_id").alias("secret_blob"), F.col("spans").alias("secret_spans"))
    )
    names = [name for name in versions.columns if name != "secret_spans"]
    placed = versions.select(*names).alias("version").join(
        found.alias("found"), F.sha2(text, 256) == F.col("found.secret_blob"), "left"
    )
    spans = F.coalesce("found.secret_spans", F.array().cast(SPANS)).alias("secret_spans")
    return placed.select("version.*", spans)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, overlapping ones together, replaced by ``mark``."""

    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        fresh = (span["start"] >= acc["at"]) | (acc["at"] == 0)
        added = F.when(fresh, F.concat(acc["text"], gap, F.lit(mark))).otherwise(acc["text"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), added.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, start, step, lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
