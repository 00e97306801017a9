"""CSV and JSON files: raw statistics exports, training splits, person records."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV dialect of the raw statistics files: comma-separated, a header line,
# empty field for NULL, double quotes around values holding a comma or quote,
# and a doubled quote inside quotes.
CSV_OPTIONS = {"sep": ",", "header": "true", "quote": '"', "escape": '"'}


def side_by_side(job: Callable, *arguments: Iterable, at_once: int = 4) -> list:
    """Results of ``job`` for each set of arguments, a few running at a time.

    The jobs must not depend on each other. While the last tasks of one table
    run, the next tables keep the other cores busy.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(job, *arguments))


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """A headered CSV file or folder with column types inferred from the text.

    Inference reads the data once more; ``sampling_ratio`` below 1 trades
    exactness for speed on very large files.
    """
    return (spark.read.options(**CSV_OPTIONS)
            .option("inferSchema", "true").option("samplingRatio", sampling_ratio)
            .csv(path))


def inferred_column_types(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Column names, positions and inferred types of each named CSV file.

    Only the schemas reach the driver; the rows stay in Spark.
    """
    rows = []
    schemas = side_by_side(lambda path: read_csv_inferred(spark, path).schema, files.values())
    for table, schema in zip(files, schemas, strict=True):
        for position, field in enumerate(schema, start=1):
            rows.append((table, field.name, position, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, inferred_type string")


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV parts to a new folder; an existing folder is an error.

    Values are written as stored: no trimming of blanks.
    """
    (df.write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headered CSV parts read with a full schema bound by position."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


# What can become of a CSV record: it is good, or set aside for one of three reasons.
OUTCOMES = ("good", "short", "long", "type")


@dataclass(frozen=True)
class CheckedRecords:
    """A CSV file's records: ``good`` ones with their types, ``rejects`` with ``reason`` and ``record``.

    ``counts`` has the number of records of each outcome.
    """

    good: DataFrame
    rejects: DataFrame
    counts: dict[str, int]


def ingest_csv_checked(spark: SparkSession, path: str, schema: StructType, folder: str) -> CheckedRecords:
    """Store a headered CSV file by declared types in the new ``folder``, and damaged records beside it.

    A record is good if it has a field for every column and each field that is
    not empty reads as its column's type. The others keep their text, with the
    reason ``short`` (fields are missing), ``long`` (there are more) or ``type``.
    Quoted values may span lines, so one task reads a whole file; a table of many
    files is read in parallel. The file is parsed once, into one partition of the
    folder for good records and one for each reason, and records are counted as
    they are written.
    """
    record = "_damaged_record"
    parsed = (
        spark.read.options(**CSV_OPTIONS).options(multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=record)
        .schema(StructType([*schema, StructField(record, StringType())])).csv(path)
    )
    unquoted = F.regexp_replace(record, r'"(?:[^"]++|"")*+"', "")
    fields = _count(unquoted, ",") + 1
    wanted = len(parsed.columns) - 1
    outcome = (
        F.when(F.col(record).isNull(), "good").when(fields < wanted, "short").when(fields > wanted, "long").otherwise("type"))
    counts = Observation()
    (parsed.withColumn("outcome", outcome)
     .observe(counts, *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES])
     .write.partitionBy("outcome").parquet(folder))
    stored = spark.read.schema(StructType([*parsed.schema, StructField("outcome", StringType())])).parquet(folder)
    is_good = F.col("outcome") == "good"
    return CheckedRecords(
        stored.where(is_good).drop(record, "outcome"),
        stored.where(~is_good).select(F.col("outcome").alias("reason"), F.col(record).alias("record")),
        counts.get)


def read_json_records(spark: SparkSession, path: str, multi_line: bool = False,
                      schema: StructType | str | None = None) -> DataFrame:
    """JSON records from a file or folder: one object per line, or with
    ``multi_line`` a file holding an array or an object spread over lines.

    Absent fields are NULL. Records that do not parse land in
    ``_corrupt_record`` when the schema has that column.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


_WHOLE_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# A JSON string literal, escapes included. The quantifiers are possessive, so
# matching takes no stack however long the string is.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def parse_person(payload: Column) -> Column:
    """A struct of ``name``, ``age`` and ``corrupt`` parsed from JSON text.

    The text must be one JSON object, with blanks allowed around and between
    tokens. ``name`` is kept only when it is a JSON string, ``age`` only
    when it is a whole number that fits in 64 bits. An object that repeats a
    field name has no single value for it and is corrupt. Parsing goes through
    Spark's VARIANT type, entirely in the JVM.
    """
    doc = F.try_parse_json(payload)
    trimmed = F.trim(payload, F.lit("\t\n\r "))
    shaped = trimmed.startswith("{") & trimmed.endswith("}")
    # The parser stops after the first value, so text after it would go
    # unnoticed: the payload must hold exactly the brackets, colons and
    # commas of the parsed document (string contents aside).
    outside_text = F.regexp_replace(payload, _STRING_LITERAL, "")
    parsed_text = F.regexp_replace(F.to_json(doc), _STRING_LITERAL, "")
    whole = reduce(lambda a, b: a & b, [
        _count(outside_text, ch) == _count(parsed_text, ch) for ch in "{}[]:,"])
    valid = (doc.isNotNull() & shaped & F.coalesce(whole, F.lit(False))
             & F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False)))
    name_type = F.schema_of_variant(F.variant_get(doc, "$.name", "variant"))
    age_type = F.schema_of_variant(F.variant_get(doc, "$.age", "variant"))
    age_whole = age_type.isin(*_WHOLE_NUMBER_TYPES) | (
        age_type.startswith("DECIMAL(") & age_type.endswith(",0)"))
    return F.struct(
        F.when(valid & (name_type == "STRING"), F.try_variant_get(doc, "$.name", "string")).alias("name"),
        F.when(valid & age_whole, F.try_variant_get(doc, "$.age", "bigint")).alias("age"),
        (~valid).alias("corrupt"),
    )


def parse_person_records(records: DataFrame, payload: str = "payload", key: str = "record_id") -> DataFrame:
    """One row per record: ``key``, name, age and the corrupt flag."""
    return records.select(key, parse_person(F.col(payload)).alias("_p")).select(
        key, "_p.name", "_p.age", "_p.corrupt")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of ``df``, in no set order, with all columns."""
    return df.limit(n)
