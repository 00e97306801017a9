"""Stored tables: create, replace, read, restore, list and drop.

Tables are managed tables of the session catalog, always replaced whole. The
table format is an argument (Parquet by default; Delta where installed).

New rows with the stored columns go to a folder of their own, and one catalog
step then points the table at it. A write that stops at any moment leaves the
table as it was, and the folders of earlier versions stay: they can be read by
number and restored without copying (:func:`read_version`,
:func:`restore_version`). A format with versions of its own keeps them itself.

A replacement with other columns, and any of a partitioned table, is written as
a table beside the live one, which then takes its name. Its versions start anew.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopstack.sources.workspace import scratch_path, unique_name

DEFAULT_FORMAT = "parquet"


def quote(name: str) -> str:
    """Back-quote each part of a possibly qualified name."""
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def fresh_database(spark: SparkSession, prefix: str = "hoopstack") -> str:
    """Create an empty database with its own folder under the work folder."""
    name = unique_name(prefix)
    location = scratch_path(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE {quote(name)} LOCATION '{location}'")
    return name


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(column.isPartition for column in spark.catalog.listColumns(name))


def _rename(spark: SparkSession, name: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(to)}")
    if _is_partitioned(spark, to):
        # A rename moves the folder; register its partitions again.
        spark.sql(f"ALTER TABLE {quote(to)} RECOVER PARTITIONS")


def _set_aside(spark: SparkSession, name: str) -> str | None:
    """The table that a replacement, stopped between its two renames, took ``name`` from last."""
    db, table = _split(name)
    if db and not spark.catalog.databaseExists(db):
        return None
    inside = f" IN {quote(db)}" if db else ""
    aside = spark.sql(f"SHOW TABLES{inside} LIKE '{table.lower()}_retired_*'").filter(~F.col("isTemporary"))
    newest = aside.agg(F.max("tableName")).first()[0]  # names begin with the time
    return f"{db}.{newest}" if db and newest else newest


# --------------------------------------------------------------------------
# Versions of a table


@dataclass(frozen=True)
class Version:
    """A complete version of a stored table."""

    number: int
    folder: str
    restored_from: int | None
    is_current: bool


_VERSION = "stored.version."
_RESTORES = "stored.restores."


def _detail(spark: SparkSession, name: str, key: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").filter(F.col("col_name") == key).collect()
    return rows[-1].data_type  # details follow the columns


def _folder_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def table_versions(spark: SparkSession, name: str) -> list[Version]:
    """The complete versions of a stored table, the first one with number 0.

    The current one is the latest in the folder that the table points at.
    Later entries belong to writes that stopped before their last step.
    """
    location = _detail(spark, name, "Location")
    properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}
    folders = {int(key[len(_VERSION):]): value for key, value in properties.items() if key.startswith(_VERSION)}
    folders = folders or {0: location}
    current = max(number for number, folder in folders.items() if _folder_name(folder) == _folder_name(location))
    restored = {number: properties.get(f"{_RESTORES}{number}") for number in folders}
    return [
        Version(number, folders[number], int(restored[number]) if restored[number] else None, number == current)
        for number in sorted(folders) if number <= current
    ]


def _point_at(spark: SparkSession, name: str, folder: str, restored_from: int | None = None) -> None:
    """Make ``folder`` the next version of the table; the last statement alone decides."""
    versions = table_versions(spark, name)
    number = versions[-1].number + 1
    noted = {f"{_VERSION}{number}": folder, f"{_RESTORES}{number}": "" if restored_from is None else restored_from}
    if number == 1:
        noted[f"{_VERSION}0"] = versions[0].folder
    pairs = ", ".join(f"'{key}' = '{value}'" for key, value in noted.items())
    spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ({pairs})")
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{folder}'")


def _version(spark: SparkSession, name: str, number: int) -> Version:
    versions = table_versions(spark, name)
    for version in versions:
        if version.number == number:
            return version
    raise ValueError(f"Table {name} has no version {number}, only 0 to {versions[-1].number}")


def read_version(spark: SparkSession, name: str, number: int) -> DataFrame:
    """The rows of one version of a stored table; an unknown number is an error."""
    version = _version(spark, name, number)
    return spark.read.format(_detail(spark, name, "Provider")).schema(spark.table(name).schema).load(version.folder)


def restore_version(spark: SparkSession, name: str, number: int) -> None:
    """Make an earlier version the current one again, as a new version.

    No rows are copied. An unknown number is an error and changes nothing.
    """
    _point_at(spark, name, _version(spark, name, number).folder, number)


# --------------------------------------------------------------------------
# Replacing and reading


def _keeps_columns(df: DataFrame, name: str, fmt: str) -> bool:
    """Whether ``df`` can become the next version of an existing table."""
    spark = df.sparkSession
    if fmt == "delta" or _is_partitioned(spark, name):
        return False
    return df.dtypes == spark.table(name).dtypes and _detail(spark, name, "Provider").lower() == fmt.lower()


def overwrite_table(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT,
                    partition_by: Iterable[str] | None = None) -> None:
    """Create ``name`` from ``df``, or replace its rows and schema.

    With the stored columns, the new rows become the table's next version in
    one catalog step. Otherwise they are written as a staging table, which takes
    the name once it is complete; after a stop between the two renames,
    :func:`read_table` finds the old table, and the next replacement puts it back.
    """
    spark = df.sparkSession
    if not table_exists(spark, name) and (aside := _set_aside(spark, name)):
        _rename(spark, aside, name)
    exists = table_exists(spark, name)
    db, table = _split(name)
    if exists and not partition_by and _keeps_columns(df, name, fmt):
        beside = _detail(spark, name, "Location").rstrip("/").rsplit("/", 1)[0]
        folder = f"{beside}/{unique_name(table)}"
        df.write.format(fmt).save(folder)
        _point_at(spark, name, folder)
        return
    prefix = f"{db}." if db else ""
    staging = f"{prefix}{unique_name(table + '_staging')}"
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staging)
    try:
        if exists:
            retired = f"{prefix}{unique_name(f'{table}_retired_{time.time_ns():020d}')}"
            _rename(spark, name, retired)
            try:
                _rename(spark, staging, name)
            except Exception:
                _rename(spark, retired, name)
                raise
            spark.sql(f"DROP TABLE IF EXISTS {quote(retired)}")
        else:
            _rename(spark, staging, name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote(staging)}")


def overwrite_keep_schema(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace the rows of ``name`` and keep its stored schema.

    Columns of ``df`` are matched to the stored ones by name, in any order,
    and cast to the stored types. Different column names are an error raised
    before anything is written. A missing table is created from ``df``.
    Returns the table as stored afterwards.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        overwrite_table(df, name, fmt)
        return spark.table(name)
    stored = spark.table(name).schema
    stored_names = [f.name for f in stored]
    if sorted(stored_names) != sorted(df.columns):
        raise ValueError(
            f"Columns {sorted(df.columns)} do not match the stored columns "
            f"{sorted(stored_names)} of table {name}"
        )
    aligned = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in stored])
    partitions = [column.name for column in spark.catalog.listColumns(name) if column.isPartition]
    overwrite_table(aligned, name, fmt, partitions)
    return spark.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every stored row of table ``name``; a missing table is an error naming it."""
    found = name if table_exists(spark, name) else _set_aside(spark, name) or name
    if table_exists(spark, found) and _is_partitioned(spark, found) and spark.table(found).isEmpty():
        # A replacement may have stopped right after a rename.
        spark.sql(f"ALTER TABLE {quote(found)} RECOVER PARTITIONS")
    return spark.table(found)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of ``database`` (lower-case names) and the session's temporary views."""
    return spark.sql(f"SHOW TABLES IN {quote(database)}").select(
        F.lower("tableName").alias("table_name"),
        F.col("isTemporary").alias("is_temporary"),
    )


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop each named table that exists; other errors propagate."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
