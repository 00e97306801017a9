"""What changed between two downloads of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hoopstack.operators.joins import bounded_broadcast
from hoopstack.plans.model import materialize

ADDED, GONE, CORRECTED = "added", "gone", "corrected"


def release_changes(old: DataFrame, new: DataFrame, key: str = "seas_id") -> DataFrame:
    """One row per key that differs between two releases with the same columns.

    ``change`` is 'added' if only ``new`` has the key, 'gone' if only ``old`` has it, and
    'corrected' if some column's set of values over the key's rows differs;
    ``changed_columns`` lists these columns in table order. NULL counts as a value.
    Repeated rows and row order do not matter, and rows without a key are left out.

    Rows are compared by a digest of all their values first. Only keys with a row that
    one release lacks have their columns compared, value by value, so of unchanged
    data no more than keys and digests is shuffled, and only changed rows become text.
    """
    columns = old.columns
    types = dict(old.dtypes)
    numbers = {field.name for field in old.schema if isinstance(field.dataType, NumericType)
               and (field.name, types[field.name]) in new.dtypes}

    def value(name: str) -> Column:
        # Adding 0 turns -0.0 into 0.0, its equal.
        return (F.col(name) + F.lit(0.0) if types[name] in ("double", "float") else F.col(name)).cast("string")

    def tagged(release: DataFrame, is_new: bool) -> DataFrame:
        return release.where(F.col(key).isNotNull()).withColumns({"_old": F.lit(not is_new), "_new": F.lit(is_new)})

    sides = [F.bool_or(side).alias(side) for side in ("_old", "_new")]
    one_sided = F.col("_old") != F.col("_new")
    releases = [tagged(old, False), tagged(new, True)]
    # The hash passes over NULLs, so it also takes which values are NULL.
    digest = F.xxhash64(*[F.col(name) if name in numbers else value(name) for name in columns],
                        *[F.col(name).isNull() for name in columns]).alias("_digest")
    digests = reduce(DataFrame.unionByName, [release.select(key, digest, "_old", "_new") for release in releases])
    keys = materialize(
        digests.groupBy(key, "_digest").agg(*sides)
        .groupBy(key).agg(*sides, F.bool_or(one_sided).alias("_differs")).where("_differs").drop("_differs"))

    whole = keys.where(one_sided).select(
        key, F.when(F.col("_new"), ADDED).otherwise(GONE).alias("change"),
        F.array().cast("array<string>").alias("changed_columns"))

    in_both = bounded_broadcast(keys.where(~one_sided).select(key))
    values = F.posexplode(F.array(*[value(name) for name in columns])).alias("_place", "_value")
    cells = reduce(DataFrame.unionByName, [
        release.join(in_both, key, "left_semi").select(key, "_old", "_new", values) for release in releases])
    differing = cells.groupBy(key, "_place", "_value").agg(*sides).where(one_sided)
    names = F.array(*[F.lit(name) for name in columns])
    corrected = differing.groupBy(key).agg(F.sort_array(F.collect_set("_place")).alias("_places")).select(
        key, F.lit(CORRECTED).alias("change"),
        F.transform("_places", lambda place: F.get(names, place)).alias("changed_columns"))
    return whole.unionByName(corrected)


def changes_by_table(releases: dict[str, tuple[DataFrame, DataFrame]], key: str = "seas_id") -> DataFrame:
    """The changes of several tables, given as name to (old, new), with their ``table_name``."""
    found = None
    for name, (old, new) in releases.items():
        changes = release_changes(old, new, key).select(F.lit(name).alias("table_name"), "*")
        found = changes if found is None else found.unionByName(changes)
    return found
