"""Structured Streaming versions of the warehouse jobs.

Every query runs with a checkpoint folder, so progress and state survive a
restart: a restarted query neither loses nor repeats a row. Sinks are
exactly-once: the file sink's commit log, or ``foreachBatch`` writes that
replace their own batch's output on replay. Static sides (the team lookup,
the other warehouse tables) are joined to each micro-batch; small ones are
broadcast after a size check.

``run_available`` processes whatever input is present and stops
(``availableNow``), which is how a scheduled incremental job runs; the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from hoopstack.plans import award_dataset as ad
from hoopstack.plans import warehouse as wh
from hoopstack.sources.catalog import overwrite_table, quote, table_exists
from hoopstack.sources.files import parse_person
from hoopstack.sources.workspace import scratch_path


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output and its progress."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamPaths":
        base = scratch_path(spark, label)
        return cls(output=f"{base}/output", checkpoint=f"{base}/checkpoint")


def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000) -> DataFrame:
    """A parquet file stream with a declared schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def run_available(writer: DataStreamWriter, paths: StreamPaths) -> None:
    """Process all input available now, then stop; progress goes to the checkpoint."""
    query = writer.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------
# Row-by-row jobs: each arriving row maps to its output rows


def stint_stats_stream(per_game: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per-game rows arriving as a stream, built into stint rows."""
    return wh.build_player_season_stats(per_game, lookup)


def award_shares_stream(award_shares: DataFrame, lookup: DataFrame) -> DataFrame:
    """Award votes arriving as a stream, with the team key attached."""
    return wh.build_award_shares(award_shares, lookup)


def award_dataset_stream(per_game: DataFrame, team: wh.TeamTables, advanced_stats: DataFrame,
                         play_by_play_stats: DataFrame, award_shares: DataFrame) -> DataFrame:
    """Award-dataset rows contributed by arriving per-game rows; the other
    warehouse tables are static."""
    stints = wh.build_player_season_stats(per_game, team.lookup)
    return ad.build_award_dataset(stints, advanced_stats, play_by_play_stats,
                                  team.team_season_stats, team.teams, award_shares)


def append_to_table(stream: DataFrame, table: str, paths: StreamPaths) -> DataFrame:
    """Append a stream's rows to the parquet table ``table`` stored at
    ``paths.output``; the file sink's commit log makes the append exactly-once.
    Returns the table's committed rows."""
    spark = stream.sparkSession
    run_available(stream.writeStream.format("parquet").outputMode("append")
                  .option("path", paths.output), paths)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} USING parquet LOCATION '{paths.output}'")
    return spark.read.parquet(paths.output)


# --------------------------------------------------------------------------
# Stateful and merging jobs


def running_season_counts(per_game: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running rows and games per season, late rows included.

    The aggregate's state lives in the checkpoint. Each micro-batch writes
    the seasons it updated into its own folder (replaced on replay); the
    current value of a season is its row from the latest batch.
    """
    counts = per_game.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("g"), F.lit(0))).cast("bigint").alias("games"),
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{paths.output}/updates/batch={batch_id}"))

    run_available(counts.writeStream.outputMode("update").foreachBatch(write_updates), paths)
    return current_season_counts(per_game.sparkSession, paths)


def current_season_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Latest written value of each season's running counts."""
    updates = spark.read.parquet(f"{paths.output}/updates")
    latest = F.max_by(F.struct("rows", "games"), F.col("batch_id"))
    return updates.groupBy("season").agg(latest.alias("v")).select("season", "v.rows", "v.games")


ARRIVAL = "_arrival"


def merge_arrivals(arrivals: DataFrame, table: str, key: str = "seas_id") -> None:
    """Merge rows that arrived since the last merge into the keyed table ``table``.

    ``arrivals`` carries the number of each row's batch in ``_arrival``, and so do stored
    rows: their largest number tells what was merged before. Of the rows with one key the
    latest batch's stays, and of several in one batch one of them. The merged rows become
    the table's next version in one catalog step, so a merge that is stopped or repeated
    loses and doubles nothing.
    """
    spark = arrivals.sparkSession
    rows = arrivals
    if table_exists(spark, table):
        stored = spark.table(table)
        merged_to = stored.agg(F.max(ARRIVAL)).first()[0]
        fresh = arrivals if merged_to is None else arrivals.where(F.col(ARRIVAL) > merged_to)
        rows = stored.unionByName(fresh)
    others = [name for name in arrivals.columns if name not in (key, ARRIVAL)]
    latest = rows.groupBy(key).agg(F.max(F.struct(ARRIVAL, *others)).alias("_row"))
    overwrite_table(latest.select(key, "_row.*").select(*arrivals.columns), table)


def upsert_stream(per_game: DataFrame, table: str, paths: StreamPaths, key: str = "seas_id") -> DataFrame:
    """Keep one current row per key in ``table`` as batches of rows arrive; returns its rows.

    Each batch is written to a folder of its own, which a replay after a stop writes anew.
    When all available batches are there, one merge brings them into the table. The folders
    stay: a lost table is built from them again.
    """
    spark = per_game.sparkSession
    folder = f"{paths.output}/arrivals"

    def write_arrivals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{ARRIVAL}={batch_id}")

    run_available(per_game.writeStream.foreachBatch(write_arrivals), paths)
    schema = StructType([*per_game.schema.fields, StructField(ARRIVAL, LongType())])
    merge_arrivals(spark.read.schema(schema).parquet(folder), table, key)
    return spark.table(table).drop(ARRIVAL)


def people_records_stream(records: DataFrame, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """Parse arriving JSON person records; malformed ones go to a quarantine.

    Returns the parsed records and the quarantine.
    """
    parsed = records.select("record_id", "payload", parse_person(F.col("payload")).alias("_p"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.filter(~F.col("_p.corrupt")).select("record_id", "_p.name", "_p.age")
         .write.mode("overwrite").parquet(f"{paths.output}/records/batch={batch_id}"))
        (batch.filter(F.col("_p.corrupt")).select("record_id", "payload")
         .write.mode("overwrite").parquet(f"{paths.output}/quarantine/batch={batch_id}"))
        batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(route), paths)
    spark = records.sparkSession
    return (spark.read.parquet(f"{paths.output}/records").drop("batch"),
            spark.read.parquet(f"{paths.output}/quarantine").drop("batch"))
