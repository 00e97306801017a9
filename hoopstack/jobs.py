"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw tables it needs from ``source_dir`` (one
``<name>.parquet`` per table) and returns a DataFrame. Jobs that store
tables, exports or stream state write under the session's work folder
(see :mod:`hoopstack.sources.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopstack.plans import audits
from hoopstack.plans import award_dataset as ad
from hoopstack.plans import award_models, drift, forecasts
from hoopstack.plans import model as md
from hoopstack.plans import profiles
from hoopstack.plans import quality as qc
from hoopstack.plans import reports as rp
from hoopstack.plans import roles
from hoopstack.plans import similarity as sim
from hoopstack.plans import store as st
from hoopstack.plans import warehouse as wh
from hoopstack.sources.catalog import fresh_database, overwrite_table
from hoopstack.sources.catalog import drop_tables as drop_database_tables
from hoopstack.sources.catalog import list_tables as list_database_tables
from hoopstack.sources.files import parse_person_records, preview
from hoopstack.sources.raw import (AWARD_SHARES, PEOPLE_RECORDS, PLAYER_PER_GAME, RAW_TABLES,
                                   STREAM_SCHEMAS, RawTables, stream_path)
from hoopstack.sources.workspace import scratch_path, work_dir
from hoopstack.streaming import jobs as sj


def _team_tables(spark: SparkSession, source_dir: str) -> wh.TeamTables:
    raw = RawTables(spark, source_dir)
    return wh.build_team_tables(raw.team_summaries, raw.team_abbrevs)


# --------------------------------------------------------------------------
# Warehouse tables


def build_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team dimension with its hex surrogate key."""
    return _team_tables(spark, source_dir).teams


def build_team_season_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team record and ratings per team season."""
    return _team_tables(spark, source_dir).team_season_stats


def team_season_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team code and season to ``TeamId``, as used for player facts."""
    return _team_tables(spark, source_dir).lookup


def unique_team_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team dimension with one row per key, named by the latest season."""
    return wh.unique_teams(_team_tables(spark, source_dir).matched)


def build_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player dimension, one row per raw career line."""
    return wh.build_players(RawTables(spark, source_dir).player_careers)


def build_award_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award votes per stint and award, with ``TeamId``."""
    raw = RawTables(spark, source_dir)
    return wh.build_award_shares(raw.award_shares, _team_tables(spark, source_dir).lookup)


def build_advanced_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advanced measures per stint."""
    raw = RawTables(spark, source_dir)
    return wh.build_advanced_stats(raw.player_advanced, _team_tables(spark, source_dir).lookup)


def build_play_by_play_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Play-by-play measures per stint."""
    raw = RawTables(spark, source_dir)
    return wh.build_play_by_play_stats(raw.player_play_by_play, _team_tables(spark, source_dir).lookup)


def build_player_season_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-game box-score measures per stint."""
    raw = RawTables(spark, source_dir)
    return wh.build_player_season_stats(raw.player_per_game, _team_tables(spark, source_dir).lookup)


# --------------------------------------------------------------------------
# Award dataset


def award_dataset_frames(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The award dataset built straight from the raw tables, without storing."""
    raw = RawTables(spark, source_dir)
    team = _team_tables(spark, source_dir)
    return ad.build_award_dataset(
        wh.build_player_season_stats(raw.player_per_game, team.lookup),
        wh.build_advanced_stats(raw.player_advanced, team.lookup),
        wh.build_play_by_play_stats(raw.player_play_by_play, team.lookup),
        team.team_season_stats,
        team.teams,
        wh.build_award_shares(raw.award_shares, team.lookup),
        **options,
    )


def build_award_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled award dataset of eligible stints, 38 columns."""
    return award_dataset_frames(spark, source_dir)


def award_dataset_target_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award dataset with votes limited to the label award before the join."""
    return award_dataset_frames(spark, source_dir, target_award_only=True)


# --------------------------------------------------------------------------
# Learning


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each award-dataset row tagged 'train' or 'test' (season 2022 held out)."""
    return md.holdout_split(award_dataset_frames(spark, source_dir)).select(
        "PlayerId", "Season", "TeamId", "Award", "split")


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-ready rows: keys, label and the eleven features in fixed order."""
    return md.feature_vectors(award_dataset_frames(spark, source_dir))


def train_and_evaluate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the forest on all seasons but 2022 and report its error on 2022."""
    return md.train_and_evaluate(award_dataset_frames(spark, source_dir)).metrics


def train_past_seasons_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """As train_and_evaluate, training on seasons before 2022 only."""
    return md.train_and_evaluate(award_dataset_frames(spark, source_dir), past_only=True).metrics


def score_holdout_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forest's predicted share for each held-out row."""
    result = md.train_and_evaluate(award_dataset_frames(spark, source_dir))
    return result.predictions.select("PlayerId", "Season", "TeamId", "Award", "label", "score")


def baseline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the constant mean-share predictor on the held-out season."""
    return md.baseline_metrics(award_dataset_frames(spark, source_dir))


def forest_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relative importance of each feature in the fitted forest."""
    result = md.train_and_evaluate(award_dataset_frames(spark, source_dir))
    return md.feature_importance(spark, result.model)


def rolling_season_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season 2016-2025: fit on earlier seasons, score that season."""
    metrics, _ = md.rolling_backtest(award_dataset_frames(spark, source_dir))
    return metrics


def predict_award_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per backtested season, the model's top stint against the actual top vote-getter."""
    _, scored = md.rolling_backtest(award_dataset_frames(spark, source_dir))
    return md.winner_hits(scored)


def rank_predicted_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten stints of season 2025 by predicted share."""
    return md.rank_candidates(award_dataset_frames(spark, source_dir))


def save_and_reload_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the fitted forest, load it back and compare scores."""
    result = md.train_and_evaluate(award_dataset_frames(spark, source_dir))
    return md.save_and_reload(result, scratch_path(spark, "model"))


def tune_forest_cross_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forest settings chosen by season-grouped cross-validation, then evaluated."""
    return md.tune_forest(award_dataset_frames(spark, source_dir))


def export_training_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test rows written as folders of headered CSV parts."""
    base = scratch_path(spark, "splits")
    return md.export_splits(award_dataset_frames(spark, source_dir), f"{base}/train", f"{base}/test")


# --------------------------------------------------------------------------
# Reports


def award_winners_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each season's award winners, award names normalized."""
    return rp.award_winners_by_season(RawTables(spark, source_dir).award_shares)


def top_vote_getters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest vote shares per season and award."""
    return rp.top_vote_getters(RawTables(spark, source_dir).award_shares)


def award_share_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's award-voting record."""
    return rp.award_share_history(RawTables(spark, source_dir).award_shares)


def player_career_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career span, stints, teams and games per player."""
    return rp.player_career_totals(RawTables(spark, source_dir).player_per_game)


def season_league_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games-weighted scoring and minutes per season and league."""
    return rp.season_league_averages(RawTables(spark, source_dir).player_per_game)


def team_roster_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players and stint rows per team season."""
    return rp.team_roster_sizes(build_player_season_stats(spark, source_dir))


def season_over_season_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in efficiency rating from each player's previous season."""
    return rp.season_over_season_change(RawTables(spark, source_dir).player_advanced)


def rookie_class_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and games of each season's rookie class."""
    return rp.rookie_class_summary(RawTables(spark, source_dir).player_per_game)


def hall_of_fame_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career win shares and length, Hall of Fame against the rest."""
    raw = RawTables(spark, source_dir)
    return rp.hall_of_fame_comparison(raw.player_careers, raw.player_advanced)


def team_over_under_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team seasons ranked by wins above predicted wins."""
    return rp.team_over_under_performance(build_team_season_stats(spark, source_dir))


def team_win_share_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team wins against the sum of player win shares."""
    raw = RawTables(spark, source_dir)
    team = _team_tables(spark, source_dir)
    return rp.team_win_share_consistency(
        team.team_season_stats, wh.build_advanced_stats(raw.player_advanced, team.lookup))


def approx_distinct_players_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct players per season and league."""
    return rp.approx_distinct_players(RawTables(spark, source_dir).player_per_game)


def approx_stat_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of efficiency and win shares per season."""
    return rp.approx_stat_quantiles(RawTables(spark, source_dir).player_advanced)


def stratified_sample_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-in-ten sample of every season's per-game rows."""
    return rp.stratified_sample_by_season(RawTables(spark, source_dir).player_per_game)


def player_rank_in_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players ranked within each season by whole-season win shares."""
    return rp.player_rank_in_season(RawTables(spark, source_dir).player_advanced)


def three_point_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-point share of field-goal attempts per season and league."""
    return rp.three_point_trend(RawTables(spark, source_dir).player_per_game)


def position_mix_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes-weighted position mix per season."""
    return rp.position_mix_by_season(RawTables(spark, source_dir).player_play_by_play)


def player_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered teams of each player."""
    return rp.player_team_history(RawTables(spark, source_dir).player_per_game)


def games_rollup_by_league_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stints and games by league and season with subtotals."""
    return rp.games_rollup_by_league_season(RawTables(spark, source_dir).player_per_game)


def eligible_stints_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award-dataset rows, stints and labelled rows per season."""
    return rp.eligible_stints_by_season(award_dataset_frames(spark, source_dir))


def franchise_code_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasons and names behind each team key."""
    team = _team_tables(spark, source_dir)
    return rp.franchise_code_history(team.team_season_stats, team.teams)


# --------------------------------------------------------------------------
# Data checks


def _raw_tables(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> dict:
    raw = RawTables(spark, source_dir)
    return {name: raw[name] for name in names}


def validate_raw_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the seven raw tables, stored as a table before a build."""
    profile = qc.profile_columns(_raw_tables(spark, source_dir))
    name = f"{fresh_database(spark)}.raw_input_profile"
    overwrite_table(profile, name)
    return spark.table(name)


def raw_duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats and distinct first-column values per raw table."""
    return qc.duplicate_counts(_raw_tables(spark, source_dir, RAW_TABLES + (PEOPLE_RECORDS,)))


def quarantine_unmatched_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-game rows the stint table would lose, stored as a quarantine table."""
    raw = RawTables(spark, source_dir)
    quarantine = qc.unmatched_stints(raw.player_per_game, _team_tables(spark, source_dir).lookup)
    name = f"{fresh_database(spark)}.unmatched_stints"
    overwrite_table(quarantine, name)
    return spark.table(name)


def duplicate_stint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stint keys that occur more than once, and whether the copies agree."""
    return qc.duplicate_stints(build_player_season_stats(spark, source_dir))


def team_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team keys shared by several team names."""
    return qc.team_id_collisions(build_teams(spark, source_dir))


def code_season_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and season pairs with several lookup rows."""
    return qc.code_season_conflicts(team_season_lookup(spark, source_dir))


def traded_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multi-team summary games against the sum of team rows."""
    return qc.traded_totals_check(RawTables(spark, source_dir).player_per_game)


def orphan_award_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award rows that never reach the award table, and why."""
    raw = RawTables(spark, source_dir)
    return qc.orphan_award_rows(raw.award_shares, _team_tables(spark, source_dir).lookup)


def position_share_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Play-by-play rows whose position shares do not add up to about 100."""
    return qc.position_share_check(RawTables(spark, source_dir).player_play_by_play)


def team_record_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team seasons where a player played more games than the team."""
    raw = RawTables(spark, source_dir)
    team = _team_tables(spark, source_dir)
    return qc.team_record_check(
        wh.build_player_season_stats(raw.player_per_game, team.lookup), team.team_season_stats)


# --------------------------------------------------------------------------
# Stored tables and files


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all seven warehouse tables in a fresh database; row count per table."""
    _, counts = st.build_warehouse(RawTables(spark, source_dir))
    return counts


def list_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tables of a fresh database after a warehouse build."""
    database, _ = st.build_warehouse(RawTables(spark, source_dir))
    return list_database_tables(spark, database)


def award_dataset_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The award dataset stated as SQL over the stored warehouse tables."""
    database, _ = st.build_warehouse(RawTables(spark, source_dir))
    return st.award_dataset_from_tables(spark, database)


def json_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person records parsed into name and age, malformed ones flagged."""
    return parse_person_records(RawTables(spark, source_dir).people_records)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """A preview of twenty player career rows, in no set order."""
    return preview(RawTables(spark, source_dir).player_careers, 20)


# --------------------------------------------------------------------------
# Streams


def _stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return sj.read_stream(spark, stream_path(source_dir, name), STREAM_SCHEMAS[name])


def stream_player_season_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stint rows built continuously from arriving per-game rows."""
    lookup = _team_tables(spark, source_dir).lookup
    stream = sj.stint_stats_stream(_stream(spark, source_dir, PLAYER_PER_GAME), lookup)
    table = f"{fresh_database(spark)}.{wh.PLAYER_SEASON_STATS}"
    return sj.append_to_table(stream, table, sj.StreamPaths.fresh(spark, "stint-stream"))


def stream_award_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award votes with the team key, attached as they arrive."""
    lookup = _team_tables(spark, source_dir).lookup
    stream = sj.award_shares_stream(_stream(spark, source_dir, AWARD_SHARES), lookup)
    table = f"{fresh_database(spark)}.{wh.AWARD_SHARE}"
    return sj.append_to_table(stream, table, sj.StreamPaths.fresh(spark, "award-stream"))


def stream_award_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled award dataset maintained as per-game rows arrive."""
    raw = RawTables(spark, source_dir)
    team = _team_tables(spark, source_dir)
    work_dir(spark)  # names the checkpoint folder
    # Stored once, so that micro-batches do not build them from raw files again.
    static = [
        table.checkpoint() for table in (
            wh.build_advanced_stats(raw.player_advanced, team.lookup),
            wh.build_play_by_play_stats(raw.player_play_by_play, team.lookup),
            wh.build_award_shares(raw.award_shares, team.lookup),
        )
    ]
    stream = sj.award_dataset_stream(_stream(spark, source_dir, PLAYER_PER_GAME), team, *static)
    table = f"{fresh_database(spark)}.award_dataset"
    return sj.append_to_table(stream, table, sj.StreamPaths.fresh(spark, "dataset-stream"))


def running_season_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running rows and games per season as per-game rows stream in."""
    return sj.running_season_counts(_stream(spark, source_dir, PLAYER_PER_GAME),
                                    sj.StreamPaths.fresh(spark, "season-counts"))


def upsert_player_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current per-game row per stint id, merged from arriving batches."""
    store = sj.upsert_stream(_stream(spark, source_dir, PLAYER_PER_GAME), f"{fresh_database(spark)}.current_stints",
                             sj.StreamPaths.fresh(spark, "upsert"))
    return store.select("seas_id", "season", "player_id", "tm", "g", "gs", "pts_per_game")


def stream_people_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arriving JSON person records parsed; malformed ones set aside."""
    records, _ = sj.people_records_stream(_stream(spark, source_dir, PEOPLE_RECORDS),
                                          sj.StreamPaths.fresh(spark, "people"))
    return records


# --------------------------------------------------------------------------
# Similar stints


def nearest_stints_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most similar other stints of the same season, exactly."""
    return sim.nearest_stints(award_dataset_frames(spark, source_dir))


def approx_nearest_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five similar stints of the same season, from projection candidates."""
    return sim.approx_nearest_stints(award_dataset_frames(spark, source_dir))


def kmeans_player_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stints grouped into playing roles by position shares and usage."""
    raw = RawTables(spark, source_dir)
    return roles.player_roles(raw.player_play_by_play, raw.player_advanced)


def drop_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse in a fresh database, drop its seven tables, and list what is left."""
    database, _ = st.build_warehouse(RawTables(spark, source_dir))
    drop_database_tables(spark, [f"{database}.{name}" for name in wh.WAREHOUSE_TABLES])
    return list_database_tables(spark, database)


# --------------------------------------------------------------------------
# Forecasts, profiles and audits


def forest_gain_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the award-share forest gains over the mean share, per backtested season and overall, with limits."""
    _, scored = md.rolling_backtest(award_dataset_frames(spark, source_dir))
    return md.gain_over_guess(scored)


def next_season_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projected efficiency rating in season 2022 of every player rated in 2021, beside the actual one."""
    return forecasts.next_season_projection(RawTables(spark, source_dir).player_advanced).rows


def hall_of_fame_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Hall of Fame chance of players active in 2022 or later, learned from earlier careers."""
    raw = RawTables(spark, source_dir)
    return forecasts.hall_of_fame_forecast(raw.player_careers, raw.player_advanced).rows


def player_season_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams, playing time, value and award votes of every player and season, in one row."""
    raw = RawTables(spark, source_dir)
    return profiles.player_season_profile(
        raw.player_careers, raw.player_advanced, raw.player_per_game, raw.award_shares)


def warehouse_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse and check the keys and references of its stored tables."""
    database, _ = st.build_warehouse(RawTables(spark, source_dir))
    return audits.warehouse_integrity(spark, database)


def award_dataset_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each stint is in the award dataset or not, and how many rows it has there."""
    raw = RawTables(spark, source_dir)
    team = _team_tables(spark, source_dir)
    return audits.stint_accounts(
        wh.build_player_season_stats(raw.player_per_game, team.lookup),
        wh.build_advanced_stats(raw.player_advanced, team.lookup),
        wh.build_play_by_play_stats(raw.player_play_by_play, team.lookup),
        team.team_season_stats, team.teams,
        wh.build_award_shares(raw.award_shares, team.lookup))


def award_model_by_award(spark: SparkSession, source_dir: str) -> DataFrame:
    """A vote-share forest for each major award and its error on season 2022."""
    raw = RawTables(spark, source_dir)
    team = _team_tables(spark, source_dir)
    stints = ad.measured_stints(
        wh.build_player_season_stats(raw.player_per_game, team.lookup),
        wh.build_advanced_stats(raw.player_advanced, team.lookup),
        wh.build_play_by_play_stats(raw.player_play_by_play, team.lookup),
        team.team_season_stats, team.teams, award_models.ANY_ROLE)
    votes = wh.build_award_shares(raw.award_shares, team.lookup)
    return award_models.award_models(stints, votes, award_models.rookie_seasons(raw.player_per_game)).report


def team_wins_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's share of wins in season 2022, forecast from earlier records and its roster's past."""
    team = _team_tables(spark, source_dir)
    advanced = RawTables(spark, source_dir).player_advanced
    return forecasts.team_wins_forecast(team.team_season_stats, advanced, team.lookup).rows


def feature_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the model features of season 2022 differ from those of the training seasons."""
    return drift.feature_drift(award_dataset_frames(spark, source_dir))
