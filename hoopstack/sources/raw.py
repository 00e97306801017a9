"""The seven raw season-statistics tables, plus the JSON person records.

Raw tables live in one folder as ``<name>.parquet``. Only named columns are
ever selected from them, so Parquet column pruning keeps scans narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEAM_SUMMARIES = "team_summaries"
TEAM_ABBREVS = "team_abbrevs"
PLAYER_CAREERS = "player_careers"
AWARD_SHARES = "award_shares"
PLAYER_ADVANCED = "player_advanced"
PLAYER_PLAY_BY_PLAY = "player_play_by_play"
PLAYER_PER_GAME = "player_per_game"
PEOPLE_RECORDS = "people_records"

# The seven raw statistics tables the warehouse build reads.
RAW_TABLES = (
    TEAM_SUMMARIES,
    TEAM_ABBREVS,
    PLAYER_CAREERS,
    AWARD_SHARES,
    PLAYER_ADVANCED,
    PLAYER_PLAY_BY_PLAY,
    PLAYER_PER_GAME,
)


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from ``folder``."""
    return spark.read.parquet(raw_path(folder, name))


class RawTables:
    """Lazy access to the raw tables of one folder, by attribute or by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def team_summaries(self) -> DataFrame:
        return self[TEAM_SUMMARIES]

    @property
    def team_abbrevs(self) -> DataFrame:
        return self[TEAM_ABBREVS]

    @property
    def player_careers(self) -> DataFrame:
        return self[PLAYER_CAREERS]

    @property
    def award_shares(self) -> DataFrame:
        return self[AWARD_SHARES]

    @property
    def player_advanced(self) -> DataFrame:
        return self[PLAYER_ADVANCED]

    @property
    def player_play_by_play(self) -> DataFrame:
        return self[PLAYER_PLAY_BY_PLAY]

    @property
    def player_per_game(self) -> DataFrame:
        return self[PLAYER_PER_GAME]

    @property
    def people_records(self) -> DataFrame:
        return self[PEOPLE_RECORDS]


# Declared layouts of the tables that are also read as streams; a stream
# never infers its schema.
PLAYER_PER_GAME_SCHEMA = (
    "seas_id bigint, season int, player_id bigint, player string, birth_year bigint, pos string, "
    "age double, experience int, lg string, tm string, g bigint, gs string, mp_per_game string, "
    "fg_per_game double, fga_per_game double, fg_percent string, x3p_per_game string, "
    "x3pa_per_game string, x3p_percent string, x2p_per_game double, x2pa_per_game double, "
    "x2p_percent string, e_fg_percent string, ft_per_game double, fta_per_game double, "
    "ft_percent string, orb_per_game string, drb_per_game string, trb_per_game double, "
    "ast_per_game double, stl_per_game string, blk_per_game string, tov_per_game string, "
    "pf_per_game double, pts_per_game double"
)

AWARD_SHARES_SCHEMA = (
    "season int, award string, player string, age double, tm string, first double, pts_won double, "
    "pts_max double, share double, winner boolean, seas_id bigint, player_id bigint"
)

PEOPLE_RECORDS_SCHEMA = "record_id bigint, payload string"

TEAM_SUMMARIES_SCHEMA = (
    "season int, lg string, team string, abbreviation string, playoffs boolean, age string, w string, "
    "l string, pw string, pl string, mov string, sos string, srs string, o_rtg string, d_rtg string, "
    "n_rtg string, pace string, f_tr string, x3p_ar string, ts_percent string, e_fg_percent string, "
    "tov_percent string, orb_percent string, ft_fga string, opp_e_fg_percent string, "
    "opp_tov_percent string, opp_ft_fga string"
)

TEAM_ABBREVS_SCHEMA = "season int, lg string, team string, playoffs boolean, abbreviation string"

PLAYER_CAREERS_SCHEMA = "player_id bigint, player string, hof boolean"

_STINT_LEAD = (
    "seas_id bigint, season int, player_id bigint, player string, birth_year bigint, pos string, "
    "age double, experience int, lg string, tm string, g bigint, mp double, "
)

PLAYER_ADVANCED_SCHEMA = _STINT_LEAD + (
    "per string, ts_percent string, x3p_ar string, f_tr string, orb_percent string, "
    "drb_percent string, trb_percent string, ast_percent string, stl_percent string, "
    "blk_percent string, tov_percent string, usg_percent string, ows double, dws double, ws double, "
    "ws_48 string, obpm string, dbpm string, bpm string, vorp string"
)

PLAYER_PLAY_BY_PLAY_SCHEMA = _STINT_LEAD + (
    "pg_percent string, sg_percent string, sf_percent string, pf_percent string, c_percent string, "
    "on_court_plus_minus_per_100_poss string, net_plus_minus_per_100_poss string, "
    "bad_pass_turnover bigint, lost_ball_turnover bigint, shooting_foul_committed bigint, "
    "offensive_foul_committed bigint, shooting_foul_drawn bigint, offensive_foul_drawn bigint, "
    "points_generated_by_assists bigint, and1 bigint, fga_blocked bigint"
)

# Declared layout of every raw table, in column order.
RAW_SCHEMAS = {
    TEAM_SUMMARIES: TEAM_SUMMARIES_SCHEMA,
    TEAM_ABBREVS: TEAM_ABBREVS_SCHEMA,
    PLAYER_CAREERS: PLAYER_CAREERS_SCHEMA,
    AWARD_SHARES: AWARD_SHARES_SCHEMA,
    PLAYER_ADVANCED: PLAYER_ADVANCED_SCHEMA,
    PLAYER_PLAY_BY_PLAY: PLAYER_PLAY_BY_PLAY_SCHEMA,
    PLAYER_PER_GAME: PLAYER_PER_GAME_SCHEMA,
    PEOPLE_RECORDS: PEOPLE_RECORDS_SCHEMA,
}

STREAM_SCHEMAS = {
    PLAYER_PER_GAME: PLAYER_PER_GAME_SCHEMA,
    AWARD_SHARES: AWARD_SHARES_SCHEMA,
    PEOPLE_RECORDS: PEOPLE_RECORDS_SCHEMA,
}


def declared_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a raw table's declared layout."""
    return [tuple(part.strip().split(" ", 1)) for part in RAW_SCHEMAS[name].split(",")]


def stream_path(folder: str, name: str) -> str:
    """A path pattern a file stream can watch for table ``name`` in ``folder``.

    File streams watch folders or glob patterns, never a single file, so
    the table file is matched by a pattern.
    """
    return f"{raw_path(folder, name)}*"
