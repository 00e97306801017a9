"""Nearest similar stints within a season, exact and approximate.

Points are the distinct stints of the award dataset with their eleven model
features, standardized per season (mean 0, population deviation 1; a
feature with no spread is only centred).

Near points come first from groups: a season, or a part of it that fits one
task, is halved again and again along random directions until its groups are
small, and each point takes the nearest points of its group. Several such
splits make it likely that close points share a group in one of them. The
links are then refined by NN-descent (Dong, Charikar and Li, 2011): a
neighbour's neighbours become candidates, in both directions of a link, each
point keeps its best few, and rounds go on until few links change. All of this
happens inside the part, so only points and their final neighbours are
shuffled. The approximate search stops there.

The exact search then proves its answer. Let ``r`` be the distance of a
point's last near neighbour. A true neighbour lies within ``r``, so its
projection on the first direction (a unit vector) lies within ``r`` of the
point's. Each season is cut into bands of projections with about equally many
points; a point visits the bands that ``[s - r, s + r]`` overlaps, and the best
of all points found within ``r`` are its neighbours. In a season of ``n`` points
the comparisons still grow with the square of ``n``, in blocks of bounded size.
"""

from __future__ import annotations

import math
import random
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from hoopstack.operators.joins import bounded_broadcast
from hoopstack.plans.model import FEATURES, feature_vectors, materialize

KEY = ["PlayerId", "Season", "TeamId"]


def directions(count: int, dims: int = len(FEATURES), seed: int = 7) -> list[list[float]]:
    """``count`` fixed random unit vectors (Gaussian draws, normalized)."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        v = [rng.gauss(0.0, 1.0) for _ in range(dims)]
        norm = math.sqrt(sum(x * x for x in v))
        out.append([x / norm for x in v])
    return out


def _dot(z: Column, u: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [z[i] * F.lit(float(w)) for i, w in enumerate(u)])


def stint_points(dataset: DataFrame) -> DataFrame:
    """Distinct stints with standardized features ``z``."""
    # Written once: the means and deviations need all points before any is scaled.
    pts = materialize(feature_vectors(dataset).groupBy(*KEY).agg(F.min("features").alias("features")))
    n = len(FEATURES)
    stats = pts.groupBy("Season").agg(
        F.array(*[F.avg(F.col("features")[i]) for i in range(n)]).alias("_mean"),
        F.array(*[F.stddev_pop(F.col("features")[i]) for i in range(n)]).alias("_sd"),
    )
    z = F.transform("features", lambda x, i: (x - F.col("_mean")[i]) / F.when(
        F.col("_sd")[i] > 0, F.col("_sd")[i]).otherwise(F.lit(1.0)))
    return pts.join(bounded_broadcast(stats), "Season").select(*KEY, z.alias("z"))


# Points in one group of a split, in the part of a season (or band of it) that one task
# searches, and in the share of a season that visits a band at once.
GROUP_POINTS = 128
TASK_POINTS = 50_000
BAND_POINTS = 20_000
VISITING_POINTS = 250_000
# Quantiles that the bands of a season are cut at.
_QUANTILES = 1000


def _parts(points: DataFrame, splits: int, task_points: int) -> DataFrame:
    """``points`` with ``_part``: a part of the season of at most about ``task_points``.

    If every season fits, each is one part. Else every point appears once per
    split, and each level halves the parts that are too large at the median of a
    random direction; a small random shift parts equal points too. Only the
    medians are kept between levels.
    """
    largest = points.groupBy("Season").count().agg(F.max("count")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(largest, 1) / task_points)))
    numbers = F.sequence(F.lit(1), F.lit(splits if levels else 1))
    parts = points.select("*", F.explode(numbers).alias("_split"), F.lit(1).cast("long").alias("_part"))
    for level in range(levels):
        along = reduce(lambda a, b: F.when(F.col("_split") == b[0], _dot(F.col("z"), b[1])).otherwise(a),
                       enumerate(directions(splits, seed=100 + level), 1), F.lit(0.0))
        shift = F.xxhash64(*KEY, "_split", F.lit(level)) / F.lit(2.0 ** 83)
        placed = parts.withColumn("_s", along + shift)
        place = ["Season", "_split", "_part"]
        middle = materialize(placed.groupBy(*place).agg(
            F.percentile_approx("_s", 0.5).alias("_middle"), F.count("*").alias("_size")))
        upper = (F.col("_size") > task_points) & (F.col("_s") > F.col("_middle"))
        halved = placed.join(bounded_broadcast(middle), place).withColumn("_part", F.col("_part") * 2 + upper.cast("long"))
        parts = halved.drop("_s", "_middle", "_size")
    return parts


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis, always summed in the same order, so that ties stay ties."""
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]))
    for i in range(a.shape[-1]):
        gap = a[..., i] - b[..., i]
        total += gap * gap
    return total


def _closest(z: np.ndarray, rows: np.ndarray, candidates: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nearest different candidates of each row, ties to the smaller number.

    A row with fewer candidates repeats itself at the end.
    """
    candidates = np.sort(candidates, axis=1)
    square = _squares(z[rows][:, None], z[candidates])
    square[candidates == rows[:, None]] = np.inf
    square[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf
    order = np.argsort(square, axis=1, kind="stable")[:, :width]
    best = np.take_along_axis(candidates, order, axis=1)
    return np.where(np.isinf(np.take_along_axis(square, order, axis=1)), rows[:, None], best)


def _groups(z: np.ndarray, draws: np.random.Generator) -> list[np.ndarray]:
    """Groups of up to ``GROUP_POINTS`` near points, halved along random directions."""
    large, small = [np.arange(len(z))], []
    while large:
        group = large.pop()
        if len(group) <= GROUP_POINTS:
            small.append(group)
            continue
        order = group[np.argsort(z[group] @ draws.normal(size=z.shape[1]), kind="stable")]
        large += np.array_split(order, 2)
    return small


def _referrers(best: np.ndarray) -> np.ndarray:
    """Points that link to each point, as many as it has links itself; the point itself where there are fewer."""
    count, width = best.shape
    order = np.argsort(best.T.ravel(), kind="stable")  # closer links come first
    target, source = best.T.ravel()[order], order % count
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.repeat(np.arange(count)[:, None], width, axis=1)
    kept = place < width
    back[target[kept], place[kept]] = source[kept]
    return back


def _linked(z: np.ndarray, width: int, splits: int, settled: float, seed: int) -> np.ndarray:
    """Up to ``width`` near points of each point, nearest first: from groups, then refined by NN-descent.

    Refinement ends when at most the share ``settled`` of the links is new.
    """
    draws = np.random.default_rng(seed)
    width = min(width, len(z) - 1)
    every = np.arange(len(z))
    best = np.repeat(every[:, None], width, axis=1)
    for _ in range(splits):
        for group in _groups(z, draws):
            together = np.broadcast_to(group, (len(group), len(group)))
            best[group] = _closest(z, group, np.hstack([best[group], together]), width)
    while width:
        around = np.hstack([best, _referrers(best)])
        refined = np.vstack([
            _closest(z, rows, np.hstack([around[rows], around[best[rows]].reshape(len(rows), -1)]), width)
            for rows in np.array_split(every, math.ceil(len(z) / 1000))])
        fresh = ~(refined[:, :, None] == best[:, None, :]).any(axis=2)
        best = refined
        if fresh.mean() <= settled:
            break
    return best


def _pair_schema(points: DataFrame) -> str:
    types = dict(points.dtypes)
    return ", ".join([f"{c} {types[c]}" for c in KEY]
                     + [f"n_player {types['PlayerId']}", f"n_team {types['TeamId']}", "distance double"])


def _pairs(points: pd.DataFrame, rows: np.ndarray, others: pd.DataFrame, found: np.ndarray, away: np.ndarray) -> pd.DataFrame:
    return points[KEY].iloc[rows].reset_index(drop=True).assign(
        n_player=others["PlayerId"].to_numpy()[found], n_team=others["TeamId"].to_numpy()[found], distance=away)


def _nearest_first() -> WindowSpec:
    return Window.partitionBy(*KEY).orderBy("distance", "n_player", "n_team")


def _without_repeats(pairs: DataFrame) -> DataFrame:
    """Each pair once. Repeats have the same distance, so the order that ranks pairs also puts them side by side."""
    repeats = [F.col(c).eqNullSafe(F.lag(c).over(_nearest_first())) for c in ("distance", "n_player", "n_team")]
    return pairs.withColumn("_repeats", reduce(Column.__and__, repeats)).where("NOT _repeats").drop("_repeats")


def _top(pairs: DataFrame, k: int) -> DataFrame:
    return (pairs.withColumn("neighbor_rank", F.row_number().over(_nearest_first()))
            .filter(F.col("neighbor_rank") <= k)
            .select(*KEY, "neighbor_rank", F.col("n_player").alias("neighbor_player_id"),
                    F.col("n_team").alias("neighbor_team_id"), "distance"))


def near_points(points: DataFrame, k: int = 5, splits: int = 4, explore: int = 10, settled: float = 0.05,
                task_points: int = TASK_POINTS) -> DataFrame:
    """Up to ``k`` near points of the same season per row of ``points`` (see :func:`stint_points`).

    ``explore`` candidates per point are kept while the links are refined.
    """

    def near(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["PlayerId", "TeamId"], ignore_index=True)
        z = np.stack(part["z"])
        best = _linked(z, max(explore, k), splits, settled, int(part["_split"].iloc[0]))[:, :k]
        rows, found = np.repeat(np.arange(len(z)), best.shape[1]), best.ravel()
        rows, found = rows[rows != found], found[rows != found]
        return _pairs(part, rows, part, found, np.sqrt(_squares(z[rows], z[found])))

    parts = _parts(points, splits, task_points)
    pairs = parts.groupBy("Season", "_split", "_part").applyInPandas(near, _pair_schema(points))
    return _top(_without_repeats(pairs), k)


def approx_nearest_stints(dataset: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` near stints of the same season per stint."""
    return near_points(materialize(stint_points(dataset)), k)


def _found_within(visitors: pd.DataFrame, band: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest points of ``band`` within each visitor's ``radius``."""
    if visitors.empty or band.empty:
        return _pairs(visitors, np.arange(0), band, np.arange(0), np.zeros(0))
    band = band.sort_values(["PlayerId", "TeamId"], ignore_index=True)
    tie = np.argsort(band["_s"].to_numpy(), kind="stable")  # numbers in key order, sorted along the band
    visitors = visitors.sort_values("_s", ignore_index=True)
    z, other, s = np.stack(visitors["z"]), np.stack(band["z"])[tie], band["_s"].to_numpy()[tie]
    radius, reach = visitors["radius"].to_numpy(), visitors["_reach"].to_numpy()
    lowest, highest = visitors["_s"].to_numpy() - reach, visitors["_s"].to_numpy() + reach
    own, length = (z * z).sum(axis=1), (other * other).sum(axis=1)
    players, teams = band["PlayerId"].to_numpy()[tie], band["TeamId"].to_numpy()[tie]
    found = []
    for rows in np.array_split(np.arange(len(z)), math.ceil(len(z) / 256)):
        first, last = np.searchsorted(s, lowest[rows].min(), "left"), np.searchsorted(s, highest[rows].max(), "right")
        # Products are quick but rounded: they only leave out what is surely too far.
        rough = z[rows] @ (-2 * other[first:last]).T + length[first:last]
        slack = 1e-9 * (1 + own[rows] + length.max())
        row, at = np.nonzero(rough <= (radius[rows] ** 2 - own[rows] + slack)[:, None])
        row, at = rows[row], at + first
        away = np.sqrt(_squares(z[row], other[at]))
        itself = (visitors["PlayerId"].to_numpy()[row] == players[at]) & (visitors["TeamId"].to_numpy()[row] == teams[at])
        kept = (away <= radius[row]) & ~itself
        row, at, away = row[kept], at[kept], away[kept]
        order = np.lexsort((tie[at], away, row))
        row, at, away = row[order], at[order], away[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[best], tie[at[best]], away[best]))
    rows, others, away = map(np.concatenate, zip(*found, strict=True))
    return _pairs(visitors, rows, band, others, away)


def nearest_stints(dataset: DataFrame, k: int = 5, splits: int = 4, explore: int = 10, settled: float = 0.05,
                   task_points: int = TASK_POINTS, band_points: int = BAND_POINTS,
                   visiting_points: int = VISITING_POINTS) -> DataFrame:
    """The exact ``k`` nearest other stints of the same season per stint.

    Ties are broken by neighbour player id, then team key.
    """
    # Points are written once; every later branch reads them instead of
    # recomputing the award dataset.
    points = materialize(stint_points(dataset))
    radius = near_points(points, k, splits, explore, settled, task_points).filter(
        F.col("neighbor_rank") == k).select(*KEY, F.col("distance").alias("radius"))
    projected = points.withColumn("_s", _dot(F.col("z"), directions(1)[0]))
    bands = F.least(F.ceil(F.count("*") / F.lit(band_points)), F.lit(_QUANTILES)).cast("int")
    cuts = materialize(projected.groupBy("Season").agg(
        bands.alias("_bands"), F.ceil(F.count("*") / F.lit(visiting_points)).cast("int").alias("_turns"),
        F.percentile_approx("_s", [i / _QUANTILES for i in range(_QUANTILES)]).alias("_quantiles"),
    ).select("Season", "_turns", F.transform(
        F.slice(F.sequence(F.lit(0), F.col("_bands")), F.lit(2), F.col("_bands") - 1),
        lambda i: F.get("_quantiles", F.floor(i * _QUANTILES / F.col("_bands")).cast("int"))).alias("_cuts")))
    placed = projected.join(bounded_broadcast(cuts), "Season")

    def band_of(s: Column) -> Column:
        return F.size(F.filter("_cuts", lambda cut: cut < s))

    # A point with fewer than k near points (in a season of few points) visits its whole season.
    reach = F.col("radius") * (1 + 1e-9) + 1e-9
    visited = F.sequence(band_of(F.col("_s") - F.col("_reach")), band_of(F.col("_s") + F.col("_reach")))
    # A point visits bands in one turn and is at home in its own band in every turn. It goes
    # to each place once, also where it is both a visitor and at home.
    places = (
        placed.join(radius, KEY, "left").withColumn("radius", F.coalesce("radius", F.lit(math.inf)))
        .withColumn("_reach", reach)
        .withColumn("_home", band_of(F.col("_s")))
        .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("_turns") - 1)))
        .withColumn("_visits", F.col("_turn") == F.pmod(F.xxhash64(*KEY), F.col("_turns")))
        .withColumn("_band", F.explode(F.when(F.col("_visits"), visited).otherwise(F.array("_home"))))
        .select(*KEY, "z", "_s", "radius", "_reach", "_band", "_turn", "_visits",
                (F.col("_band") == F.col("_home")).alias("_at_home")))
    found = places.groupBy("Season", "_band", "_turn").applyInPandas(
        lambda place: _found_within(place[place["_visits"]], place[place["_at_home"]], k), _pair_schema(points))
    return _top(found, k)
