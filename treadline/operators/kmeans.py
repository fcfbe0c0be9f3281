"""K-means with multiple restarts, using successive halving to limit their cost.

All restarts are initialized, updated and scored in shared passes over the full dataset. The worse half is pruned
every few passes, and the last remaining run continues until it converges. Only centers and sums are collected to
the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    from_json,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    stddev_pop,
    struct,
    xxhash64,
)

_RESTARTS = 16
_PASSES_PER_HALVING = 2
# A run has converged once every center moves less than this distance, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.003

Centers = list[list[float]]


class _RunState(NamedTuple):
    """State of a run after one pass: the squared ``error`` of its ``centers``, and the updated centers in ``moved``."""

    error: float
    centers: Centers
    moved: Centers

    @property
    def is_settled(self) -> bool:
        same_count = len(self.moved) == len(self.centers)
        return (
            same_count
            and np.linalg.norm(np.subtract(self.moved, self.centers), axis=1).max()
            < _CONVERGENCE_TOLERANCE
        )


def cluster_rows(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    seed: int = 0,
    max_passes: int = 300,
) -> DataFrame:
    """Add a zero-based ``cluster`` column, using Euclidean distance on the standardized, non-null ``features``.

    No cluster is left empty if there are enough distinct points. ``df`` is scanned once per pass. Raises
    ``RuntimeError`` if the centers do not converge within ``max_passes``.
    """
    points_df = df.withColumn("_point", _standardize_features(df, features))
    run_centers = _init_centers(points_df, num_clusters, seed)
    if not run_centers:
        return df.withColumn("cluster", lit(0))
    for iteration in range(1, max_passes + 1):
        runs = sorted(_run_lloyd_step(points_df, run_centers))
        if all(run.is_settled for run in runs):
            return _assign_clusters(points_df, [runs[0].centers]).select(
                *df.columns, "cluster"
            )
        num_retained = (
            len(runs) if iteration % _PASSES_PER_HALVING else (len(runs) + 1) // 2
        )
        run_centers = [run.moved for run in runs[:num_retained]]
    raise RuntimeError(f"the clusters did not settle in {max_passes} passes")


def _standardize_features(df: DataFrame, features: Sequence[str]) -> Column:
    stats = df.agg(
        *[struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in features]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(features, stats)
    ]
    return array(*scaled_features)


def _init_centers(df: DataFrame, num_clusters: int, seed: int) -> list[Centers]:
    """Initialize centers with k-means++, weighting each point by its squared distance to the nearest chosen center."""
    run_centers: dict[int, Centers] = {}
    assigned_df = df.withColumn(
        "_run", explode(lit(list(range(_RESTARTS))))
    ).withColumn("_distance", lit(1.0))
    for cluster in range(num_clusters):
        # Weighted sampling: a point has the smallest exponential variate with probability proportional to its rate.
        uniform = (
            shiftrightunsigned(xxhash64(lit([seed, cluster]), "_run", *df.columns), 11)
            + 1
        ) / 2**53
        sampled_point = min_by("_point", -log(uniform) / col("_distance"))
        for run, point in (
            assigned_df.where("_distance > 0")
            .groupBy("_run")
            .agg(sampled_point)
            .collect()
        ):
            run_centers.setdefault(run, []).append(point)
        if run_centers:
            assigned_df = _assign_clusters(
                df, [run_centers[run] for run in sorted(run_centers)]
            )
    return [run_centers[run] for run in sorted(run_centers)]


def _run_lloyd_step(df: DataFrame, run_centers: list[Centers]) -> list[_RunState]:
    """Run one iteration of Lloyd's algorithm for every restart, reseeding empty clusters with the farthest points."""
    assigned_df = _assign_clusters(df, run_centers)
    mean = array(*[avg(col("_point")[axis]) for axis in range(len(run_centers[0][0]))])
    errors = [0.0] * len(run_centers)
    new_centers = [[] for _ in run_centers]
    for run, _, center, error in sorted(
        assigned_df.groupBy("_run", "cluster").agg(mean, F.sum("_distance")).collect()
    ):
        errors[run] += error
        new_centers[run].append(center)
    for run, centers in enumerate(run_centers):
        if num_empty := len(centers) - len(new_centers[run]):
            points_df = (
                assigned_df.where(col("_run") == run)
                .select("_distance", "_point")
                .distinct()
            )
            new_centers[run] += [
                point
                for _, point in points_df.orderBy(desc("_distance"), "_point").take(
                    num_empty
                )
            ]
    return list(map(_RunState, errors, run_centers, new_centers))


def _assign_clusters(df: DataFrame, run_centers: list[Centers]) -> DataFrame:
    """Return one row per point and ``_run``, with the nearest ``cluster`` and the squared ``_distance`` to it."""
    distance_exprs = [
        " + ".join(
            f"power(_point[{axis}] - _centers[{cluster}][{axis}], 2)"
            for axis in range(len(center))
        )
        for cluster, center in enumerate(run_centers[0])
    ]
    # Pass the centers as a single literal so that updating them does not recompile the generated code.
    centers_literal = from_json(
        lit(json.dumps(run_centers)), "array<array<array<double>>>"
    )
    return (
        df.select("*", posexplode(centers_literal).alias("_run", "_centers"))
        .selectExpr("*", f"array({', '.join(distance_exprs)}) AS _distances")
        .selectExpr(
            "*",
            "array_min(_distances) AS _distance",
            "int(array_position(_distances, array_min(_distances)) - 1) AS cluster",
        )
    )
