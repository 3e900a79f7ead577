"""Lloyd's k-means with explicit initial centres, fitting several initializations in shared passes.

Spark ML's k-means does not accept initial centres, and its random initialization depends on
partitioning. Explicit initializations make the result reproducible and no worse than any of them.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = list[list[float]]


def nearest_centre(point: Sequence[Column], centres: Column, k: int) -> Column:
    """Return a struct of the squared ``distance`` and ``index`` of the nearest of `k` centres."""

    def squared_distance(index: int) -> Column:
        diffs = [value - centres[index][axis] for axis, value in enumerate(point)]
        return sum(diff * diff for diff in diffs)

    return F.least(
        *(
            F.struct(squared_distance(i).alias("distance"), F.lit(i).alias("index"))
            for i in range(k)
        )
    )


def fit_centres(
    points_df: DataFrame, initializations: Sequence[Centres], tolerance: float = 0.01
) -> Centres:
    """Fit each initialization and return the centres with the lowest sum of squared distances.

    Every column of `points_df` is a coordinate. Iteration stops once updating the centres to their
    cluster means would reassign at most a `tolerance` fraction of the points.
    Convergence is guaranteed, since every iteration that reassigns a point lowers the cost.
    """
    k = len(initializations[0])
    point = [F.col(name) for name in points_df.columns]
    previous_nearest, current_nearest = (
        nearest_centre(point, F.col("_pair")[i], k) for i in (0, 1)
    )
    aggregates = [
        F.count("*").alias("size"),
        F.count_if(F.col("_moved.index") != F.col("_settled.index")).alias("n_moved"),
        F.sum("_settled.distance").alias("cost"),
        F.array(*map(F.avg, point)).alias("mean"),
    ]
    previous = current = list(initializations)
    for iteration in count():
        centre_pairs = _array_literal([list(pair) for pair in zip(previous, current)])
        clusters = (
            points_df.select("*", F.posexplode(centre_pairs).alias("start_no", "_pair"))
            .withColumns({"_settled": previous_nearest, "_moved": current_nearest})
            .groupBy("start_no", F.col("_moved.index").alias("cluster_no"))
            .agg(*aggregates)
            .collect()
        )
        clusters_by_run = [
            [c for c in clusters if c.start_no == i]
            for i in range(len(initializations))
        ]
        costs = [sum(c.cost for c in run) for run in clusters_by_run]
        # Runs that converge to the same centres differ only by rounding; pick the first.
        best_centres = previous[
            [math.isclose(cost, min(costs)) for cost in costs].index(True)
        ]
        if iteration > 0 and all(
            sum(c.n_moved for c in run) <= tolerance * sum(c.size for c in run)
            for run in clusters_by_run
        ):
            return best_centres
        previous, current = current, [list(centres) for centres in current]
        for cluster in clusters:
            current[cluster.start_no][cluster.cluster_no] = cluster.mean


def _array_literal(centre_pairs: list[list[Centres]]) -> Column:
    return F.from_json(F.lit(repr(centre_pairs)), "array<array<array<array<double>>>>")
