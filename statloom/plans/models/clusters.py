"""Cluster price index series by seasonal profile using deterministic k-means.

K-means is sensitive to initialisation, and MLlib's initialisation depends on partitioning. This version runs
several restarts together, each seeded by k-means++ with hashes instead of random numbers, and uses exact sums.
Every iteration scans all profiles, only centres are collected to the driver, and the result is reproducible.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.observations import (
    SERIES_KEY,
    get_monthly_indices,
    collect_series_histories,
)
from statloom.plans.models.profiles import with_profile
from statloom.sinks.parquet import overwrite
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.tables import read_table

NUM_CLUSTERS = 4
MIN_YEARS = 3

NUM_RESTARTS = 12
# Relative drop in the sum of squares needed to keep iterating: coarse for all restarts, then fine for the best.
COARSE_TOLERANCE = 0.01
FINE_TOLERANCE = 0.001

# Sums use fixed-point arithmetic, in chunks small enough to avoid int64 overflow. The twelve monthly values
# lie in [-5, 5], so they can use a finer unit than the squared distance, which can reach 1,200.
_FIXED_POINT_UNITS = np.array([2.0**-46] * 12 + [2.0**-38])
_ROWS_PER_CHUNK = 8192

_Centres = list[list[float]]


class _KMeansFit(NamedTuple):
    """A set of centres, their within-cluster sum of squares, and the mean profile of each non-empty cluster."""

    centres: _Centres
    squares: float
    means: dict[int, list[float]]

    def moved(self) -> _Centres:
        return [
            self.means.get(cluster, centre)
            for cluster, centre in enumerate(self.centres)
        ]


def seasonal_profile_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the `profile`, `cluster` and `distance` to centre of series with at least three years of every month.

    The fitted centres, which are the mean profiles of their clusters, are written to `centres`.
    """
    output_dir = output_dir or new_shared_folder(spark, "seasonal-clusters")
    indices = get_monthly_indices(read_table(spark, input_dir, "sdmx_series"))
    profiles = with_profile(
        collect_series_histories(indices, 12 * MIN_YEARS), "history"
    )
    complete_profiles = profiles.where(F.array_min("month_sizes") >= MIN_YEARS).select(
        *SERIES_KEY, "profile"
    )
    clustered, centres = k_means(
        overwrite(complete_profiles, f"{output_dir}/profiles"), NUM_CLUSTERS
    )

    centres_table = pa.table(
        {"cluster": list(centres), "centre": list(centres.values())}
    )
    centres_df = spark.createDataFrame(
        centres_table, "cluster int, centre array<double>"
    ).coalesce(1)
    stored_centres = overwrite(centres_df, f"{output_dir}/centres")
    distance = F.sqrt(_squared_distance(F.col("centre"))).alias("distance")
    return clustered.join(F.broadcast(stored_centres), "cluster").select(
        *SERIES_KEY, "profile", "cluster", distance
    )


def k_means(
    profiles: DataFrame, num_clusters: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Assign a `cluster` to each twelve-element `profile`; return the labelled rows and the cluster means."""
    initial_centres = [
        centres or [[0.0] * 12] for centres in _init_centres(profiles, num_clusters)
    ]
    fits = _iterate_until_converged(
        profiles, _evaluate_centres(profiles, initial_centres), COARSE_TOLERANCE
    )
    (best_fit,) = _iterate_until_converged(
        profiles, [min(fits, key=lambda fit: fit.squares)], FINE_TOLERANCE
    )

    @F.arrow_udf("int")
    def assign_cluster(profile: pa.Array) -> pa.Array:
        return pa.array(
            _pairwise_squared_distances(_to_matrix(profile), best_fit.centres).argmin(
                axis=0
            ),
            pa.int32(),
        )

    return profiles.withColumn("cluster", assign_cluster("profile")), best_fit.means


def _init_centres(profiles: DataFrame, num_clusters: int) -> list[_Centres]:
    """Choose initial centres for each restart with k-means++, returning fewer if distinct profiles run out.

    Weighted sampling takes the smallest exponential variate, with squared distance to the nearest centre as the rate.
    """
    restarts: list[_Centres] = [[] for _ in range(NUM_RESTARTS)]
    for cluster in range(num_clusters):
        hashes = F.array(
            *(
                F.xxhash64(*profiles.columns, F.lit(cluster * NUM_RESTARTS + restart))
                for restart in range(NUM_RESTARTS)
            )
        )
        candidates = profiles.select("profile", hashes.alias("hashes")).mapInArrow(
            partial(_sample_centre_candidates, restarts),
            "try_no bigint, variate double, profile array<double>",
        )
        for restart, profile in (
            candidates.groupBy("try_no")
            .agg(F.min(F.struct("variate", "profile"))["profile"])
            .collect()
        ):
            restarts[restart].append(profile)
    return restarts


def _iterate_until_converged(
    profiles: DataFrame, fits: list[_KMeansFit], tolerance: float
) -> list[_KMeansFit]:
    """Run Lloyd's algorithm on each fit until the relative drop in its sum of squares is at most `tolerance`."""
    converged: list[_KMeansFit] = []
    while fits:
        updates = list(
            zip(
                fits,
                _evaluate_centres(profiles, [fit.moved() for fit in fits]),
                strict=True,
            )
        )
        fits = []
        for previous, current in updates:
            (
                fits
                if current.squares < (1 - tolerance) * previous.squares
                else converged
            ).append(current)
    return converged


def _evaluate_centres(profiles: DataFrame, tries: list[_Centres]) -> list[_KMeansFit]:
    partial_sums = profiles.select("profile").mapInArrow(
        partial(_compute_partial_sums, tries),
        "try_no bigint, cluster bigint, size bigint, sums array<bigint>",
    )
    sums = F.array(
        *(F.sum(F.get("sums", index).cast("decimal(28, 0)")) for index in range(13))
    )
    sums_of_squares = [0.0] * len(tries)
    means = [{} for _ in tries]
    for restart, cluster, size, totals in sorted(
        partial_sums.groupBy("try_no", "cluster").agg(F.sum("size"), sums).collect()
    ):
        *monthly_sums, squared_distance_sum = (
            np.array(totals, float) * _FIXED_POINT_UNITS
        ).tolist()
        sums_of_squares[restart] += squared_distance_sum
        means[restart][cluster] = [total / size for total in monthly_sums]
    return list(map(_KMeansFit, tries, sums_of_squares, means))


def _sample_centre_candidates(
    tries: list[_Centres], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the profile with the smallest exponential variate for each batch and restart."""
    for batch in batches:
        points = _to_matrix(batch["profile"])
        uniform = (_to_matrix(batch["hashes"]).view(np.uint64) + 1.0) / 2.0**64
        for restart, centres in enumerate(tries):
            rates = (
                _pairwise_squared_distances(points, centres).min(axis=0)
                if centres
                else np.ones(len(points))
            )
            if len(candidate_indices := np.flatnonzero(rates)):
                variates = (
                    -np.log(uniform[candidate_indices, restart])
                    / rates[candidate_indices]
                )
                profile = points[candidate_indices[variates.argmin()]]
                yield pa.record_batch(
                    {
                        "try_no": [restart],
                        "variate": [variates.min()],
                        "profile": [profile],
                    }
                )


def _compute_partial_sums(
    tries: list[_Centres], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per restart and cluster: `size`, and `sums` of monthly values and squared distances."""
    for batch in batches:
        rows = []
        for offset in range(0, len(batch), _ROWS_PER_CHUNK):
            points = _to_matrix(batch["profile"].slice(offset, _ROWS_PER_CHUNK))
            for restart, centres in enumerate(tries):
                squared_distances = _pairwise_squared_distances(points, centres)
                assignments = squared_distances.argmin(axis=0)
                fixed_point = np.rint(
                    np.column_stack([points, squared_distances.min(axis=0)])
                    / _FIXED_POINT_UNITS
                ).astype(np.int64)
                for cluster in np.unique(assignments):
                    members = fixed_point[assignments == cluster]
                    rows.append(
                        {
                            "try_no": restart,
                            "cluster": cluster,
                            "size": len(members),
                            "sums": members.sum(axis=0),
                        }
                    )
        yield pa.RecordBatch.from_pylist(rows)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _pairwise_squared_distances(points: np.ndarray, centres: _Centres) -> np.ndarray:
    """Return squared Euclidean distances with one row per centre and one column per point."""
    return np.array([np.square(points - centre).sum(axis=1) for centre in centres])


def _squared_distance(centre: Column) -> Column:
    differences = F.zip_with("profile", centre, lambda x, y: x - y)
    return F.aggregate(
        differences, F.lit(0.0), lambda acc, difference: acc + difference * difference
    )
