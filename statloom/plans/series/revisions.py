"""Observation revision history and point-in-time snapshots of the panel."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import CUTOFF_TIMESTAMP
from statloom.operators.latest import keep_latest
from statloom.operators.observations import (
    FETCH_ORDER,
    OBSERVATION_KEY,
    get_valid_entries,
)
from statloom.operators.versions import build_value_versions
from statloom.sources.tables import read_table


def observation_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each version of an observation with its validity interval. An unchanged value adds no version."""
    entries = get_valid_entries(read_table(spark, input_dir, "sdmx_series"))
    deduplicated = keep_latest(
        entries, [*OBSERVATION_KEY, "fetched_at"], ["record_id", "obs_pos"]
    )
    versions = build_value_versions(
        deduplicated, OBSERVATION_KEY, "fetched_at", "value"
    )
    return versions.withColumnsRenamed(
        {"valid_from": "known_from", "valid_to": "known_to"}
    )


def vintage_snapshot(
    spark: SparkSession, input_dir: str, cut_off: datetime = CUTOFF_TIMESTAMP
) -> DataFrame:
    """Return each observation's latest value fetched before `cut_off`, along with its final value."""
    version = F.struct(*FETCH_ORDER, "value")
    return (
        get_valid_entries(read_table(spark, input_dir, "sdmx_series"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(F.when(F.col("fetched_at") < cut_off, version)).alias("known"),
            F.max(version).alias("final"),
        )
        .where(F.col("known").isNotNull())
        .select(
            *OBSERVATION_KEY,
            F.col("known.value").alias("known_value"),
            F.col("known.fetched_at").alias("known_at"),
            F.col("final.value").alias("final_value"),
            (F.col("known.value") != F.col("final.value")).alias("revised"),
        )
    )
