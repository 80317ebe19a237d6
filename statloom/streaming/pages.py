"""Streaming change detection for fetched pages, so that only changed pages need reloading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import content_digest
from statloom.operators.long_groups import ordered_groups, lag_non_null, running_sum
from statloom.session import cached
from statloom.sinks.merged import KeyedTable, MergedTable
from statloom.sinks.workspace import new_shared_folder
from statloom.streaming.runner import MergingStream

_FETCH_ORDER = ["fetched_at", "fetch_id"]
_FETCH_SCHEMA = "source_id bigint, fetched_at timestamp, fetch_id bigint, digest binary"
_VERSION_SCHEMA = "source_id bigint, version_no int, fetch_id bigint, fetched_at timestamp, fetches bigint"


def stream_page_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream fetched pages and return the fetches whose content differs from the source's previous fetch."""
    return PageChangeStream(
        spark, output_dir or new_shared_folder(spark, "page-changes")
    ).run(input_dir, every)


class PageChangeStream(MergingStream):
    """Maintains each source's page version history, with the first fetch and fetch count of each version.

    A late-arriving page can split a version, so the digest of every fetch is stored and versions are
    recomputed for the affected sources. Null and empty pages are ignored.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._fetches = MergedTable(
            spark, f"{output_dir}/fetches", _FETCH_SCHEMA, lambda df: df.distinct()
        )
        self._versions = KeyedTable(
            spark,
            f"{output_dir}/versions",
            _VERSION_SCHEMA,
            ["source_id", "version_no"],
        )

    def arrivals(self, landing_dir: str) -> DataFrame:
        pages_df = self.landed(landing_dir, "fetched_pages").where(F.col("html") != "")
        return pages_df.select(
            "source_id", *_FETCH_ORDER, content_digest(F.col("html")).alias("digest")
        )

    def update(self, batch_df: DataFrame) -> None:
        with cached(batch_df) as fetches_df:
            self._fetches.merge(fetches_df)
            affected_df = fetches_df.select("source_id")
            self._versions.merge_changes(
                _build_page_versions(self._fetches.read(affected_df)), affected_df
            )

    def read(self) -> DataFrame:
        return self._versions.read().drop("written")


def _build_page_versions(fetches_df: DataFrame) -> DataFrame:
    is_changed = ~F.col("digest").eqNullSafe(F.col("previous_digest"))
    numbered_df = (
        ordered_groups(fetches_df, ["source_id"], _FETCH_ORDER)
        .with_columns(previous_digest=lag_non_null(F.col("digest")))
        .with_columns(version_no=running_sum(is_changed.cast("int")))
        .rows()
    )
    versions_df = numbered_df.groupBy("source_id", "version_no").agg(
        F.min(F.struct(*_FETCH_ORDER)).alias("first"), F.count("*").alias("fetches")
    )
    return versions_df.select(
        "source_id", F.col("version_no").cast("int"), "first.*", "fetches"
    )
