"""Read a folder of SDMX documents, any of which may be far larger than an executor's memory.

Spark's XML reader assigns a whole file to one task. This reader splits files like any UTF-8 text and scans them once.
Each task parses the fragments (runs of complete Series or Code elements) in its split, and leaves a placeholder for
each in the frame (the small amount of remaining XML). Only frames are shuffled, and each file's frame is parsed as one
message. That validates well-formedness, reassembles elements that cross split boundaries, and locates each placeholder.

Scan cost grows with row count, so the Series tag is used as the line separator. If that doesn't recover every byte of a
file, for example because of a very long run of other elements, the file is read again with a separator at every tag.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.operators.joins import skew_safe_join
from statloom.session import temporary_defaults
from statloom.sinks.workspace import materialise
from statloom.sources.folders import list_input_files
from statloom.sources.plain_series import SERIES_RECORD, extract_plain_series
from statloom.sources.sdmx_messages import is_readable, read_messages
from statloom.sources.xml_passages import split_fragments

CHUNK_BYTES = 8 << 20
# A file with more text than this outside its Series and Codes is reported as 'oversized_frame'.
MAX_FRAME_BYTES = 256 << 20
# A file with more text than this between two Series tags is split at every tag instead.
MAX_PIECE_BYTES = 32 << 20

_SERIES_TAG_END = "Series>"
_TAG_START = "<"
# Makes the text reader skip lines over the limit instead of buffering them in memory.
_MAX_LINE_LENGTH_OPTION = "mapreduce.input.linerecordreader.line.maxlength"
_PART_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "position": pa.string(),
        "frame": pa.binary(),
        "element": pa.string(),
        "has_dashes": pa.bool_(),
        "size": pa.int64(),
        "file_size": pa.int64(),
        "plain_series": pa.list_(SERIES_RECORD),
        "other_elements": pa.binary(),
    }
)
_PART_KEY = ["file_path", "position"]
_ENVELOPES = {
    "Series": ("<GenericData><DataSet>", "</DataSet></GenericData>"),
    "Code": (
        "<GenericData><CodeLists><CodeList>",
        "</CodeList></CodeLists></GenericData>",
    ),
}


@dataclass(frozen=True)
class SdmxFiles:
    """The result of `read_sdmx_files`. Only readable files contribute series and codes."""

    _listed: DataFrame
    _parts: DataFrame
    _frames: DataFrame
    # Sentinel concept or parent code that identifies a placeholder. Random, to avoid collisions with real data.
    _mark: str

    def statuses(self) -> DataFrame:
        """Return each `file_path` with its `status` from `read_messages`."""
        file_statuses = self._listed.join(
            self._frames.select("file_path", "status"), "file_path", "left"
        )
        return file_statuses.fillna({"status": "missing"})

    def series(self, *path_columns: Column) -> DataFrame:
        """Return one row per Series: `file_path`, `path_columns` derived from it, `series_key`, `attrs` and `obs`."""
        frame_series = self._frames.select("*", *path_columns).drop(
            "status", "code_lists"
        )
        passthrough_columns = frame_series.drop("series").columns
        frame_series = frame_series.select(*passthrough_columns, F.inline("series"))
        first_entry = F.get("series_key", 0)
        is_placeholder = first_entry["concept"].eqNullSafe(self._mark)
        placeholders = frame_series.where(is_placeholder).select(
            "file_path", first_entry["code"].alias("position")
        )
        fragments = self._parts.where(F.col("element") == "Series")
        # Few fragments lack a placeholder, so Spark can usually broadcast their keys and avoid shuffling the rest.
        unmatched_keys = materialise(
            fragments.select(*_PART_KEY).join(placeholders, _PART_KEY, "left_anti"),
            "void-passages",
        )
        matched_series = (
            fragments.join(unmatched_keys, _PART_KEY, "left_anti")
            .select("*", *path_columns)
            .select(*passthrough_columns, F.inline("series"))
        )
        return matched_series.unionByName(frame_series.where(~is_placeholder))

    def code_lists(self) -> DataFrame:
        """Return code lists in chunks: `file_path`, `concept`, `codes`, and a `list_id` ascending in document order."""
        lists = self._frames.select(
            "file_path", F.posexplode("code_lists").alias("list_no", "list")
        )
        entries = lists.select(
            "file_path",
            "list_no",
            "list.concept",
            F.posexplode("list.codes").alias("entry_no", "entry"),
        ).withColumn(
            "position",
            F.when(F.col("entry.parent_code") == self._mark, F.col("entry.code")),
        )
        fragments = self._parts.where(F.col("element") == "Code").select(
            *_PART_KEY, "code_lists"
        )
        return skew_safe_join(entries, fragments, _PART_KEY).select(
            "file_path",
            "concept",
            F.coalesce(F.get("code_lists", 0)["codes"], F.array("entry")).alias(
                "codes"
            ),
            (
                F.shiftleft(F.col("list_no").cast("bigint"), 32) + F.col("entry_no")
            ).alias("list_id"),
        )


def read_sdmx_files(spark: SparkSession, folder: str) -> SdmxFiles:
    """Read all files under `folder` recursively. A file that isn't well-formed GenericData doesn't fail the job."""
    sentinel = uuid4().hex
    # By default, each of many small files needs its own listing task and counts as 4 MB of an input partition.
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "512k",
    }
    with temporary_defaults(spark, small_file_conf):
        bounded_reader = spark.read.option(_MAX_LINE_LENGTH_OPTION, MAX_PIECE_BYTES)
        lines = bounded_reader.text(
            folder, lineSep=_SERIES_TAG_END, recursiveFileLookup=True
        )
        listed, parts = list_input_files(lines), _read_parts(
            lines, _SERIES_TAG_END, sentinel
        )
        if incomplete_paths := _find_incomplete_files(listed, parts):
            tags = spark.read.text(folder, lineSep=_TAG_START, recursiveFileLookup=True)
            fallback_parts = _read_parts(
                tags.where(F.col("_metadata.file_path").isin(incomplete_paths)),
                _TAG_START,
                sentinel,
            )
            parts = parts.where(~F.col("file_path").isin(incomplete_paths)).unionByName(
                fallback_parts
            )
    return SdmxFiles(
        listed, parts, materialise(_read_frames(parts), "xml-frames"), sentinel
    )


def _read_parts(lines: DataFrame, separator: str, sentinel: str) -> DataFrame:
    """Parse and materialise the fragments of files that were split into `lines` on `separator`."""
    lines_with_metadata = lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    fragments = lines_with_metadata.mapInArrow(
        partial(_extract_split_fragments, separator=separator.encode()),
        from_arrow_schema(_PART_SCHEMA),
    )
    is_series = F.col("element") == "Series"
    start_tags, end_tags = (
        F.when(is_series, series).otherwise(code)
        for series, code in zip(*_ENVELOPES.values(), strict=True)
    )
    parsed = read_messages(
        fragments.withColumn(
            "xml_text",
            F.concat(start_tags, _decode_xml_bytes("other_elements"), end_tags),
        )
    )
    parts = parsed.select(
        *_PART_KEY,
        F.concat(_decode_xml_bytes("frame"), _fragment_placeholder(sentinel)).alias(
            "frame"
        ),
        "element",
        F.concat("plain_series", "series").alias("series"),
        "code_lists",
        "size",
        "file_size",
    )
    return materialise(parts, "xml-passages")


def _find_incomplete_files(listed: DataFrame, parts: DataFrame) -> list[str]:
    """Return the files whose part sizes don't sum to the file size, allowing for a BOM dropped by the text reader."""
    unread_bytes = parts.groupBy("file_path").agg(
        (F.max("file_size") - F.sum("size")).alias("unread")
    )
    complete_files = unread_bytes.where(F.col("unread").isin(0, len(BOM_UTF8)))
    # Safe to collect: this is a subset of the file listing, which the driver already holds.
    return [
        path
        for (path,) in listed.join(complete_files, "file_path", "left_anti").collect()
    ]


def _decode_xml_bytes(column: str) -> Column:
    """Decode a binary column as UTF-8. Invalid values become NUL, which is illegal anywhere in XML."""
    return F.coalesce(F.try_validate_utf8(F.col(column).cast("string")), F.lit("\0"))


def _fragment_placeholder(sentinel: str) -> Column:
    """Build a fragment's placeholder. As markup or in a comment, it is malformed exactly when the fragment would be."""
    dashes = F.when(F.col("has_dashes"), "--").otherwise("")
    series = f'<Series><SeriesKey><Value concept="{sentinel}" value="%s" has="%s"/></SeriesKey></Series>'
    code = f'<Code parentCode="{sentinel}" value="%s" has="%s"/>'
    return (
        F.when(F.col("element").isNull(), "")
        .when(~is_readable(), F.concat(dashes, F.lit("<>")))
        .otherwise(
            F.printf(
                F.when(F.col("element") == "Series", series).otherwise(code),
                "position",
                dashes,
            )
        )
    )


def _read_frames(parts: DataFrame) -> DataFrame:
    size_checks = parts.groupBy("file_path").agg(
        (F.sum(F.octet_length("frame")) <= MAX_FRAME_BYTES).alias("fits")
    )
    frame_part = F.when(F.col("fits"), F.struct("position", "frame"))
    frames = (
        skew_safe_join(
            parts.select(*_PART_KEY, "frame"), size_checks, ["file_path"], "inner"
        )
        .groupBy("file_path", "fits")
        .agg(
            F.concat_ws("", F.sort_array(F.collect_list(frame_part))["frame"]).alias(
                "xml_text"
            )
        )
    )
    status = F.when(F.col("fits"), F.col("status")).otherwise("oversized_frame")
    return read_messages(frames).select(
        "file_path", status.alias("status"), "series", "code_lists"
    )


def _extract_split_fragments(
    batches: Iterator[pa.RecordBatch], separator: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield each input split's fragments with their preceding frame text. `position` sorts in file order."""
    parts, buffered_bytes = [], 0
    for (path, file_size, split_start), segments in groupby(
        _reassemble_splits(batches, separator), key=lambda segment: segment[:3]
    ):
        positions = (f"{split_start:016x}{index:08x}" for index in count())
        # Every line was preceded by a separator, except the first line of a file.
        skip_bytes = 0 if split_start else len(separator)
        for chunk in _iter_chunks(text for *_, text in segments):
            for frame, name, elements in split_fragments(chunk[skip_bytes:]):
                fragment = b"".join(elements)
                size = len(frame) + len(fragment)
                parts.append(
                    (
                        path,
                        next(positions),
                        frame,
                        name,
                        b"--" in fragment,
                        size,
                        file_size,
                        elements,
                    )
                )
            skip_bytes = 0
            buffered_bytes += len(chunk)
            if buffered_bytes >= CHUNK_BYTES:
                yield _to_record_batch(parts)
                parts, buffered_bytes = [], 0
    if parts:
        yield _to_record_batch(parts)


def _to_record_batch(parts: list[tuple]) -> pa.RecordBatch:
    *columns, fragments = zip(*parts, strict=True)
    return pa.record_batch(
        [*columns, *extract_plain_series(fragments)], schema=_PART_SCHEMA
    )


def _reassemble_splits(
    batches: Iterator[pa.RecordBatch], separator: bytes
) -> Iterator[tuple[str, int, int, bytes]]:
    """Concatenate consecutive lines in each batch that belong to the same file and input split."""
    for batch in batches:
        paths, sizes, split_starts, lines = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]),
            pc.not_equal(split_starts[1:], split_starts[:-1]),
        )
        offsets = np.append(0, np.flatnonzero(is_boundary) + 1)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.append(offsets, len(lines)), lines), separator
        )
        for offset, text in zip(offsets, joined, strict=True):
            yield paths[offset].as_py(), sizes[offset].as_py(), split_starts[
                offset
            ].as_py(), separator + text.as_py()


def _iter_chunks(texts: Iterator[bytes]) -> Iterator[bytes]:
    buffer = bytearray()
    for text in texts:
        buffer += text
        if len(buffer) >= CHUNK_BYTES:
            yield bytes(buffer)
            buffer.clear()
    yield bytes(buffer)
