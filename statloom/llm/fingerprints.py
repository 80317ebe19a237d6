"""Document fingerprints: bottom-k sketches of word shingles, using only built-in Spark functions.

A sketch is the ascending array of the `size` smallest 64-bit hashes of a set, which makes it a uniform sample
(Broder, "On the resemblance and containment of documents", 1997). Merging sketches yields exactly the sketch of
the union. Sets with fewer than `size` elements are stored in full, so all estimates for them are exact.
Sketches must be built with the same `size` to be compared or merged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.frames import nest_columns, to_valid_text, unnest_columns
from statloom.operators.parsing import with_columns_evaluated_once

SKETCH_SIZE = 64
# Long texts are sketched in chunks of this many shingles to bound the number of hashes held and sorted at once.
SHINGLES_PER_PART = 4096


def with_fingerprints(
    documents: DataFrame, size: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add the `sketch` of each row's full `text`, its hex-encoded `fingerprint`, and the `n_shingles` estimate.

    Null or empty text yields an empty sketch, and identical texts yield identical sketches. Rows are processed
    independently, so duplicates are preserved. Other columns pass through unless an output has the same name.
    """
    sketched = with_columns_evaluated_once(
        nest_columns(documents, "text"),
        sketch=sketch(F.col("text"), size, shingle_words),
    )
    hashes = F.col("sketch")
    return unnest_columns(
        sketched,
        hashes,
        sketch_to_hex(hashes).alias("fingerprint"),
        estimate_distinct_count(hashes, size).alias("n_shingles"),
    )


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Sketch a text's lowercased word shingles. A text with fewer than `shingle_words` words forms one shingle."""

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + offset) for offset in range(shingle_words))
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + SHINGLES_PER_PART - 1, last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), size)

        empty = F.array().cast("array<bigint>")
        merged = F.aggregate(
            F.sequence(F.lit(0), last_start, F.lit(SHINGLES_PER_PART)),
            empty,
            merge_chunk,
        )
        return F.when(F.size(words) > 0, merged).otherwise(empty)

    return _evaluate_once(
        F.regexp_extract_all(F.lower(to_valid_text(text)), F.lit(r"\S+"), 0),
        sketch_words,
    )


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Merge the sketches of two sets into the sketch of their union."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def merge_sketches_by(
    sketches: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `keys` and merge the `sketch` column, e.g. over a book's chapters or a source's documents.

    Each task emits at most `size` values per group, so groups can be arbitrarily large.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("value")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("value"))
    )
    bottom_k = hashes.withColumn("rank", rank).where(F.col("rank") <= size)
    merged = bottom_k.groupBy("group").agg(
        F.sort_array(F.collect_list("value")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def estimate_jaccard(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union sketch found in both inputs (1 if both are empty)."""

    def compute_similarity(union_sketch: Column) -> Column:
        common = F.array_intersect(union_sketch, F.array_intersect(left, right))
        return F.when(F.size(union_sketch) == 0, 1.0).otherwise(
            F.size(common) / F.size(union_sketch)
        )

    return _evaluate_once(merge(left, right, size), compute_similarity)


def estimate_containment(
    query: Column, reference: Column, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the `query` set contained in the `reference` set.

    If the `reference` sketch is full, only hashes up to its maximum are comparable. Returns null if `query` has
    no comparable hashes.
    """
    comparable = F.filter(
        query,
        lambda value: (F.size(reference) < size)
        | (value <= F.get(reference, size - 1)),
    )
    return _evaluate_once(
        comparable,
        lambda hashes: F.try_divide(
            F.size(F.array_intersect(hashes, reference)), F.size(hashes)
        ),
    )


def estimate_distinct_count(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate set cardinality from the fraction of the hash space below a full sketch's maximum."""
    fraction = F.get(hashes, size - 1).cast("double") / 2.0**64 + 0.5
    return (
        F.when(F.size(hashes) < size, F.size(hashes))
        .otherwise(F.round((size - 1) / fraction))
        .cast("bigint")
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Referenced inside a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), body)[0]
