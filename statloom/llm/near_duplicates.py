"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each document's word shingles with a single hash function and keep the smallest hashes as its sketch.
   Documents with identical shingle sets are linked immediately and deduplicated to one representative.
2. Build an inverted index on the sketch values. Each key combines a value with the next two in the sketch, so
   that one common shingle does not put unrelated documents in the same posting list.
3. Compare each document in a posting list with the list's pivot (its most likely match), then with any documents
   still in a different component. A cluster of near-duplicates therefore costs only a few comparisons per document.
4. Verify each candidate pair by estimating its similarity from the sketch of the union, then computing it exactly.

Posting lists that are still oversized, because of a shared passage or a large cluster, are neither expanded into
pairs nor dropped. Their documents are reindexed by their rarest shingles, using the lossless prefix filter of
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from fractions import Fraction
from functools import partial
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from statloom.llm.frames import (
    nest_columns,
    broadcast_if_small,
    to_utf8_bytes,
    row_wise_arrow_udf,
    unnest_columns,
)
from statloom.llm.hashing import window_hashes, word_hashes
from statloom.operators.components import connected_components
from statloom.operators.joins import skew_safe_join
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sinks.workspace import Store, materialise, scratch_store

SKETCH_SIZE = 128
# With this many postings, a pair with a similarity of exactly 0.8 is missed with a probability of about 2e-8.
POSTINGS_PER_DOCUMENT = 48
LONG_POSTING_LIST_SIZE = 32
# Number of standard deviations an estimate must fall below the threshold for a pair to be rejected.
ESTIMATE_MARGIN = 7

_PAIR_KEY = ["first", "second"]


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each row.

    Text is split on ASCII whitespace, with A-Z lower-cased. Documents are linked if the Jaccard similarity of
    their shingle sets is at least `threshold`. A text shorter than `shingle_words` words forms a single shingle.

    Null or empty texts have no shingles and no links. Rows that share a `doc_id` are treated as one document,
    with the links of all its texts. Rows with a null id are kept, have no component and are never linked.
    Only `doc_id` and `text` are read.
    """
    if not 0.5 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie between 0.5 and 1, and a shingle must have a word"
        )
    with scratch_store(documents.sparkSession, "near-duplicates") as store:
        texts = documents.select("doc_id", to_utf8_bytes("text").alias("text"))
        search = _NearDuplicateSearch(
            texts, shingle_words, Fraction(threshold).limit_denominator(10_000), store
        )
        components = search.components().withColumnRenamed("node", "doc_id")
        labelled = search.sketches.select("doc_id", "size").join(
            components, "doc_id", "left"
        )
        return materialise(
            labelled.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "doc_id").alias("component_id"),
                F.col("component").isNull().alias("kept"),
            ),
            "near-duplicate-groups",
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the full rows kept by `find_near_duplicates`, deduplicating identical rows with a non-null id."""
    groups = find_near_duplicates(documents, shingle_words, threshold).where(
        F.col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialise(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)), "dropped-documents"
    )
    rows = nest_columns(documents, "doc_id")
    deduplicated = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_ids = duplicate_ids.where("kept")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                broadcast_if_small(repeated_ids), "doc_id", "left_semi"
            ).distinct()
        )
    return unnest_columns(deduplicated)


class _NearDuplicateSearch:
    """Pipeline that groups texts into connected components of near-duplicates.

    The inverted index has one row per posting, with `key`, `doc_id`, `size` (the document's shingle count) and
    `reach` (the maximum size of a document it could match through this posting list).
    """

    def __init__(
        self, texts: DataFrame, shingle_words: int, threshold: Fraction, store: Store
    ):
        self.texts = texts
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.store = store
        sketch_udf = row_wise_arrow_udf(
            partial(_compute_sketch, shingle_words),
            "size bigint, digest binary, sketch array<int>",
        )
        self.sketches = store(
            texts.select("doc_id", sketch_udf("text").alias("of_text")).select(
                "doc_id", "of_text.*"
            )
        )

    def components(self) -> DataFrame:
        valid_sketches = self.sketches.where(
            F.col("doc_id").isNotNull() & (F.col("size") > 0)
        )
        duplicates = self.store(_find_identical_shingle_sets(valid_sketches))
        originals = valid_sketches.join(
            broadcast_if_small(duplicates, "digest"), ["doc_id", "digest"], "left_anti"
        )
        postings = self._inverted_lists(originals)

        pivot_pairs = self.store(_pairs_with_pivots(postings))
        edges = self._confirmed(pivot_pairs).union(
            duplicates.select("doc_id", "original")
        )
        components = connected_components(edges, self.store)

        remaining_pairs = self.store(
            _cross_component_pairs(components, postings).join(
                pivot_pairs, _PAIR_KEY, "left_anti"
            )
        )
        if (
            remaining_pairs.isEmpty()
            or (edges := self._confirmed(remaining_pairs)).isEmpty()
        ):
            return components
        return connected_components(components.union(edges), self.store)

    def _inverted_lists(self, sketches: DataFrame) -> DataFrame:
        sketch_postings = self.store(self._lists_by_sketch(sketches))
        ids_to_reindex = self.store(
            sketch_postings.where("crowded").select("doc_id").distinct()
        )
        postings = sketch_postings.where(~F.col("crowded")).drop("crowded")
        if not ids_to_reindex.isEmpty():
            postings = postings.unionByName(
                self.store(self._lists_by_rare_shingles(ids_to_reindex))
            )
        return self.store(_prune_postings_by_size(postings))

    def _lists_by_sketch(self, sketches: DataFrame) -> DataFrame:
        """Index documents by runs of consecutive sketch values.

        Runs wrap around, so that similar sets small enough to fit in their sketches are guaranteed to share one.
        """
        sketch_size = F.size("sketch")
        positions = F.explode(
            F.sequence(F.lit(0), F.least(sketch_size, F.lit(POSTINGS_PER_DOCUMENT)) - 1)
        )
        run = (
            F.get("sketch", (F.col("place") + offset) % sketch_size)
            for offset in range(self._run_length())
        )
        postings = sketches.select("*", positions.alias("place")).select(
            F.xxhash64(*run).alias("key"), "doc_id", "size"
        )
        shared_keys = postings.groupBy("key").count().where(F.col("count") > 1)
        return postings.join(self.store(shared_keys), "key").select(
            "key",
            "doc_id",
            "size",
            self._reach(F.col("size")),
            (F.col("count") > LONG_POSTING_LIST_SIZE).alias("crowded"),
        )

    def _run_length(self) -> int:
        """Return the number of sketch values per index key.

        Less similar pairs share shorter runs, so a lower threshold needs shorter keys for the same recall.
        """
        return (
            3
            if self.threshold >= Fraction(4, 5)
            else 2 if self.threshold >= Fraction(2, 3) else 1
        )

    def _lists_by_rare_shingles(self, doc_ids: DataFrame) -> DataFrame:
        """Index documents by their rarest shingles (prefix filtering).

        The overlap of two sets is limited to their rarest common shingle and the more frequent shingles of either.
        """
        texts = self.texts.join(
            broadcast_if_small(doc_ids), "doc_id", "left_semi"
        ).distinct()
        shingle_keys_udf = row_wise_arrow_udf(
            partial(_shingle_keys, self.shingle_words), "array<bigint>"
        )
        postings = with_columns_evaluated_once(
            self.store(texts), keys=shingle_keys_udf("text")
        ).select(
            "doc_id",
            F.hash("text").alias("variant"),
            F.size("keys").cast("bigint").alias("size"),
            F.explode("keys").alias("key"),
        )
        shared_keys = self.store(
            postings.groupBy("key").count().where(F.col("count") > 1)
        )
        frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
            F.desc("count"), "key"
        )
        ranked = postings.join(shared_keys, "key").withColumn(
            "overlap", F.row_number().over(frequency_window).cast("bigint")
        )
        in_prefix = (
            F.col("overlap") * self.threshold.denominator
            >= F.col("size") * self.threshold.numerator
        )
        return ranked.where(in_prefix).select(
            "key", "doc_id", "size", self._reach(F.col("overlap"))
        )

    def _reach(self, overlap: Column) -> Column:
        """Return the largest other_size for which overlap / (size + other_size - overlap) meets the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            F.floor(overlap * (numerator + denominator) / numerator) - F.col("size")
        ).alias("reach")

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs by their MinHash estimate, then by their exact Jaccard similarity."""
        min_estimate = self.threshold - ESTIMATE_MARGIN * sqrt(
            self.threshold * (1 - self.threshold) / SKETCH_SIZE
        )
        union_sketch = F.slice(
            F.sort_array(F.array_union("of_first", "of_second")), 1, SKETCH_SIZE
        )
        estimate = F.size(
            F.array_intersect(union_sketch, F.array_intersect("of_first", "of_second"))
        ) / F.size(union_sketch)
        sketches = self.sketches.where(F.col("size") > 0).select("doc_id", "sketch")
        candidates = self.store(
            _join_pair_values(pairs, sketches)
            .where(estimate >= min_estimate)
            .select(*_PAIR_KEY)
        )
        is_similar_udf = row_wise_arrow_udf(
            partial(_meets_jaccard_threshold, self.shingle_words, self.threshold),
            "boolean",
        )
        return self.store(
            _join_pair_values(candidates, self.texts)
            .where(is_similar_udf("of_first", "of_second"))
            .select(*_PAIR_KEY)
        )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the documents that have the same shingle set as an `original` with a smaller id."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    originals = groups.where(F.col("original") < F.col("last")).drop("last")
    members = skew_safe_join(
        sketches.select("doc_id", "digest"), originals, ["digest"], "inner"
    )
    return members.where(F.col("doc_id") != F.col("original"))


def _prune_postings_by_size(postings: DataFrame) -> DataFrame:
    """Drop postings whose size rules out any match, and add each list's `pivot` (highest reach-to-size ratio)."""
    key_stats = postings.groupBy("key").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("widest"),
        F.min(F.struct(F.col("size") / F.col("reach"), "doc_id"))["doc_id"].alias(
            "pivot"
        ),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    with_stats = skew_safe_join(postings, key_stats.where("shared"), ["key"], "inner")
    size_compatible = (F.col("reach") >= F.col("smallest")) & (
        F.col("size") <= F.col("widest")
    )
    return (
        with_stats.where(size_compatible).select(*postings.columns, "pivot").distinct()
    )


def _pairs_with_pivots(postings: DataFrame) -> DataFrame:
    return _canonical_pairs(
        postings.where(F.col("doc_id") != F.col("pivot")), "doc_id", "pivot"
    )


def _cross_component_pairs(components: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the pairs in each posting list that could still merge two components.

    At least one document of each pair is outside the list's largest component.
    """
    labelled = postings.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = labelled.withColumn("component", F.coalesce("component", "doc_id")).drop(
        "pivot"
    )
    component_sizes = members.groupBy("key", "component").count()
    largest = component_sizes.groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    outside_largest = skew_safe_join(
        members, largest, ["key", "component"], "left_anti"
    )
    pairs = members.join(
        outside_largest.select("key", F.struct("*").alias("other")), "key"
    )
    size_compatible = (F.col("size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("reach")
    )
    return _canonical_pairs(
        pairs.where(size_compatible & (F.col("component") != F.col("other.component"))),
        "doc_id",
        "other.doc_id",
    )


def _canonical_pairs(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.select(
        F.least(*id_cols).alias("first"), F.greatest(*id_cols).alias("second")
    ).distinct()


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join `values` onto each pair as `of_first` and `of_second`, shuffling only the values that pairs reference."""
    ids = broadcast_if_small(
        pairs.select(F.explode(F.array(*_PAIR_KEY)).alias("doc_id")).distinct()
    )
    lookup = values.join(ids, "doc_id", "left_semi").distinct()
    return pairs.join(lookup.toDF("first", "of_first"), "first").join(
        lookup.toDF("second", "of_second"), "second"
    )


def _shingle_hashes(shingle_words: int, text: bytes) -> np.ndarray:
    """Return the distinct shingle hashes in ascending order."""
    words = text.lower().split()
    hashes = np.sort(
        window_hashes(word_hashes(words), min(shingle_words, len(words)) or 1)
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _shingle_keys(shingle_words: int, text: bytes) -> np.ndarray:
    return _shingle_hashes(shingle_words, text).view(np.int64)


def _compute_sketch(shingle_words: int, text: bytes) -> tuple[int, bytes, np.ndarray]:
    """Return the shingle set's size, its digest, and its smallest hashes truncated to their top 31 bits."""
    hashes = _shingle_hashes(shingle_words, text)
    return (
        len(hashes),
        xxh3_128_digest(hashes),
        (hashes[:SKETCH_SIZE] >> np.uint64(33)).astype(np.int32),
    )


def _meets_jaccard_threshold(
    shingle_words: int, threshold: Fraction, first: bytes, second: bytes
) -> bool:
    left = _shingles(shingle_words, first)
    right = _shingles(shingle_words, second)
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
        and overlap > 0
    )


def _shingles(shingle_words: int, text: bytes) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )
