"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A
partition is final if its sequence count meets the lower bound. In partitions with an optimality gap, underfilled
sequences are repartitioned and repacked. The new packing replaces the old one only if it uses fewer sequences.
"""

import logging
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.bin_packing import best_fit_decreasing, lower_bound
from statloom.llm.frames import nest_columns, to_valid_text, unnest_columns
from statloom.llm.tokenizer import (
    TOKEN_BYTES,
    WordEncoder,
    pack_token_ids,
    broadcast_tokenizer,
    token_count,
)
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sinks.workspace import materialise, scratch_store

SEQUENCE_LENGTH = 2048
PIECES_PER_PARTITION = 1 << 14

_PLACEMENT_SCHEMA = "item bigint, length bigint, sequence_id bigint, offset bigint, full boolean, gap bigint"

logger = logging.getLogger(__name__)


def tokenise(
    documents: DataFrame, tokenizer_path: str | None = None, eos_token_id: int = 0
) -> DataFrame:
    """Replace `text` with its untruncated `tokens` plus `eos_token_id`. Null or empty text yields only the EOS token.

    Runs in a single pass with no shuffle. Other columns pass through; an existing `tokens` column is overwritten.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    eos_bytes = pack_token_ids([eos_token_id])

    @F.arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer_broadcast.value)
        for texts in batches:
            yield pc.binary_join_element_wise(
                encoder.encode_batch(texts), eos_bytes, b""
            )

    rows = nest_columns(documents, "text", without=["text"])
    return unnest_columns(
        with_columns_evaluated_once(rows, tokens=encode_udf(to_valid_text("text"))),
        "tokens",
    )


def split_into_pieces(
    tokenised: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `piece` (0-based) of at most `capacity` tokens, with its `start`, `length` and `tokens`.

    Rows with null or empty tokens yield no pieces. Other columns pass through unless an output column replaces them.
    """
    rows = nest_columns(tokenised, "tokens", without=["tokens"]).where(
        F.octet_length("tokens") > 0
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"),
        token_count("tokens") - 1,
        F.lit(capacity).cast("bigint"),
    )
    pieces = rows.select("*", F.posexplode_outer(starts).alias("piece", "start"))
    length = F.least(token_count("tokens") - F.col("start"), F.lit(capacity))
    tokens = F.substring(
        "tokens", (F.col("start") * TOKEN_BYTES + 1).cast("int"), capacity * TOKEN_BYTES
    )
    return unnest_columns(
        pieces, "piece", "start", length.alias("length"), tokens.alias("tokens")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_size: int = PIECES_PER_PARTITION,
    max_repacks: int = 3,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within that sequence.

    `gap` is an upper bound on how many more sequences the row's partition uses than the optimum; 0 means optimal.
    Repacking stops when no gap remains, when a round saves no sequences, or after `max_repacks` rounds.

    Duplicate rows are all placed, and ties on length are broken by input order. Rows whose length is null,
    non-positive or above `capacity` are kept with null results. Other columns pass through unless an output column
    replaces them.
    """
    items = materialise(
        nest_columns(pieces, F.monotonically_increasing_id().alias("item"), "length"),
        "pieces",
    )
    # Start with one sequence per piece. Pieces that already fill a sequence are never repacked.
    initial = items.where(F.col("length").between(1, capacity)).select(
        "item",
        F.col("length").cast("bigint"),
        F.col("item").alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        (F.col("length") == capacity).alias("full"),
        F.lit(0).cast("bigint").alias("gap"),
    )
    finalised = [initial.where("full")]
    pending = initial.where(~F.col("full"))
    with scratch_store(pieces.sparkSession, "packings") as store:
        for iteration in range(max_repacks + 1):
            n_pieces, n_sequences_before = _count_pieces_and_sequences(pending)
            if not n_pieces:
                break
            n_partitions = ceil(n_pieces / partition_size)
            packed = store(_repack(pending, capacity, n_partitions, iteration))
            needs_repack = (F.col("gap") > 0) & ~F.col("full")
            finalised.append(packed.where(~needs_repack))
            pending = packed.where(needs_repack)
            _, n_sequences_after = _count_pieces_and_sequences(packed)
            logger.info(
                "%d partitions packed %d sequences into %d",
                n_partitions,
                n_sequences_before,
                n_sequences_after,
            )
            if n_partitions == 1 or (
                iteration and n_sequences_after == n_sequences_before
            ):
                break
        placements = materialise(
            reduce(DataFrame.unionByName, finalised, pending).drop("length", "full"),
            "places",
        )
    return unnest_columns(
        items.join(placements, "item", "left"), "sequence_id", "offset", "gap"
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate `tokens` per `sequence_id`, with the start `offsets` of its pieces for attention masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "tokens"))).alias(
        "pieces"
    )
    sequences = (
        placements.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    tokens = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id", tokens.alias("tokens"), F.col("pieces.offset").alias("offsets")
    )


def _count_pieces_and_sequences(placements: DataFrame) -> tuple[int, int]:
    return tuple(placements.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first())


def _repack(
    placements: DataFrame, capacity: int, n_partitions: int, seed: int
) -> DataFrame:
    """Repartition by sequence and repack. Sequences stay intact so each partition can check for improvement locally."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        items, lengths, sequence_ids, offsets = (
            table[name].to_numpy()
            for name in ("item", "length", "sequence_id", "offset")
        )
        first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
        if np.sum(new_offsets == 0) < np.sum(offsets == 0):
            sequence_ids = items[first_item_indices]
            offsets = new_offsets
        sequence_indices = np.unique(sequence_ids, return_inverse=True)[1]
        is_full = np.bincount(sequence_indices, lengths)[sequence_indices] == capacity
        gap = np.full(len(items), np.sum(offsets == 0) - lower_bound(lengths, capacity))
        return pa.table(
            {
                "item": items,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "full": is_full,
                "gap": gap,
            }
        )

    partitioned = placements.withColumn(
        "partition", F.pmod(F.xxhash64("sequence_id", F.lit(seed)), F.lit(n_partitions))
    )
    return partitioned.groupBy("partition").applyInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )
