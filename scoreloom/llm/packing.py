"""Pack tokenized documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)

from scoreloom.llm.blocks import sizes_to_offsets
from scoreloom.llm.packing_plan import Configuration, plan_sequences
from scoreloom.operators.numbering import add_row_index
from scoreloom.sources.workspace import materialize

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


def split_into_pieces(
    encoded: DataFrame, capacity: int = SEQUENCE_LENGTH, eos_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Append ``eos_id`` to each document's ``token_ids`` and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``; other columns are dropped. A
    document with null or empty ``token_ids`` yields one piece containing only the EOS token. Duplicate rows yield
    duplicate pieces.
    """
    with_eos = concat(
        coalesce("token_ids", lit(b"")), lit(eos_id.to_bytes(4, "little"))
    )
    n_tokens = shiftright(octet_length("token_ids"), 2).cast("long")
    starts = posexplode(
        sequence(lit(0).cast("long"), n_tokens - 1, lit(capacity).cast("long"))
    )
    return (
        encoded.select("doc_id", with_eos.alias("token_ids"))
        .select("doc_id", "token_ids", starts.alias("piece", "start"))
        .select(
            "doc_id",
            "piece",
            "start",
            least(n_tokens - col("start"), lit(capacity)).alias("length"),
            substring(
                "token_ids", (4 * col("start") + 1).cast("int"), 4 * capacity
            ).alias("token_ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Only the length histogram is collected to the driver. The resulting plan is a table of slot ranges whose size is
    bounded by the capacity, and each piece is joined to its slot on its rank by (length, ``order``). Ranking uses
    range partitioning, so the work is spread across all tasks even when the lengths are heavily skewed.

    Duplicate rows each get their own slot. Rows with a null or non-positive ``length`` get null in both columns, and
    existing columns with those names are overwritten. Raises ``ValueError`` if a length exceeds ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        pieces.filter("length > 0")
        .groupBy(least("length", lit(capacity + 1)))
        .count()
        .collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"Pieces must be at most {capacity} tokens long; cut them first."
        )
    counts = np.array(
        [histogram.get(length, 0) for length in range(capacity + 1)], np.int64
    )
    slot_ranges = pieces.sparkSession.createDataFrame(
        _build_slot_ranges(plan_sequences(counts), counts)
    )

    length = when(col("length") > 0, col("length"))
    rows = pieces.select(
        length.alias("length"), struct(*order).alias("order"), struct("*").alias("row")
    )
    ranked = add_row_index(rows, [asc_nulls_last("length"), "order"], "rank")
    slot_index = col("rank") - col("first_rank")
    in_range = (
        (col("length") == col("slot_length"))
        & (slot_index >= 0)
        & (slot_index < col("n_slots"))
    )
    return ranked.join(broadcast(slot_ranges), in_range, "left").select(
        "row.*",
        (col("first_sequence") + call_function("div", slot_index, col("copies"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def _build_slot_ranges(
    plan: list[tuple[Configuration, int]], counts: np.ndarray
) -> pa.Table:
    """Return one row per configuration and length, with its rank range and its first slot's sequence and offset."""
    next_rank = sizes_to_offsets(counts).tolist()
    first_sequence = 0
    slot_ranges = []
    for configuration, n_sequences in plan:
        offset = 0
        for length, copies in configuration:
            slot_ranges.append(
                (
                    length,
                    next_rank[length],
                    copies * n_sequences,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    column_names = [
        "slot_length",
        "first_rank",
        "n_slots",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slot_ranges, np.int64).reshape(-1, len(column_names)).T),
        column_names,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
