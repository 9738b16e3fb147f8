"""Pack documents into fixed-length sequences using first-fit decreasing within random groups."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, to_column
from agendario.llm.tables import with_struct_fields
from agendario.llm.token_ids import ID_DTYPE

SEQUENCE_LENGTH = 2048

# Groups of this size pack quickly and waste well under 1% of sequence capacity.
DOCUMENTS_PER_GROUP = 8192

# A sequence id is the group number followed by this many bits for the index within the group.
_GROUP_SHIFT = 32


def pack_documents(
    docs: DataFrame,
    token_ids: ColumnOrName,
    *,
    capacity: int = SEQUENCE_LENGTH,
    group_documents: int = DOCUMENTS_PER_GROUP,
    seed: int = 0,
    payload: Column | None = None,
) -> DataFrame:
    """Split the binary ``token_ids`` of each ``doc_id`` into chunks and assign them to sequences.

    Returns ``doc_id``, ``start`` in the document, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. ``payload``, an aliased expression over ``ids``,
    replaces that column to avoid shuffling token ids when only a packing plan or digest is needed.

    Only documents longer than ``capacity`` are split. Each document is hashed into a group of about
    ``group_documents``, and groups are packed independently. Sequence ids are unique but not
    consecutive, and depend only on the rows and the seed. Documents without tokens yield no chunks.
    Rows with a null or duplicate ``doc_id`` are treated as separate documents.
    """
    n_groups = max(1, math.ceil(docs.count() / group_documents))
    tokenized = docs.select("doc_id", to_column(token_ids).alias("ids")).select(
        "*", F.expr(f"octet_length(ids) DIV {ID_DTYPE.itemsize}").alias("doc_tokens")
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))
    first_byte = F.col("start") * ID_DTYPE.itemsize + 1
    n_bytes = capacity * ID_DTYPE.itemsize
    chunks = (
        tokenized.select(
            "*", F.explode(F.when(F.col("doc_tokens") > 0, starts)).alias("start")
        )
        .withColumn("ids", F.substring("ids", first_byte.cast("int"), n_bytes))
        .select(
            F.pmod(
                F.xxhash64(F.lit(seed), "doc_id", "doc_tokens"), F.lit(n_groups)
            ).alias("group"),
            "doc_id",
            "start",
            F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity)).alias(
                "length"
            ),
            "ids" if payload is None else payload,
            "doc_tokens",
        )
    )
    sorted_chunks = chunks.repartition("group").sortWithinPartitions(
        "group", F.desc("length"), *chunks.columns[1:]
    )
    return with_struct_fields(
        sorted_chunks, _assign_bins(capacity), "sequence_id", "offset"
    ).drop("group")


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``ids``, ``n_tokens`` and chunk ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * ID_DTYPE.itemsize, F.lit(struct.pack("<I", pad_id))
    )
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, concatenated)
        .otherwise(padded)
        .alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


class TournamentTree:
    """Tracks free space per bin; each internal node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._capacity, self._n_bins = capacity, 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and offset."""
        if self._room[1] < length:
            self._double()
        free_space, node = self._room, 1
        while node < self._n_bins:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._n_bins, self._capacity - free_space[node]
        free_space[node] -= length
        while node > 1 and free_space[node // 2] > (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
        return placement

    def _double(self) -> None:
        bins = self._room[self._n_bins :] + [self._capacity] * self._n_bins
        self._n_bins, self._room = len(bins), [0] * len(bins) + bins
        for node in range(self._n_bins - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def _assign_bins(capacity: int) -> Column:
    """Assign a stream of sorted chunks to bins, keeping only the current group's tree in memory.

    Only ``group`` and ``length`` are sent to Python. Token ids stay in Spark, which can spill them.
    """

    @F.arrow_udf("sequence_id long, offset long")
    def place_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_group, tree = None, None
        for groups, lengths in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(groups.to_pylist(), lengths.to_pylist()):
                if group != current_group:
                    current_group = group
                    tree = TournamentTree(capacity)
                bin_index, offset = tree.place(length)
                sequence_ids.append(group << _GROUP_SHIFT | bin_index)
                offsets.append(offset)
            columns = [
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    # Placement depends on earlier rows, so Spark must not push down filters or eliminate the sort.
    return place_chunks.asNondeterministic()("group", "length")
