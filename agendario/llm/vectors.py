"""Matrix utilities for embeddings, and pairwise processing in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from agendario.functions.columns import ColumnOrName, is_true
from agendario.session import materialize


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Check that a vector is non-null and non-zero, and that every component is finite."""
    all_finite = F.forall(vector, lambda x: is_true(F.abs(x) < float("inf")))
    return is_true(all_finite & F.exists(vector, lambda x: x != 0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack valid vectors into a float64 matrix, zero-padding each row to length ``dim``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sample_rows(df: DataFrame, max_rows: int, *keys: ColumnOrName) -> pa.Table:
    """Collect at most ``max_rows`` rows, sampled and ordered by a hash of their keys."""
    return df.orderBy(F.xxhash64(*keys)).limit(max_rows).toArrow()


def assign_buckets(df: DataFrame, bucket_col: str, bucket_size: int) -> DataFrame:
    """Add ``bucket_col`` by hashing ``id``, with about ``bucket_size`` rows per ``cell`` bucket."""
    max_bucket_df = df.groupBy("cell").agg(
        (F.ceil(F.count("*") / bucket_size) - 1).alias(bucket_col)
    )
    bucket_id = F.pmod(F.xxhash64(F.lit(bucket_col), "id"), F.col(bucket_col) + 1)
    return _with_max_bucket(df, max_bucket_df, bucket_col).withColumn(
        bucket_col, bucket_id
    )


def replicate_across_buckets(
    df: DataFrame, bucketed_df: DataFrame, bucket_col: str
) -> DataFrame:
    """Replicate each row for every bucket (``bucket_col``) of its ``cell`` in ``bucketed_df``."""
    max_bucket_df = bucketed_df.groupBy("cell").agg(F.max(bucket_col).alias(bucket_col))
    return _with_max_bucket(df, max_bucket_df, bucket_col).withColumn(
        bucket_col, F.explode(F.sequence(F.lit(0), bucket_col))
    )


def map_block_shard_pairs(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    pair_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: pa.Schema,
    block_size: int,
) -> DataFrame:
    """Apply ``pair_fn`` to every pair of query block and candidate ``shard`` within a ``cell``.

    Both tables are passed sorted by id. A task holds one block and one shard at a time,
    regardless of skew on either side.
    """

    def process_pair(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return output_schema.empty_table()
        return pair_fn(block.sort_by("id"), shard.sort_by("id")).cast(output_schema)

    blocks_df = assign_buckets(queries_df, "block", block_size)
    group_keys = ("cell", "shard", "block")
    left_df = replicate_across_buckets(blocks_df, candidates_df, "shard")
    right_df = replicate_across_buckets(candidates_df, blocks_df, "block")
    grouped = [df.toDF(*df.columns).groupBy(*group_keys) for df in (left_df, right_df)]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(process_pair, from_arrow_schema(output_schema))
    )


def _with_max_bucket(
    df: DataFrame, max_bucket_df: DataFrame, bucket_col: str
) -> DataFrame:
    """Add each cell's max bucket id. The lookup has only multi-bucket cells, usually just a few."""
    multi_bucket_df = materialize(max_bucket_df.where(F.col(bucket_col) > 0))
    return df.join(multi_bucket_df, "cell", "left").withColumn(
        bucket_col, F.zeroifnull(bucket_col)
    )
