"""Pair rows from different sources by join key, salting hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import is_true
from agendario.operators.keyed import lookup
from agendario.session import materialize

# Session config key and default for the block size: roughly how many rows each row is paired
# with in one task.
BLOCK_SETTING = "spark.agendario.pairBlockRows"
BLOCK_ROWS = 256


def join_across_sources(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on ``keys`` where the left ``fuente`` differs from the right ``other_fuente``.

    A null source differs from every source. Adaptive query execution (AQE) detects skew from a
    join's input size and misses row explosion in its output, so hot keys are salted: right rows
    are hashed into blocks, and left rows are replicated to each block. A large source gets
    dedicated blocks that its own left rows skip, so the cost scales with the number of output
    pairs rather than quadratically with the row count.
    """
    conf = left.sparkSession.conf
    block_size = int(conf.get(BLOCK_SETTING, str(BLOCK_ROWS)))
    sources_differ = ~is_true(F.col("fuente") == F.col("other_fuente"))
    hot_keys = materialize(
        right.groupBy(*keys).count().filter(F.col("count") > block_size).drop("count")
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys)).filter(sources_differ)

    source_counts = materialize(
        right.join(hot_keys, list(keys))
        .groupBy(*keys, "other_fuente")
        .count()
        .withColumn("owner", F.when(F.col("count") > block_size, F.col("other_fuente")))
    )
    block_counts = materialize(
        source_counts.groupBy(*keys, "owner").agg(
            F.ceil(F.sum("count") / block_size).alias("blocks")
        )
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    salt = F.concat_ws(":", "block", "owner").alias("tile")
    right_with_owner = lookup(
        right, source_counts.drop("count"), [*keys, "other_fuente"]
    )
    salted_right = (
        lookup(right_with_owner, block_counts, [*keys, "owner"])
        .withColumn("block", F.pmod(F.xxhash64(*right.columns), num_blocks))
        .select(salt, *right.columns)
    )
    salted_left = (
        lookup(left, block_counts, keys)
        .filter(~is_true(F.col("fuente") == F.col("owner")))
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(salt, *left.columns)
    )
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "tile"]
    pairs = salted_left.repartition(num_partitions, *join_keys).join(
        salted_right.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.filter(sources_differ).drop("tile")
