"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from formlens.runtime import get_shuffle_partitions

ROW_KEY = ("row_id",)
BROADCAST_BYTES = 64 * 2**20

# Size of a lookup row with up to three numeric columns.
NARROW_ROW_BYTES = 32

# Number of most frequent keys to salt, so every unsalted key accounts for less than 0.1% of the rows.
N_HOT_KEYS = 1_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_bytes: int,
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df`` on ``key``.

    ``lookup_bytes`` is the lookup size as measured by the caller. A small lookup is broadcast to avoid
    a shuffle. Otherwise a salted sort-merge join is used: rows with a hot key are spread across partitions
    by hashing ``row_key``, and the matching lookup rows are replicated for each salt value.
    """
    if lookup_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, "left")

    hot_key_counts = (
        df.groupBy(xxhash64(key))
        .count()
        .orderBy(desc("count"))
        .limit(N_HOT_KEYS)
        .collect()
    )
    is_hot_key = xxhash64(key).isin([key_hash for key_hash, _ in hot_key_counts])
    n_salts = when(is_hot_key, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(xxhash64(*row_key)), n_salts))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )
