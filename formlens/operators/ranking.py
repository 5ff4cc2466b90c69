"""Row numbering, order statistics and top-k selection without moving a table into a single partition."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    desc_nulls_last,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from formlens.functions.arrays import constant_array
from formlens.runtime import (
    cached,
    checkpoint,
    collect_bounded,
    get_shuffle_partitions,
    create_small_dataframe,
)

# monotonically_increasing_id stores the row number within a partition in this many low bits.
ROW_NUMBER_BITS = 33

# Each pass narrows the key range around a rank to one of this many buckets, until it has few enough rows to sort.
N_BUCKETS = 1_024
MAX_BRACKET_ROWS = 10_000


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based row number, and also return the row count. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the sizes of earlier partitions.
    The checkpoint pins the partition boundaries, which Spark determines by sampling.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = checkpoint(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_NUMBER_BITS)
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = constant_array(offsets, "bigint")[partition_id] + col(
        output_col
    ).bitwiseAND(2**ROW_NUMBER_BITS - 1)
    return numbered.withColumn(output_col, row_number), sum(partition_sizes.values())


@dataclass(frozen=True)
class _Bracket:
    """A leading-key range ``[low, high]`` of ``size`` rows, in which the target row has the 1-based rank ``place``."""

    low: int
    high: int
    size: int
    place: int

    def holds(self, leading_key: str) -> Column:
        return col(leading_key).between(self.low, self.high)


def _narrow_brackets(
    rows: DataFrame, leading_key: str, brackets: Mapping[int, _Bracket]
) -> dict[int, _Bracket]:
    """Narrow every bracket to the histogram bucket that contains its target row, in a single pass."""
    buckets = []
    for rank, bracket in brackets.items():
        shift = ((bracket.high - bracket.low) // N_BUCKETS).bit_length()
        bucket = when(bracket.holds(leading_key), shiftright(leading_key, shift))
        buckets.append(
            struct(lit(rank).cast("bigint").alias("rank"), bucket.alias("bucket"))
        )
    histogram = (
        rows.select(col(leading_key).alias("lead"), inline_outer(array(*buckets)))
        .filter(col("bucket").isNotNull())
        .groupBy("rank", "bucket")
        .agg(F.min("lead"), F.max("lead"), count("*"))
    )
    narrowed = {}
    relative_ranks = {rank: bracket.place for rank, bracket in brackets.items()}
    for rank, _, low, high, size in sorted(histogram.collect()):
        if 0 < relative_ranks[rank] <= size:
            narrowed[rank] = _Bracket(low, high, size, relative_ranks[rank])
        relative_ranks[rank] -= size
    return narrowed


def keys_at_ranks(
    rows: DataFrame, keys: Sequence[str], get_ranks: Callable[[int], Sequence[int]]
) -> list[tuple | None]:
    """Return the exact ``keys`` at the given 1-based ranks in ascending order, without sorting the table.

    ``get_ranks`` maps the row count to the target ranks; rank 0 yields None. The first key must be a nearly
    unique integer. Only its histograms are shuffled, and a few passes suffice for any distribution of 64-bit keys.
    """
    leading_key = keys[0]
    with cached(rows.select(*keys)) as keys_df:
        low, high, n_rows = keys_df.agg(
            F.min(leading_key), F.max(leading_key), count("*")
        ).first()
        ranks = get_ranks(n_rows)
        brackets = {rank: _Bracket(low, high, n_rows, rank) for rank in ranks if rank}
        max_bracket_size = min(MAX_BRACKET_ROWS, n_rows // 2)
        while any(
            bracket.size > max_bracket_size and bracket.low < bracket.high
            for bracket in brackets.values()
        ):
            brackets = _narrow_brackets(keys_df, leading_key, brackets)
        in_any_bracket = reduce(
            or_,
            [bracket.holds(leading_key) for bracket in brackets.values()],
            lit(False),
        )
        sorted_keys = sorted(
            map(
                tuple,
                collect_bounded(
                    keys_df.filter(in_any_bracket), "the rows around a cut"
                ),
            )
        )
    keys_by_rank = {
        rank: sorted_keys[bisect_left(sorted_keys, (b.low,)) + b.place - 1]
        for rank, b in brackets.items()
    }
    return [keys_by_rank.get(rank) for rank in ranks]


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``. Groups may be of any size.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark limits each group to ``k`` rows per partition before the
    shuffle. Above it, this function gets the same effect by ranking salted subgroups first.
    """

    def keep_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("rank", rank).filter(col("rank") <= k)

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = keep_top_k(
            rows, *by, pmod(xxhash64(*rows.columns), lit(get_shuffle_partitions(spark)))
        )
    return keep_top_k(rows, *by)


def global_top_k(
    rows: DataFrame, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the table's top ``k`` rows with ``rank`` as the first column. Each task emits only its local top ``k``."""
    top_rows = rows.orderBy(*order_by).limit(k).collect()
    schema = StructType([StructField("rank", IntegerType()), *rows.schema])
    return create_small_dataframe(
        rows.sparkSession,
        [(rank, *row) for rank, row in enumerate(top_rows, 1)],
        schema,
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``submitted_at``. Nulls count as oldest; ties go to the higher ``row_id``."""
    return top_k_per_group(
        rows, keys, [desc_nulls_last("submitted_at"), desc("row_id")], 1
    ).drop("rank")
