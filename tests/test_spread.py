import pytest
from pyspark.sql.functions import col

from formlens.runtime import spread


@pytest.mark.parametrize(
    ("n_rows", "is_lopsided", "is_shuffled"),
    [(400_000, False, False), (400_000, True, True), (1_000, False, True)],
)
def test_spread_repartitions_only_small_or_skewed_scans(
    spark, n_rows, is_lopsided, is_shuffled
):
    cores = spark.sparkContext.defaultParallelism
    input_df = spark.range(
        n_rows * (cores if is_lopsided else 1), numPartitions=cores
    ).filter(col("id") < n_rows)
    result_df = spread(input_df)
    assert (result_df is not input_df) == (
        is_shuffled and (cores > 2 or not is_lopsided)
    )
    assert result_df.count() == n_rows and result_df.rdd.getNumPartitions() == cores
