import pytest

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def tiny_batches(spark):
    """Use a small Arrow batch size so that groups span multiple batches."""
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "7")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)
