import pytest

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that chunks, buckets and tiles span many batches, as they do at scale."""
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "11")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)
