"""Settings of the sessions that streams work in."""

from provender.store import SMALL_SPLIT, SPLIT_BYTES
from provender.streaming.jobs import _start


def test_micro_batches_read_small_splits(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/in")
    before, seen = spark.conf.get(SPLIT_BYTES), []
    rows = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
    _start(rows, lambda batch, number: seen.append(batch.sparkSession.conf.get(SPLIT_BYTES)), f"{tmp_path}/checkpoint").awaitTermination()
    assert seen == [SMALL_SPLIT]
    assert spark.conf.get(SPLIT_BYTES) == before
