"""Test that Python workers limit memory usage during and after a task."""

import pyarrow as pa

from tracktill.llm import tasks


def test_releases_memory_after_input_is_consumed(monkeypatch):
    events = []
    monkeypatch.setattr(tasks, "release_memory", lambda: events.append("released"))
    for batch in tasks.rebatch_by_bytes([pa.record_batch({"text": ["a", "b"]})] * 2):
        events.append(len(batch))
    assert events == [2, 2, "released"]


def test_text_udf_limits_batch_size(spark):
    texts = spark.range(0, 1000, 1, 1).selectExpr("REPEAT('a', 1024) AS text")
    batch_size_udf = tasks.make_text_udf(
        lambda batch: pa.array([len(batch)] * len(batch)), "long"
    )
    sizes = [size for (size,) in texts.select(batch_size_udf("text")).collect()]
    assert len(sizes) == 1000 and max(sizes) <= 256
