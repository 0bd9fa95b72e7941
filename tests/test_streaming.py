"""The usage streams on small made-up session files: late rows, restarts and a stop in the middle of a batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from classlens.sources import schemas
from classlens.streaming import usage_stream


@pytest.fixture
def stream(spark, tmp_path):
    """Delivers rows of (session, teacher, day or None, school code), runs the daily stream and returns its table."""
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))

    def run(*sessions):
        if sessions:
            rows = [(s, t, day and dt.datetime.fromisoformat(day), code, "Ash", None, "1", None, None, dt.datetime(2025, 3, 1)) for s, t, day, code in sessions]
            spark.createDataFrame(rows, schemas.SESSIONS).coalesce(1).write.mode("append").parquet(landing)
        usage_stream.start_daily_school_usage(spark, landing, table, checkpoint).awaitTermination()
        current = usage_stream.read_usage(spark, table, usage_stream.DAY_KEY)
        return sorted((r["school_code"], str(r["day"]), r["sessions"], r["active_teachers"]) for r in current.collect())

    return run


def test_late_rows_update_their_own_day(stream, monkeypatch):
    monkeypatch.setattr(usage_stream, "MERGE_EVERY", 2)
    assert stream(("a", "t1", "2025-01-02", "1"), ("b", "t1", "2025-01-02", "1")) == [("1", "2025-01-02", 2, 1)]
    assert stream(("c", "t2", "1970-01-01", "1"), ("d", "t2", None, "1")) == [("1", "1970-01-01", 1, 1), ("1", "2025-01-02", 2, 1)]
    expected = [("1", "1970-01-01", 1, 1), ("1", "2025-01-02", 3, 2), ("2", "2025-01-02", 0, 1)]
    assert stream(("e", "t2", "2025-01-02", "1"), (None, "t1", "2025-01-02", "2")) == expected
    assert stream() == expected


def test_stop_after_publishing_a_batch_counts_it_once(stream, monkeypatch):
    stream(("a", "t1", "2025-01-02", "1"))
    publish = usage_stream.publish_changes

    def publish_and_stop(*args):
        publish(*args)
        raise RuntimeError("stopped before the batch was recorded")

    monkeypatch.setattr(usage_stream, "publish_changes", publish_and_stop)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        stream(("b", "t2", "2025-01-02", "1"))
    monkeypatch.setattr(usage_stream, "publish_changes", publish)
    assert stream() == [("1", "2025-01-02", 2, 2)]
