"""Streams against their batch twins, over several micro-batches and a
restart from the checkpoint."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from barkit.streaming import minute_stream as ms
from barkit.sources.tables import read_table
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame


def _split_feed(source: str, parts: int, shuffled: bool = False) -> tuple[str, list[str]]:
    """Copy the minute feed into ``parts`` files, in arrival or random order."""
    table = pq.read_table(os.path.join(source, "minute_bars.parquet")).sort_by("received_at")
    if shuffled:
        table = table.take(np.random.default_rng(3).permutation(table.num_rows))
    folder = tempfile.mkdtemp(prefix="feed-")
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"minutes_{i:03d}.parquet"
        names.append(name)
        pq.write_table(table.slice(i * size, size), os.path.join(folder, name))
    return folder, names


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_stream_matches_sql(spark, request, scratch_dir, which):
    tables = request.getfixturevalue(which)
    got = spark_frame(ms.stream_hourly_bars(spark, tables, out_dir=scratch_dir))
    want = duckdb_frame(tables, ms.STREAM_HOURLY_BARS_SQL)
    assert_frames_match(got, want, ["symbol", "ts"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sma_stream_matches_sql_and_batch(spark, request, scratch_dir, which):
    tables = request.getfixturevalue(which)
    got = spark_frame(ms.stream_sma_signals(spark, tables, out_dir=scratch_dir))
    want = duckdb_frame(tables, ms.STREAM_SMA_SIGNALS_SQL)
    assert_frames_match(got, want, ["symbol", "ts"])
    batch = spark_frame(ms.sma_signals_batch(read_table(spark, tables, "minute_bars")))
    assert_frames_match(got, batch, ["symbol", "ts"])


@pytest.mark.parametrize("query, sql", [
    (ms.stream_hourly_bars, ms.STREAM_HOURLY_BARS_SQL), (ms.stream_sma_signals, ms.STREAM_SMA_SIGNALS_SQL),
])
def test_feed_written_as_a_folder(spark, sf001, scratch_dir, query, sql):
    tables = tempfile.mkdtemp(prefix="feed-")
    read_table(spark, sf001, "minute_bars").repartition(3).write.parquet(os.path.join(tables, "minute_bars.parquet"))
    got = spark_frame(query(spark, tables, out_dir=scratch_dir))
    assert_frames_match(got, duckdb_frame(sf001, sql), ["symbol", "ts"])


def _hide_last(feed: str, names: list[str]) -> tuple[str, str]:
    """Move the last file out of the stream's sight; returns (hidden, seen)."""
    hidden = os.path.join(tempfile.mkdtemp(prefix="later-"), names[-1])
    os.replace(os.path.join(feed, names[-1]), hidden)
    return hidden, os.path.join(feed, names[-1])


def test_hourly_bars_do_not_depend_on_file_order(spark, sf001, scratch_dir):
    # rows of every hour lie in all files; the last file comes after a restart
    feed, names = _split_feed(sf001, 4, shuffled=True)
    hidden, seen = _hide_last(feed, names)
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    ms.run_hourly_bars(ms.read_minute_stream(spark, feed, "minutes_*.parquet", max_files=1), table, checkpoint)
    os.replace(hidden, seen)
    ms.run_hourly_bars(ms.read_minute_stream(spark, feed, "minutes_*.parquet", max_files=1), table, checkpoint)
    got = spark_frame(ms.latest_hourly_bars(spark, table))
    assert_frames_match(got, duckdb_frame(sf001, ms.STREAM_HOURLY_BARS_SQL), ["symbol", "ts"])


def test_signals_restart_without_loss_or_doubling(spark, sf001, scratch_dir):
    feed, names = _split_feed(sf001, 4)
    hidden, seen = _hide_last(feed, names)
    sink, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    for late_file in (False, True):
        if late_file:
            os.replace(hidden, seen)
        stream = ms.sma_signal_stream(ms.read_minute_stream(spark, feed, "minutes_*.parquet", max_files=1))
        ms.run_to_table(stream, sink, checkpoint, "append")
    got = spark_frame(spark.read.parquet(sink).drop("batch_id"))
    assert_frames_match(got, duckdb_frame(sf001, ms.STREAM_SMA_SIGNALS_SQL), ["symbol", "ts"])
