"""Streaming jobs over small landing folders with fixed micro-batch boundaries."""

import contextlib
import datetime as dt
import os
import pathlib
import threading
import unittest.mock

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from logstream.operators import ingest
from logstream.plans import streams
from logstream.sinks import sequence_files
from logstream.sources import landing, text_files
from logstream.streaming import jobs, state, totals


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _land(spark, rows, schema, path):
    df = spark.createDataFrame(rows, schema)
    landing.land_batches(df, F.col("b"), path)
    return df.schema


def test_count_window_stream_carries_weights_across_batches(spark, scratch_dir):
    # 13 rows of key a split 5 + 8 over two micro-batches, weight = ordinal; b has one row.
    rows = [("a", i, i, 0 if i <= 5 else 1) for i in range(1, 14)] + [("b", 1, 1, 0)]
    schema = _land(spark, rows, "key string, seq long, weight long, b int", f"{scratch_dir}/in")
    stream = landing.read_landing(spark, f"{scratch_dir}/in", schema)
    out = state.count_windows_stream(stream, "key", ["seq"], 10, 2, weight="weight")
    _run(jobs.start(out, "parquet", f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert got == [("a", 2, 3), ("a", 4, 10), ("a", 6, 21), ("a", 8, 36), ("a", 10, 55), ("a", 12, 75)]


def test_ordinals_go_on_across_batches_and_replays(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    handle = totals.ordinals_handler("key", ["seq"], f"{scratch_dir}/totals", out, lambda rows: rows.select("key", "seq", "ordinal"))
    batches = [[("a", 5), ("a", 1), ("b", 2)], [("a", 7), (None, 1)], [("a", 9), ("b", 8), (None, 3)]]
    # The second micro-batch runs again, as after a failure.
    for batch_id in (0, 1, 1, 2):
        handle(spark.createDataFrame(batches[batch_id], "key string, seq long"), batch_id)
    found = {(row.key, row.seq, row.ordinal) for row in spark.read.parquet(out).collect()}
    assert found == {("a", 1, 1), ("a", 5, 2), ("a", 7, 3), ("a", 9, 4), ("b", 2, 1), ("b", 8, 2), (None, 1, 1), (None, 3, 2)}


def test_text_files_that_land_between_runs_are_loaded_once(spark, scratch_dir):
    folder, table = pathlib.Path(scratch_dir, "files"), f"{scratch_dir}/table"
    for name, text in {"a.txt": "one\n\n two \r\n", "sub/b.txt": "é\tthree"}.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        text_files.load_text_files(text_files.text_file_stream(spark, str(folder)), table, f"{scratch_dir}/ck").awaitTermination()
    found = sorted((os.path.basename(row.file_path), row.value) for row in spark.read.parquet(table).collect())
    assert found == [("a.txt", ""), ("a.txt", " two \r"), ("a.txt", "one"), ("b.txt", "é\tthree")]


def test_heartbeats_close_windows_while_the_topic_idles(spark, scratch_dir):
    def record(topic, second, value=None):
        return topic, value and bytearray(value), dt.datetime(2026, 3, 8, 8, 0, second), second // 5

    records = [record("startup", 1, b'{"ch":"a"}'), record("startup", 2, b"broken"), record("startup", 3, b"{}"), record("startup_merged", 4, b"{}"),
               record("heartbeat", 12), record("heartbeat", 16), record("heartbeat", 21)]
    table = spark.createDataFrame(records, "topic string, value binary, arrival_ts timestamp, b int")
    landing.land_batches(table, F.col("b"), f"{scratch_dir}/in")
    counts = jobs.heartbeat_windows(landing.read_landing(spark, f"{scratch_dir}/in", table.schema), "startup", "heartbeat", "10 seconds")
    _run(jobs.start(counts, "parquet", f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    found = {(row.ch, row.window_end - row.window_start, row.cnt) for row in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert found == {("a", dt.timedelta(seconds=10), 1), (None, dt.timedelta(seconds=10), 1)}


def _window_stream(spark, landing_dir, schema):
    from logstream.operators import ingest

    stream = ingest.parse_event_lines(landing.read_landing(spark, landing_dir, schema))
    return jobs.windowed_counts(stream, ["key"], "event_time", "1 second", "2 seconds",
                                first_ts_order="line_id")


@pytest.mark.parametrize("state", [jobs.with_large_state, lambda spark: contextlib.nullcontext()])
def test_resumed_window_stream_equals_one_run(spark, scratch_dir, state):
    with state(spark):
        _compare_resumed_windows(spark, scratch_dir)


def _compare_resumed_windows(spark, scratch_dir):
    lines = ["a 10000", "b 10100", "a 13000", "a 10500", "b 16000", "a 10600", "a 20000", "b 30000"]
    rows = [(i, i, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, batch_no int, value string")

    whole = f"{scratch_dir}/whole"
    landing.land_batches(df, F.col("batch_no"), f"{whole}/in")
    _run(jobs.start(_window_stream(spark, f"{whole}/in", df.schema), "parquet", f"{whole}/out", f"{whole}/ck"))

    split = f"{scratch_dir}/split"
    first = landing.land_batches(df.where("batch_no <= 2"), F.col("batch_no"), f"{split}/in")
    with jobs.stopping_after_data(spark):
        query = jobs.start(_window_stream(spark, f"{split}/in", df.schema), "parquet", f"{split}/out",
                           f"{split}/ck")
    _run(query)
    landing.land_batches(df.where("batch_no > 2"), F.col("batch_no"), f"{split}/in", rank_base=first)
    _run(jobs.start(_window_stream(spark, f"{split}/in", df.schema), "parquet", f"{split}/out", f"{split}/ck"))

    def rows_of(path):
        return sorted(tuple(r) for r in spark.read.parquet(path).collect())

    assert rows_of(f"{split}/out") == rows_of(f"{whole}/out")
    assert len(rows_of(f"{whole}/out")) > 0


def test_session_window_stream(spark, scratch_dir):
    from logstream.operators import ingest

    # Exactly one gap apart merges; a far-future line closes the sessions.
    lines = ["a 1000", "a 5000", "a 9001", "a 100000"]
    rows = [(i, i, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, batch_no int, value string")
    landing.land_batches(df, F.col("batch_no"), f"{scratch_dir}/in")
    stream = ingest.parse_event_lines(landing.read_landing(spark, f"{scratch_dir}/in", df.schema))
    out = jobs.session_windows(stream, "key", "event_time", "1 second", "4 seconds", "line_id")
    _run(jobs.start(out, "parquet", f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = sorted((int(r.window_start.timestamp() * 1000), int(r.window_end.timestamp() * 1000), r.cnt)
                 for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert got == [(1000, 9000, 2), (9001, 13001, 1)]


def test_live_arrival_windows_close_while_idle(spark, scratch_dir):
    import time

    rows = [(i, "appstore" if i % 3 else None, 0) for i in range(30)]
    df = spark.createDataFrame(rows, "kafka_offset long, ch string, b int")
    landing.land_batches(df, F.col("b"), f"{scratch_dir}/in")
    stream = landing.read_landing(spark, f"{scratch_dir}/in", df.schema)
    counts = jobs.live_arrival_counts(stream, "ch", "2 seconds", "1 second")
    query = (counts.writeStream.format("memory").queryName("live_arrival_test").outputMode("append")
             .option("checkpointLocation", f"{scratch_dir}/ck").trigger(processingTime="500 milliseconds")
             .start())
    try:
        # The input is used up in the first micro-batch; heartbeats keep windows closing.
        deadline = time.time() + 60
        while time.time() < deadline:
            emitted = spark.sql("SELECT coalesce(sum(cnt), 0) AS n FROM live_arrival_test").first().n
            if emitted >= 60:
                break
            time.sleep(1)
    finally:
        query.stop()
    # Every row lies in two sliding windows; all of them have closed.
    assert emitted == 60


def test_window_state_has_as_many_partitions_as_its_micro_batches_need(spark):
    table = spark.createDataFrame([(i, i, f"a {i}000") for i in range(3)], "line_id long, batch_no int, value string")
    replay = streams.Replay(spark, table, F.col("batch_no"), "small-state")

    def start(stream):
        counts = jobs.windowed_counts(ingest.parse_event_lines(stream), ["key"], "event_time", "0 seconds", "1 second")
        return [jobs.start(counts, "parquet", replay.path("out"), replay.path("ck"))]

    streams.run_phases(replay, start)
    assert {name for name in os.listdir(replay.path("ck/state/0")) if name.isdigit()} == {"0"}
    assert spark.read.parquet(replay.path("out")).count() == 2


def test_small_micro_batches_reach_their_state_without_a_shuffle(spark, scratch_dir, capsys):
    schema = _land(spark, [(1, 0, "a 1000", 0), (2, 0, "b 2000", 0), (3, 1, "a 9000", 1)], "line_id long, batch_no int, value string, b int", f"{scratch_dir}/in")
    with jobs.with_window_state(spark, 1000), jobs.stopping_after_data(spark):
        query = jobs.start(_window_stream(spark, f"{scratch_dir}/in", schema), "parquet", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    _run(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Exchange" not in plan


def test_only_large_micro_batches_generate_code(spark, scratch_dir, capsys):
    schema = _land(spark, [(1, 0, "a 1000", 0), (2, 1, "a 9000", 1)], "line_id long, batch_no int, value string, b int", f"{scratch_dir}/in")
    for name, batch_bytes in (("small", 1000), ("large", 1_000_000)):
        with jobs.with_window_state(spark, batch_bytes):
            query = jobs.start(_window_stream(spark, f"{scratch_dir}/in", schema), "parquet", f"{scratch_dir}/{name}", f"{scratch_dir}/ck-{name}")
        _run(query)
        query.explain()
        # Spark marks the steps of generated code with a star.
        assert ("*(" in capsys.readouterr().out) == (name == "large")
    assert spark.read.parquet(f"{scratch_dir}/small").collect() == spark.read.parquet(f"{scratch_dir}/large").collect() != []


def test_long_recordings_land_in_a_bounded_number_of_files(spark):
    ids = spark.range(0, 10_000_000, 997)
    span = streams.equal_spans(ids, F.col("id"), 500)
    assert ids.select(span.alias("span")).distinct().count() == streams.MOST_SPANS
    assert [row[0] for row in spark.range(998, 1002).select(streams.equal_spans(spark.range(1200), F.col("id"), 500)).collect()] == [1, 1, 2, 2]


def test_buckets_of_a_sequence_archive_are_written_side_by_side(spark, scratch_dir):
    waiting = threading.Barrier(2, timeout=60)
    save = RDD.saveAsNewAPIHadoopFile

    def saved(*args, **kwargs):
        waiting.wait()
        save(*args, **kwargs)

    batch = spark.createDataFrame([(0, "x", "a"), (1, "y", "b"), (1, "z", "b")], "kafka_partition int, value string, bucket string")
    with unittest.mock.patch.object(RDD, "saveAsNewAPIHadoopFile", saved):
        sequence_files.sequence_handler(f"{scratch_dir}/archive")(batch, 0)
    found = sorted(tuple(row) for row in sequence_files.read_sequence_archive(spark, f"{scratch_dir}/archive").collect())
    assert found == [("a", 0, "x"), ("b", 1, "y"), ("b", 1, "z")]


def test_recorded_windows_hold_all_logs_of_a_long_recording(spark, scratch_dir):
    start = dt.datetime(2026, 3, 8, 8)
    records = [("startup", bytearray(b'{"ch":"a"}'), start + dt.timedelta(seconds=s)) for s in (1, 2, 11, 900, 901, 5000, 9003)]
    records += [("heartbeat", None, start + dt.timedelta(seconds=s)) for s in (12, 3000, 9001)]
    table = spark.createDataFrame(records, "topic string, value binary, arrival_ts timestamp")
    table.write.parquet(f"{scratch_dir}/topic_records.parquet")
    found = streams.recorded_arrival_windows(spark, scratch_dir)
    # The window of the last log is still open.
    assert sorted((int(row.start), row.cnt) for row in found.select(F.unix_seconds("window_start").alias("start"), "cnt").collect()) == [
        (1772956800 + s, n) for s, n in ((0, 2), (10, 1), (900, 2), (5000, 1))]
