"""Small hand-made inputs with known results: decoding, tokens, windows, sessions, lateness."""

from pyspark.sql import functions as F

from logstream.operators import ingest, routing, sessions, text, windows
from logstream.sources import landing
from logstream.streaming import jobs, microbatch_rules

# Made-up start-up messages for the test, including malformed ones.
LOGS = [
    '{"mid":"m1","uid":"1","appid":"shop","area":"north","os":"ios","ch":"appstore","logType":"startup",'
    '"vs":"1.0","logDate":"2024-01-01","logHour":"00","logHourMinute":"00:00","ts":1704067200000}',
    '{"mid":"m2","uid":"2","ch":"appstore","ts":1704067209999}',
    '{"mid":"m3","uid":3,"ch":"web","ts":"1704067205000","extra":{"a":[1]}}',
    '{"mid":"m4","uid":"4","ts":1704067206000}',
    '{"mid":"m1","uid":"1","ch":"appstore","ts":1704067210000}',
    '{"ch":"web"}',
    "{bad", "null", "[1]", '{"ts":"x"}', "", None, '{"ch":"a"} tail', "{'ch':'a'}",
]


def _messages(spark):
    rows = [(0, i, v) for i, v in enumerate(LOGS)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")


def test_decode_and_reject_reasons(spark):
    classified = ingest.classify_startup(_messages(spark))
    got = {r.kafka_offset: (r.reason, r.mid, r.uid, r.ch, r.ts) for r in classified.collect()}
    assert got[0] == (None, "m1", "1", "appstore", 1704067200000)
    assert got[2] == (None, "m3", "3", "web", 1704067205000)
    assert got[3] == (None, "m4", "4", None, 1704067206000)
    assert got[5] == (None, None, None, "web", 0)
    assert [got[i][0] for i in range(6, 14)] == [
        "not_object", "not_object", "not_object", "bad_ts", "not_object", "null_value",
        "not_object", "not_object"]


def test_values_that_are_no_strings_keep_their_text(spark):
    # Made-up messages for the test: what follows "uid" is the expected text, and the last ones are no JSON.
    deep = "[" * 40 + "]" * 40
    exact = ["1.50", "1e3", "-0", "-0.0", "12345678901234567890123", "1E+2", "true", '{"a" : [1.0, "x\\"}\\n"],\n\t"b":{}}', "[ ]", "[[1 ,2],{}]"]
    messages = [f'{{"mid":"m","extra":{{"uid":2.50}}, "uid" : {text} ,"ts":7,"ch":"a,\\"b\\":1.0"}}' for text in exact]
    messages += ['{"uid":1.5,"u\\u0069d":2.50}', '{"uid":1.50,"uid":null}', f'{{"uid":{deep}}}', '{"ts":1.0}', '{"ts":-0}',
                 '{"uid":01.50}', '{"uid":1.50,}', '{"uid":1.50} x', '{"uid":1.50 "ch":"a"}', '{"uid":[1.50}', '{,"uid":1.50}']
    rows = [(0, i, value) for i, value in enumerate(messages)]
    found = ingest.classify_startup(spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")).orderBy("kafka_offset").collect()
    n = len(exact)
    assert [row.uid for row in found[:n]] == exact
    assert {(row.mid, row.ch, row.ts, row.reason) for row in found[:n]} == {("m", 'a,"b":1.0', 7, None)}
    assert [row.uid for row in found[n:n + 3]] == ["2.50", None, deep]
    assert [(row.reason, row.ts) for row in found[n + 3:n + 5]] == [("bad_ts", None), (None, 0)]
    assert {row.reason for row in found[n + 5:]} == {"not_object"}


def test_routing_and_channel_window_counts(spark):
    logs = ingest.decode_startup(_messages(spark)).where(F.col("ts") > 0)
    tagged = routing.tag_rows(logs)
    branches = {r.kafka_offset: r.tags[0] for r in tagged.collect()}
    assert branches == {0: "appstore", 1: "appstore", 2: "other", 3: "other", 4: "appstore"}
    counts = windows.keyed_window_counts(logs, ["ch"], "event_time", "10 seconds", count_col="ch")
    got = sorted((r.ch or "", r.window_start.second, r.cnt) for r in counts.collect())
    assert got == [("", 0, 0), ("appstore", 0, 2), ("appstore", 10, 1), ("web", 0, 1)]


def test_tokens_follow_single_space_split(spark):
    lines = ["a b a", "a  b", " a", "a  ", "", "  ", "a\tb", "A a,b"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    got = {}
    for r in text.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    as_lists = [[w for _, w in sorted(got.get(i, []))] for i in range(len(lines))]
    assert as_lists == [["a", "b", "a"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["A", "a,b"]]


def _events(spark, lines):
    rows = [(i, 0, v) for i, v in enumerate(lines)]
    return ingest.parse_event_lines(spark.createDataFrame(rows, "line_id long, batch_no int, value string"))


def test_tumbling_sliding_and_sets(spark):
    ev = _events(spark, ["a 10000", "a 11999", "a 11999", "a 12000", "b 10500", "a 15000"])
    tumble = windows.keyed_window_counts(ev, ["key"], "event_time", "2 seconds", first_ts_order="line_id")
    got = sorted((r.key, int(r.window_start.timestamp() * 1000), r.cnt) for r in tumble.collect())
    assert got == [("a", 10000, 3), ("a", 12000, 1), ("a", 14000, 1), ("b", 10000, 1)]
    slide = windows.keyed_window_counts(ev, ["key"], "event_time", "4 seconds", "2 seconds")
    got = sorted((r.key, int(r.window_start.timestamp() * 1000), r.cnt) for r in slide.collect())
    assert got == [("a", 8000, 3), ("a", 10000, 4), ("a", 12000, 2), ("a", 14000, 1),
                   ("b", 8000, 1), ("b", 10000, 1)]
    sets = windows.timestamp_sets(ev, ["key"], "event_time", "2 seconds")
    got = sorted((r.key, tuple(r.ts_set)) for r in sets.collect())
    assert got == [("a", (10000, 11999)), ("a", (12000,)), ("a", (15000,)), ("b", (10500,))]


def test_sessions_merge_at_exactly_the_gap_and_bridge(spark):
    ev = _events(spark, ["a 1000", "a 5000", "a 9001", "b 1000", "b 8000", "b 4500"])
    got = sorted((r.key, int(r.window_start.timestamp() * 1000), int(r.window_end.timestamp() * 1000), r.cnt)
                 for r in sessions.session_counts(ev, "key", "ts", 4000, "line_id").collect())
    assert got == [("a", 1000, 9000, 2), ("a", 9001, 13001, 1), ("b", 1000, 12000, 3)]


def test_sessions_across_time_segments(spark):
    # Rows every 3 s over 10 minutes form one session although they span many segments.
    lines = [f"k {i * 3000}" for i in range(200)] + ["k 700000"]
    ev = _events(spark, lines)
    got = sorted((int(r.window_start.timestamp() * 1000), r.cnt)
                 for r in sessions.session_counts(ev, "key", "ts", 4000, "line_id").collect())
    assert got == [(0, 200), (700000, 1)]


def test_lateness_stream_matches_the_batch_rule(spark, scratch_dir):
    # One line per micro-batch, 2 s windows, 1 s delay.
    lines = ["a 10000", "a 13000", "a 10500", "a 10600", "a 20000"]
    rows = [(i, i, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, batch_no int, value string")
    landing.land_batches(df, F.col("batch_no"), f"{scratch_dir}/in")
    stream = ingest.parse_event_lines(landing.read_landing(spark, f"{scratch_dir}/in", df.schema))
    out = jobs.windowed_counts(stream, ["key"], "event_time", "1 second", "2 seconds", first_ts_order="line_id")
    query = jobs.start(out, "parquet", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    query.awaitTermination()
    live = sorted((int(r.window_start.timestamp() * 1000), r.cnt) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert live == [(10000, 2), (12000, 1)]

    valid = ingest.parse_event_lines(df)
    marked = microbatch_rules.windows_with_late_marks(df.select("batch_no"), valid, "batch_no", "ts", 1000, 2000)
    dropped = sorted(r.line_id for r in marked.where(~F.col("kept")).collect())
    assert dropped == [3]
