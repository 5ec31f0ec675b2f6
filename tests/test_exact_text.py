"""Values that must come through parsing, files and bulk requests unchanged."""

import pytest
from pyspark.sql import functions as F

from logstream.functions.json_logs import is_json_object, parse_log_value
from logstream.operators import hour_table
from logstream.operators.fields import field_types
from logstream.operators.sessions import session_counts
from logstream.session import checkpoint_root
from logstream.sinks import documents, files


@pytest.mark.parametrize("value, valid", [
    ('{"ch":"a"}', True), (' {"ch":"a"} \n', True), ("{}", True), ('{"ch":"a"}]}', False), ('{"ch":"a"}]x}', False),
    ('{"ch":"a"},{"ch":"b"}', False), ('{"ch":"a"} x', False), ("[]", False), ("null", False), ("", False), ('{"ch":"a"', False),
])
def test_a_message_is_one_object_and_nothing_more(spark, value, valid):
    column = F.col("value")
    row = spark.createDataFrame([(value,)], "value string").select(is_json_object(column, parse_log_value(column))).first()
    assert row[0] is valid


def test_csv_gives_back_tokens_with_carriage_returns(spark, scratch_dir):
    rows = [("first\r", 1), ("", 2), ('"', 3), ("a,b", 4), ("mid\rdle", 5), ("last", 6)]
    files.write_csv_pairs(spark.createDataFrame(rows, "word string, cnt long").coalesce(1), f"{scratch_dir}/out")
    assert sorted(map(tuple, files.read_csv_pairs(spark, f"{scratch_dir}/out").collect())) == sorted(rows)


def test_a_time_that_no_timestamp_holds_fails_no_session(spark):
    rows = [("a", 1000, 1), ("a", 5000, 2), ("a", 9001, 3), ("a", 9223372036854775807, 4)]
    found = session_counts(spark.createDataFrame(rows, "key string, ts long, line_id long"), "key", "ts", 4000, "line_id")
    assert sorted((row.first_ts, row.cnt) for row in found.collect()) == [(1000, 2), (9001, 1)]


def test_bulk_requests_have_a_line_for_each_source():
    sent = []

    class Client:
        def bulk(self, body):
            sent.append(body)
            return {"errors": "bad" in body}

    class Batch:
        def foreachPartition(self, write):
            write(self.rows)

    def handle(*sources):
        batch = Batch()
        batch.rows = [{"index": "docs", "source": source} for source in sources]
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(documents, "documents", lambda *_: batch)
            documents.bulk_handler(Client)(None, 0)

    handle('{\n  "ch": "a"\r\n}', "{}")
    assert sent == ['{"index": {"_index": "docs"}}\n{   "ch": "a" }\n{"index": {"_index": "docs"}}\n{}\n']
    with pytest.raises(RuntimeError):
        handle('{"ch":"bad"}')


def test_field_types_at_any_depth(spark):
    values = ['{"a":1,"a":"x","b":{"c/d":null,"e~":[1,[{"f":true},{"f":false}],"s",[]]},"":{}}', '{"a":2.50,"b":[]}', '{"a":1e3,"b":[{"f":null}]}',
              '[{"a":1}]', "{", None, "{}", '{"A":{"b":{"c":{"d":[0,0]}}}}']
    found = {tuple(row) for row in field_types(spark.createDataFrame([(v,) for v in values], "value string")).collect()}
    assert found == {
        ("/a", "string", 1), ("/a", "number", 2), ("/b", "object", 2), ("/b/c~1d", "null", 1), ("/b/e~0", "number", 1), ("/b/e~0", "object", 1),
        ("/b/e~0", "string", 1), ("/b/e~0/f", "boolean", 1), ("/", "object", 1), ("/b/f", "null", 1), ("/A", "object", 1), ("/A/b", "object", 1),
        ("/A/b/c", "object", 1), ("/A/b/c/d", "number", 1)}


def test_hours_are_loaded_anew_and_others_stay(spark, scratch_dir):
    table, archive = f"{scratch_dir}/table", f"{scratch_dir}/archive"
    first = spark.createDataFrame([("h1", None), ("h2", "kept"), ("h3", "gone")], "hour string, ch string")
    hour_table.load_hours(first, table, first.select("hour"), 1)
    spark.createDataFrame([("h1", '{"ch":"a"}'), ("h1", "broken"), ("h2", '{"ch":"other"}')], "hour string, value string").write.partitionBy(
        "hour").parquet(archive)
    for _ in range(2):
        hour_table.repair_hours(spark, archive, table, ["h1", "h3"], ["ch"], 2, f"{scratch_dir}/rejects")
        rows = {tuple(row) for row in hour_table.read_hours(spark, table, "ch string").collect()}
        assert rows == {("h1", "a", 2), ("h2", "kept", 1)}
    assert [row.value for row in spark.read.parquet(f"{scratch_dir}/rejects").collect()] == ["broken"]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Session:
        class conf:
            get = staticmethod(lambda *_: None)

        class sparkContext:
            master = "spark://host:7077"

    with pytest.raises(ValueError):
        checkpoint_root(Session)
