"""Streaming jobs run end to end over a recorded table replayed as a stream.

Each job lands the recorded rows into a landing folder with one file per
micro-batch (one arrival minute of the start-up topic, or one landing file of
event lines), runs the checkpointed streaming job until the landed input is
used up, and reads the sink back. Jobs that resume stop after a given
micro-batch, land the rest of the input, and restart from the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logstream.functions.time_buckets import HOURLY_PATTERN, MINUTE_PATTERN, bucket_name
from logstream.operators import ingest, routing, windows
from logstream.functions.render import render_record
from logstream.plans import startup
from logstream.session import scratch_path
from logstream.sinks import documents, files, hashes, relational, sequence_files, topics
from logstream.sources import landing
from logstream.sources.tables import EVENT_LINES, TEXT_LINES, TOPIC_RECORDS, read_table
from logstream.streaming import jobs, state, totals

LOG_COLUMNS = ingest.POSITION_COLUMNS + ingest.DECODED_LOG_COLUMNS
# The micro-batch after which resuming jobs stop: the 10:00 UTC arrival minute,
# and landing file 720 of the event lines.
STOP_MINUTE = "202603081000"
STOP_EVENT_BATCH = 720
# Landing files per trigger for jobs whose output does not depend on
# micro-batch boundaries; jobs with a watermark read one file per trigger.
COARSE_TRIGGER_FILES = 30
# Landing files of a recording whose micro-batches make no difference to the result.
MOST_SPANS = 120
# What a device's profile holds, next to its id.
PROFILE_COLUMNS = ["uid", "appid", "area", "os", "ch", "vs", "ts"]
# Target size and age of rolled archive files.
ROLL_BYTES = 128 * 1024 * 1024
ROLL_AGE = "1 hour"


class Replay:
    """A recorded table landed micro-batch by micro-batch for one streaming run."""

    def __init__(self, spark: SparkSession, table: DataFrame, batch: Column, label: str):
        self.spark = spark
        self.table = table
        self.batch = batch
        self.root = scratch_path(spark, label)
        self.landing = f"{self.root}/landing"
        self.landed = 0

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def land(self, upto=None, after=None) -> None:
        """Land the batches in (``after``, ``upto``], all of them by default."""
        rows = self.table
        if upto is not None:
            rows = rows.where(self.batch <= upto)
        if after is not None:
            rows = rows.where(self.batch > after)
        self.landed += landing.land_batches(rows, self.batch, self.landing, rank_base=self.landed)

    def stream(self, files_per_trigger: int = 1) -> DataFrame:
        return landing.read_landing(self.spark, self.landing, self.table.schema, files_per_trigger)

    def window_state(self):
        """Start queries that take one landed batch at a time and keep no state but that of open windows."""
        return jobs.with_window_state(self.spark, landing.landed_bytes(self.spark, self.landing) // max(1, self.landed))


def startup_replay(spark: SparkSession, data_dir: str, label: str) -> Replay:
    return Replay(spark, startup.messages(spark, data_dir), landing.arrival_minute(), label)


def event_replay(spark: SparkSession, data_dir: str, label: str) -> Replay:
    return Replay(spark, read_table(spark, data_dir, EVENT_LINES), F.col("batch_no"), label)


def equal_spans(table: DataFrame, position: Column, least: int) -> Column:
    """Number rows by spans of ``position``, each ``least`` long or longer, so that there are ``MOST_SPANS`` at most."""
    low, high = table.agg(F.min(position), F.max(position)).first()
    length = least if low is None else max(least, -(-(high - low + 1) // MOST_SPANS))
    return F.floor((position - F.lit(low or 0)) / length)


def text_replay(spark: SparkSession, data_dir: str, label: str) -> Replay:
    lines = read_table(spark, data_dir, TEXT_LINES)
    return Replay(spark, lines, equal_spans(lines, F.col("line_id"), 500), label)


def await_all(*queries: StreamingQuery) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def run_phases(replay: Replay, start: Callable[[DataFrame], list[StreamingQuery]],
               stop_after=None, files_per_trigger: int = 1) -> None:
    """Run the job over the whole input, stopping and resuming after ``stop_after``.

    Jobs that read one file per trigger have a watermark or very few keys, so their state stays small.
    """
    def started() -> list[StreamingQuery]:
        with replay.window_state() if files_per_trigger == 1 else nullcontext():
            return start(replay.stream(files_per_trigger))

    # The queries set up their sources after they have started.
    with landing.few_listing_tasks(replay.spark), jobs.with_local_files(replay.spark, replay.root):
        if stop_after is not None:
            replay.land(upto=stop_after)
            with jobs.stopping_after_data(replay.spark):
                queries = started()
            await_all(*queries)
        replay.land(after=stop_after)
        await_all(*started())


def _quarantine(replay: Replay, stream: DataFrame | None = None) -> StreamingQuery:
    """Keep the messages that do not decode. Micro-batches make no difference here, so it reads many files at once."""
    rejects = ingest.rejected_logs(ingest.classify_startup(stream or replay.stream(COARSE_TRIGGER_FILES)))
    return jobs.start(rejects, "parquet", replay.path("quarantine"), replay.path("ck-quarantine"))


def _decoded(stream: DataFrame) -> DataFrame:
    return ingest.decode_startup(stream, ["arrival_ts"])


# --- Landing to tables -------------------------------------------------------


def startup_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded logs landed continuously (stopped and resumed once), read back."""
    replay = startup_replay(spark, data_dir, "startup-to-table")
    table, quarantine = replay.path("logs"), replay.path("quarantine")

    def start(stream):
        return [jobs.land_startup_logs(stream, table, quarantine, replay.path("ck"))]

    run_phases(replay, start, STOP_MINUTE, COARSE_TRIGGER_FILES)
    return jobs.read_batch_folders(spark, table, LOG_COLUMNS)


def event_lines_stream_to_table(spark: SparkSession, data_dir: str,
                                files_per_trigger: int = 60) -> DataFrame:
    """Parsed event lines landed continuously (stopped and resumed once), read back.

    The landed rows do not depend on micro-batch boundaries, so each trigger
    takes ``files_per_trigger`` landing files.
    """
    replay = event_replay(spark, data_dir, "events-to-table")
    table, quarantine = replay.path("events"), replay.path("quarantine")

    def start(stream):
        return [jobs.land_event_lines(stream, table, quarantine, replay.path("ck"))]

    run_phases(replay, start, STOP_EVENT_BATCH, files_per_trigger)
    return jobs.read_batch_folders(spark, table, ingest.EVENT_COLUMNS)


# --- Windowed counts on the start-up stream ---------------------------------


def _window_job(spark, data_dir, label, build, columns, stop_after=None,
                files_per_trigger: int = 1) -> DataFrame:
    """Run ``build`` over the decoded stream into a Parquet sink and read it back.

    A second query quarantines the messages that do not decode.
    """
    replay = startup_replay(spark, data_dir, label)
    out = replay.path("out")

    def start(stream):
        return [jobs.start(build(_decoded(stream)), "parquet", out, replay.path("ck")), _quarantine(replay)]

    run_phases(replay, start, stop_after, files_per_trigger)
    return spark.read.parquet(out).select(*columns)


def channel_counts_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming SQL channel count per 10-second window, changelog additions kept."""
    return _window_job(spark, data_dir, "channel-sql-stream", jobs.channel_counts_sql, ["ch", "cnt"])


def channel_counts_sql_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming SQL channel count, stopped after 10:00 and resumed from its checkpoint."""
    return _window_job(spark, data_dir, "channel-sql-resume", jobs.channel_counts_sql,
                       ["ch", "cnt"], STOP_MINUTE)


def channel_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null channel values per channel and closed 10-second event-time window."""
    def build(decoded):
        return jobs.windowed_counts(decoded, ["ch"], "event_time", "0 seconds", "10 seconds",
                                    count_col="ch")
    return _window_job(spark, data_dir, "channel-window-stream", build,
                       ["ch", "window_start", "window_end", "cnt"])


def channel_arrival_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs per channel in closed 10-second windows sliding every 5 seconds of arrival time."""
    def build(decoded):
        return jobs.windowed_counts(decoded, ["ch"], "arrival_ts", "0 seconds", "10 seconds",
                                    "5 seconds")
    return _window_job(spark, data_dir, "channel-arrival-stream", build,
                       ["ch", "window_start", "window_end", "cnt"])


def appstore_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appstore logs of the topic as an insert-only stream."""
    return _window_job(spark, data_dir, "appstore-stream", jobs.appstore_only,
                       ["mid", "uid", "ch", "ts"], files_per_trigger=COARSE_TRIGGER_FILES)


# --- Running totals and keyed state ------------------------------------------


def _changelog_job(spark, data_dir, label, stop_after=None) -> tuple[Replay, str]:
    replay = startup_replay(spark, data_dir, label)
    log = replay.path("changelog")

    def start(stream):
        latest = jobs.latest_channel_totals(_decoded(stream))
        return [jobs.start_batches(latest, jobs.changelog_handler(log), replay.path("ck"), mode="update"),
                _quarantine(replay, stream)]

    run_phases(replay, start, stop_after, COARSE_TRIGGER_FILES)
    return replay, log


def channel_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest total per channel after the whole topic, from update-mode output."""
    _, log = _changelog_job(spark, data_dir, "channel-latest")
    return jobs.latest_by_key(spark, log, ["ch"], ["ch", "cnt"])


def resumed_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel totals stopped after 10:00 and resumed from the checkpoint."""
    _, log = _changelog_job(spark, data_dir, "channel-resume", STOP_MINUTE)
    return jobs.latest_by_key(spark, log, ["ch"], ["ch", "cnt"])


def channel_count_hash_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash ``channel_count`` of channel totals, kept current as the stream runs."""
    replay = startup_replay(spark, data_dir, "channel-hash")
    table = replay.path("hash")

    def start(stream):
        latest = jobs.latest_channel_totals(_decoded(stream))
        handler = hashes.table_handler(table, "channel_count", "ch", "cnt")
        return [jobs.start_batches(latest, handler, replay.path("ck"), mode="update")]

    run_phases(replay, start, None, COARSE_TRIGGER_FILES)
    return hashes.read_hash_table(spark, table)


def _ordinal_job(spark: SparkSession, data_dir: str, label: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Number every log of the stream among those of its channel, and write what ``finish`` makes of them.

    Counts carry over, so it makes no difference how many arrival minutes a micro-batch takes.
    """
    replay = startup_replay(spark, data_dir, label)
    out = replay.path("out")

    def start(stream):
        handler = totals.ordinals_handler("ch", startup.ARRIVAL_ORDER, replay.path("totals"), out, finish)
        logs = _decoded(stream).select("ch", *startup.ARRIVAL_ORDER)
        return [jobs.start_batches(logs, handler, replay.path("ck")), _quarantine(replay)]

    run_phases(replay, start, None, COARSE_TRIGGER_FILES)
    return spark.read.parquet(out).drop(jobs.BATCH_ID_COL)


def channel_running_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running count per channel for every log, with counts carried across micro-batches."""
    return _ordinal_job(spark, data_dir, "running-stream", lambda logs: logs.select(
        "kafka_partition", "kafka_offset", "ch", "ordinal", F.col("ordinal").alias("running")))


def channel_count_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-every-two count window per channel on the topic stream."""
    return _ordinal_job(spark, data_dir, "count-window-stream", lambda logs: logs.where("ordinal % 2 = 0").select(
        "ch", "ordinal", F.least("ordinal", F.lit(10)).cast("long").alias("total")))


def channel_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the totals per channel, minute by minute, as removals and additions.

    A consumer that applies them in order has the exact totals after each minute.
    """
    return _window_job(spark, data_dir, "totals-changelog", lambda logs: state.totals_changelog(logs, "ch", "arrival_ts"),
                       ["minute", "is_add", "ch", "total"])


def channel_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed channel windows whose streamed counts missed late logs, with the full counts.

    The streamed counts are the output of ``channel_window_counts_stream``. A window is closed if it
    ends at or before the latest event time.
    """
    streamed = channel_window_counts_stream(spark, data_dir).select(
        "ch", "window_start", F.col("cnt").alias("streamed"))
    full = files.write_table(windows.window_aggregate(
        startup.valid_logs(spark, data_dir), ["ch"], "event_time", "10 seconds", None,
        [F.count("ch").alias("full_cnt"), F.max("event_time").alias("latest")]), scratch_path(spark, "full-counts"))
    closed = full.where(F.col("window_end") <= full.agg(F.max("latest").alias("latest")).scalar())
    return closed.join(streamed, ["ch", "window_start"], "left").select(
        "ch", "window_start", "window_end", F.coalesce("streamed", F.lit(0)).alias("streamed_cnt"), "full_cnt",
    ).where("streamed_cnt <> full_cnt")


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile of every device, from a table that the stream updates; stopped and resumed once.

    Each micro-batch writes the profiles of the devices that it saw. A log that comes late never
    replaces a newer one.
    """
    replay = startup_replay(spark, data_dir, "device-profiles")
    table = replay.path("profiles")

    def start(stream):
        profiles = jobs.latest_profiles(_decoded(stream), "mid", PROFILE_COLUMNS, ["ts", *startup.ARRIVAL_ORDER])
        return [jobs.start_batches(profiles, jobs.changelog_handler(table), replay.path("ck"), mode="update"),
                _quarantine(replay)]

    with jobs.with_large_state(spark):
        run_phases(replay, start, STOP_MINUTE, COARSE_TRIGGER_FILES)
    return jobs.latest_by_key(spark, table, ["mid"], ["mid", *PROFILE_COLUMNS])


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals over text lines read as a stream; the latest total per word."""
    replay = text_replay(spark, data_dir, "word-stream")
    log = replay.path("changelog")

    def start(stream):
        counts = jobs.running_word_counts(stream)
        return [jobs.start_batches(counts, jobs.changelog_handler(log), replay.path("ck"), mode="update")]

    run_phases(replay, start, None, COARSE_TRIGGER_FILES)
    return jobs.latest_by_key(spark, log, ["word"], ["word", "cnt"])


# --- Archives ---------------------------------------------------------------


def _text_archive(spark, data_dir, label, stop_after=None, options=None,
                  files_per_trigger: int = COARSE_TRIGGER_FILES) -> DataFrame:
    replay = startup_replay(spark, data_dir, label)
    out = replay.path("archive")

    def start(stream):
        return [jobs.start(jobs.archive_lines(stream, HOURLY_PATTERN), "text", out, replay.path("ck"),
                           partition_by=["bucket"], options=options)]

    run_phases(replay, start, stop_after, files_per_trigger)
    return files.read_partitioned_lines(spark, out)


def message_archive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages archived as text lines in hourly arrival folders, read back."""
    return _text_archive(spark, data_dir, "archive-hourly")


def message_archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly text archive stopped after 10:00 and resumed from its checkpoint."""
    return _text_archive(spark, data_dir, "archive-resume", STOP_MINUTE)


def message_archive_rolled(spark: SparkSession, data_dir: str, target_bytes: int = ROLL_BYTES,
                           max_age: str = ROLL_AGE) -> DataFrame:
    """The hourly text archive with files capped near ``target_bytes`` and ``max_age``.

    The byte target becomes a row cap from the mean line size of the input. A
    micro-batch closes its files, so each takes the arrival minutes of
    ``max_age`` at most, and of one at least.
    """
    mean = startup.messages(spark, data_dir).agg(F.avg(F.octet_length("value") + 1)).first()[0]
    options = jobs.rolling_options(target_bytes, float(mean or 1.0))
    minutes = max(1, int(_seconds(max_age) // 60))
    return _text_archive(spark, data_dir, "archive-rolled", options=options, files_per_trigger=minutes)


def message_archive_minute_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages archived into Parquet files per arrival minute, read back."""
    replay = startup_replay(spark, data_dir, "archive-minute")
    out = replay.path("archive")

    def start(stream):
        return [jobs.start(jobs.archive_lines(stream, MINUTE_PATTERN), "parquet", out, replay.path("ck"),
                           partition_by=["bucket"])]

    run_phases(replay, start, None, COARSE_TRIGGER_FILES)
    back = spark.read.parquet(out)
    return back.select(F.col("bucket").cast("string").alias("bucket"), "value")


def message_archive_sequence_la(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages as (int, text) SequenceFiles in Los Angeles local-minute folders."""
    replay = startup_replay(spark, data_dir, "archive-sequence")
    out = replay.path("archive")

    def start(stream):
        rows = stream.where(F.col("value").isNotNull()).select(
            "kafka_partition", "value",
            bucket_name(F.col("arrival_ts"), MINUTE_PATTERN, "America/Los_Angeles").alias("bucket"))
        return [jobs.start_batches(rows, sequence_files.sequence_handler(out), replay.path("ck"))]

    run_phases(replay, start, None, COARSE_TRIGGER_FILES)
    return sequence_files.read_sequence_archive(spark, out)


# --- Documents, topics and relational loads ---------------------------------


def _document_job(spark, data_dir, label, with_id, stop_after=None) -> DataFrame:
    replay = startup_replay(spark, data_dir, label)
    table = replay.path("index")

    def start(stream):
        handler = documents.table_handler(table, documents.DEFAULT_INDEX, with_id)
        return [jobs.start_batches(stream, handler, replay.path("ck"))]

    run_phases(replay, start, stop_after, COARSE_TRIGGER_FILES)
    return documents.read_index_table(spark, table, with_id)


def startup_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message that is a JSON object, indexed as a document without an id."""
    return _document_job(spark, data_dir, "doc-index", with_id=False)


def startup_document_index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-object messages indexed by topic position, stopped and resumed once."""
    return _document_job(spark, data_dir, "doc-index-ids", with_id=True, stop_after=STOP_MINUTE)


def startup_topic_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded logs split, merged back and published as record text to a topic folder."""
    replay = startup_replay(spark, data_dir, "republish")
    out = replay.path("topic")

    def start(stream):
        tagged = routing.tag_rows(_decoded(stream))
        merged = routing.branches(tagged, routing.APPSTORE, routing.OTHER)
        values = merged.select(render_record().alias("value"))
        return [topics.folder_topic_stream(values, out, replay.path("ck")), _quarantine(replay, stream)]

    run_phases(replay, start, None, COARSE_TRIGGER_FILES)
    return spark.read.parquet(out).select("value")


def startup_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message values of the start-up topic, read from a recording of several topics as a stream."""
    replay = Replay(spark, read_table(spark, data_dir, TOPIC_RECORDS), landing.arrival_minute(), "topic-ingest")
    out = replay.path("values")

    def start(stream):
        return [topics.folder_topic_stream(topics.message_values(stream.where(F.col("topic") == "startup")), out,
                                           replay.path("ck"))]

    run_phases(replay, start, None, COARSE_TRIGGER_FILES)
    return spark.read.parquet(out).select("value")


def _append_load(spark: SparkSession, data_dir: str, label: str, stop_after: str | None = None) -> DataFrame:
    replay = startup_replay(spark, data_dir, label)
    url = relational.derby_url(replay.path("db"))

    def start(stream):
        rows = _decoded(stream).select(*startup.LOAD_COLUMNS)
        return [jobs.start_batches(rows, relational.append_handler(url, "startup_log"), replay.path("ck")),
                _quarantine(replay, stream)]

    run_phases(replay, start, stop_after, COARSE_TRIGGER_FILES)
    return relational.read_table(spark, url, "startup_log", "ts").select(*startup.LOAD_COLUMNS)


def startup_jdbc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded (mid, uid, ch, ts) rows appended to a relational table, read back."""
    return _append_load(spark, data_dir, "jdbc-load")


def startup_jdbc_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appending load, stopped after 10:00 and resumed from its checkpoint.

    A clean stop repeats nothing. After a crash the last micro-batch is appended again;
    ``startup_load_idempotent`` is the load that rules this out.
    """
    return _append_load(spark, data_dir, "jdbc-resume", STOP_MINUTE)


def startup_load_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows merged into a table keyed by topic position, stopped and resumed once."""
    replay = startup_replay(spark, data_dir, "jdbc-upsert")
    url = relational.derby_url(replay.path("db"))
    cols = ["kafka_partition", "kafka_offset", "mid", "uid", "ch", "ts"]
    relational.create_table(spark, url, "startup_log_keyed",
                            '"kafka_partition" INT NOT NULL, "kafka_offset" BIGINT NOT NULL, '
                            '"mid" CLOB, "uid" CLOB, "ch" CLOB, "ts" BIGINT, '
                            'PRIMARY KEY ("kafka_partition", "kafka_offset")')
    handler = relational.upsert_handler(url, "startup_log_keyed", ["kafka_partition", "kafka_offset"], cols)

    def start(stream):
        return [jobs.start_batches(_decoded(stream).select(*cols), handler, replay.path("ck")),
                _quarantine(replay, stream)]

    run_phases(replay, start, STOP_MINUTE, COARSE_TRIGGER_FILES)
    return relational.read_table(spark, url, "startup_log_keyed", "kafka_offset").select(*cols)


def recorded_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs per channel in 10-second windows of arrival time, from a recording of topics that idle at times.

    The heartbeat topic goes on while the others idle, and moves the watermark that closes windows. The recording is
    replayed in the order of arrival, so no record is late, however much time a micro-batch covers: 5 seconds, or more in
    a long recording.
    """
    records = read_table(spark, data_dir, TOPIC_RECORDS)
    replay = Replay(spark, records, equal_spans(records, F.unix_seconds("arrival_ts"), 5), "recorded-arrival")
    replay.land()
    out = replay.path("out")
    counts = jobs.heartbeat_windows(replay.stream(), "startup", "heartbeat", "10 seconds")
    with replay.window_state():
        query = jobs.start(counts, "parquet", out, replay.path("ck"))
    await_all(query)
    return spark.read.parquet(out)


def channel_arrival_live(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                         slide: str = "5 seconds", trigger: str = "1 second") -> DataFrame:
    """Logs per channel in processing-time windows of the wall clock, read back.

    The topic replay runs as a live stream (a trigger every ``trigger``) with a
    heartbeat, so windows close while input is idle. The job stops once every
    valid log has been emitted in each of its windows (``size / slide`` of
    them), and raises an error if the stream fails before. Window bounds are
    wall-clock times of the run.
    """
    import time

    replay = startup_replay(spark, data_dir, "arrival-live")
    replay.land()
    out = replay.path("out")
    per_row = int(round(_seconds(size) / _seconds(slide)))
    expected = ingest.decode_startup(startup.messages(spark, data_dir)).count() * per_row
    decoded = _decoded(replay.stream(COARSE_TRIGGER_FILES))
    counts = jobs.live_arrival_counts(decoded, "ch", size, slide)
    query = jobs.start(counts, "parquet", out, replay.path("ck"), once=False, interval=trigger)
    try:
        while _emitted(spark, out, counts.schema) < expected:
            if query.awaitTermination(1):
                raise RuntimeError("The live count ended before all logs were counted")
    finally:
        query.stop()
    return spark.read.schema(counts.schema).parquet(out).select("ch", "window_start", "window_end", "cnt")


def _seconds(duration: str) -> float:
    amount, unit = duration.split()
    scale = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return float(amount) * scale


def _emitted(spark: SparkSession, path: str, schema) -> int:
    """Rows counted so far in the windows a live sink has emitted."""
    try:
        emitted = spark.read.schema(schema).parquet(path)
    except AnalysisException:  # the folder comes with the first output
        return 0
    return emitted.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
