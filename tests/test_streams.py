"""Streams driven file by file, one run per file on a shared checkpoint, as a
restarted job would see them."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from countwise.functions.payloads import encode_number
from countwise.operators.conform import DeclaredField
from countwise.operators.text import line_figures, word_frequency
from countwise.sources.sinks import read_batches
from countwise.streaming import clock, counters, late_rows, topics, windowed
from countwise.streaming.runner import drain

MEAN_TABLE = [DeclaredField("mean", "FLOAT64", True)]

# (run, rows (seconds, number), windows appended by that run (start seconds, mean))
RUNS = [
    ([(10, 10), (20, 20)], []),
    ([(70, 30)], [(0, 15.0)]),
    ([(30, 90), (65, 50)], []),
    ([(40, 77), (190, 5)], [(60, 40.0)]),
    ([(240, 1)], [(180, 5.0)]),
]


def _ts(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_window_emission_and_late_rows(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    seen = []
    for i, (rows, expected) in enumerate(RUNS):
        table = pa.table(
            {"t": pa.array([_ts(s) for s, _ in rows], pa.timestamp("us", tz="UTC")), "n": pa.array([n for _, n in rows], pa.int32())}
        )
        import os

        os.makedirs(src, exist_ok=True)
        pq.write_table(table, f"{src}/part-{i}.parquet")
        stream = spark.readStream.schema("t timestamp, n int").parquet(src)
        means = windowed.watermarked_window_means(stream, "t", "n")
        windowed.append_window_means(means, MEAN_TABLE, out, ck)
        now = sorted(
            (int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.mean)
            for r in windowed.read_window_means(spark, out).collect()
        )
        assert now == sorted(seen + expected), f"run {i + 1}"
        seen = now
    table = read_batches(spark, f"{out}/table")
    assert table.columns == ["mean"]
    assert sorted(r.mean for r in table.collect()) == [5.0, 15.0, 40.0]


def test_null_mean_fails_the_stream(spark, scratch):
    import os

    import pytest

    os.makedirs(f"{scratch}/src")
    pq.write_table(
        pa.table({"t": pa.array([_ts(1), _ts(200)], pa.timestamp("us", tz="UTC")), "n": pa.array([None, None], pa.int32())}),
        f"{scratch}/src/p.parquet",
    )
    stream = spark.readStream.schema("t timestamp, n int").parquet(f"{scratch}/src")
    with pytest.raises(Exception, match="null in required field mean"):
        windowed.append_window_means(windowed.watermarked_window_means(stream, "t", "n"), MEAN_TABLE, f"{scratch}/out", f"{scratch}/ck")


def _lines_file(path, lines, start):
    pq.write_table(
        pa.table({"path": ["f"] * len(lines), "line_no": list(range(start, start + len(lines))), "line": lines}), path
    )


def test_running_counts_resume_without_double_counting(spark, scratch):
    import os

    src = f"{scratch}/src"
    os.makedirs(src)
    batches = [["Alpha beta", "", "alpha"], ["ALPHA \t", "gamma alpha"], ["beta"]]
    all_lines = []
    for i, lines in enumerate(batches):
        _lines_file(f"{src}/p{i}.parquet", lines, len(all_lines) + 1)
        all_lines += lines
        stream = spark.readStream.schema("path string, line_no bigint, line string").parquet(src)
        counters.running_word_frequency(stream, f"{scratch}/words", f"{scratch}/ck_words", threshold=1)
        counters.running_line_figures(stream, f"{scratch}/figures", f"{scratch}/ck_figures")
        batch = spark.createDataFrame([(ln,) for ln in all_lines], "line string")
        expected_words = {r.word: r.n for r in word_frequency(batch, threshold=1).collect()}
        got_words = {r.word: r.n for r in counters.current_word_frequency(spark, f"{scratch}/words").collect()}
        assert got_words == expected_words, f"after file {i}"
        assert tuple(counters.current_line_figures(spark, f"{scratch}/figures").first()) == tuple(line_figures(batch).first())
    # A rerun with nothing new changes nothing.
    stream = spark.readStream.schema("path string, line_no bigint, line string").parquet(src)
    counters.running_word_frequency(stream, f"{scratch}/words", f"{scratch}/ck_words", threshold=1)
    assert {r.word: r.n for r in counters.current_word_frequency(spark, f"{scratch}/words").collect()} == expected_words


def _messages_file(path, rows):
    pq.write_table(
        pa.table(
            {
                "message_id": [m for m, _, _ in rows],
                "topic": [t for _, t, _ in rows],
                "payload": pa.array([p for _, _, p in rows], pa.binary()),
                "publish_time": pa.array([_ts(i) for i in range(len(rows))], pa.timestamp("us", tz="UTC")),
            }
        ),
        path,
    )


MESSAGE_SCHEMA = "message_id string, topic string, payload binary, publish_time timestamp"


def test_topics_publish_once_across_restarts(spark, scratch):
    import os

    src = f"{scratch}/src"
    os.makedirs(src)
    files = [
        [("1", "numbers-pb-import", bytes.fromhex("0863")), ("2", "numbers-pb-import", bytes.fromhex("0880")),
         ("3", "numbers-txt", b"4\xff2")],
        [("4", "numbers-pb-import", bytes.fromhex("08011005")), ("5", "numbers-pb-import", b""),
         ("6", "numbers-txt", b"\xef\xbb\xbf7"), ("6", "numbers-txt", b"\xef\xbb\xbf7")],
    ]
    for i, rows in enumerate(files):
        _messages_file(f"{src}/p{i}.parquet", rows)
        for _ in range(2):  # the second run of each step finds nothing new
            messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
            topics.import_numbers(messages, f"{scratch}/imported", f"{scratch}/ck_pub")
            topics.consume_text_topic(messages, f"{scratch}/delivered", f"{scratch}/ck_txt")
    published = sorted((r.message_id, bytes(r.payload).hex()) for r in topics.read_imported(spark, f"{scratch}/imported").collect())
    assert published == [("1", "0863"), ("4", "0801")]
    quarantined = sorted((r.message_id, bytes(r.payload).hex()) for r in topics.read_imported(spark, f"{scratch}/imported", valid=False).collect())
    assert quarantined == [("2", "0880"), ("5", "")]
    delivered = sorted((r.message_id, r.text) for r in spark.read.parquet(f"{scratch}/delivered").collect())
    assert delivered == [("3", "4\ufffd2"), ("6", "\ufeff7"), ("6", "\ufeff7")]
    # The published topic can itself be read as a stream.
    again = topics.read_imported(spark, f"{scratch}/imported", stream=True)
    q = again.writeStream.format("memory").queryName("republished").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("republished").count() == 2


def test_encode_column_in_stream(spark, scratch):
    import os

    os.makedirs(f"{scratch}/src")
    pq.write_table(pa.table({"n": pa.array([0, -1, 300], pa.int32())}), f"{scratch}/src/p.parquet")
    stream = spark.readStream.schema("n int").parquet(f"{scratch}/src").select(encode_number("n").alias("p"))
    drain(stream.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ck")
    got = sorted(bytes(r.p).hex() for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted(["0800", "08ffffffffffffffffff01", "08ac02"])


def test_continuous_consumer_picks_up_new_files(spark, scratch):
    import os

    src = f"{scratch}/src"
    os.makedirs(src)
    _messages_file(f"{src}/p0.parquet", [("1", "numbers-txt", b"12")])
    messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    q = topics.consume_text_topic(messages, f"{scratch}/delivered", f"{scratch}/ck", once=False)
    try:
        q.processAllAvailable()
        _messages_file(f"{src}/p1.parquet", [("2", "numbers-txt", b"x\xffy"), ("3", "numbers-pb", b"\x08\x01")])
        q.processAllAvailable()
    finally:
        q.stop()
    delivered = sorted((r.message_id, r.text) for r in spark.read.parquet(f"{scratch}/delivered").collect())
    assert delivered == [("1", "12"), ("2", "x\ufffdy")]


def test_replayed_batch_is_written_once(spark, scratch):
    from countwise.sources.sinks import write_batch_once

    batch = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch_once(batch, f"{scratch}/log", 7)
    write_batch_once(batch, f"{scratch}/log", 7)  # the same batch id replayed after a restart
    write_batch_once(batch.where("x = 1"), f"{scratch}/log", 8)
    assert sorted(r.x for r in read_batches(spark, f"{scratch}/log").collect()) == [1, 1, 2]


def test_stream_table_reads_a_folder_table_in_bounded_batches(spark, scratch, sf_small):
    from countwise.sources.tables import read_table, stream_table

    src = read_table(spark, sf_small, "text_lines")
    src.repartition(5).write.parquet(f"{scratch}/tables/text_lines.parquet")
    stream = stream_table(spark, f"{scratch}/tables", "text_lines", max_files_per_trigger=2)
    q = stream.writeStream.format("memory").queryName("folder_table").trigger(availableNow=True)
    q = q.option("checkpointLocation", f"{scratch}/ck").start()
    q.awaitTermination()
    assert spark.table("folder_table").count() == src.count()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3


def test_timers_close_clock_windows_without_further_messages(spark, scratch):
    import os

    import pytest

    src = f"{scratch}/src"
    os.makedirs(src)
    rows = [("1", "numbers-pb", bytes.fromhex("0802")), ("2", "numbers-pb", bytes.fromhex("0804")), ("3", "numbers-txt", b"9")]
    _messages_file(f"{src}/p0.parquet", rows)
    messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    means = clock.clock_window_means(messages, seconds=2)
    q = windowed.append_window_means(means, MEAN_TABLE, f"{scratch}/out", f"{scratch}/ck", once=False, interval="1 second")
    clock.await_messages(spark, q, f"{scratch}/out", 2, max_wait_seconds=90)
    # Both numbers were read in one micro-batch, so they share one window.
    assert [r.mean for r in windowed.read_window_means(spark, f"{scratch}/out").collect()] == [3.0]
    assert not q.isActive
    with pytest.raises(TimeoutError):
        clock.await_messages(spark, q, f"{scratch}/out", 3, max_wait_seconds=0)


def test_clock_windows_of_an_empty_topic(spark, scratch):
    import os

    os.makedirs(f"{scratch}/src")
    _messages_file(f"{scratch}/src/p0.parquet", [("1", "numbers-txt", b"9")])
    means = clock.clock_window_means(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/src"))
    q = windowed.append_window_means(means, MEAN_TABLE, f"{scratch}/out", f"{scratch}/ck", once=False)
    clock.await_messages(spark, q, f"{scratch}/out", 0)
    assert windowed.read_window_means(spark, f"{scratch}/out").count() == 0


def test_replayed_deliveries_list_late_rows_and_resume(spark, scratch, monkeypatch):
    # (arrival, publish time, number) in seconds; deliveries open at 100, 200 and 300.
    rows = [(50, 10, 4), (60, 30, 6), (99, 61, 8), (100, 59, 7), (150, 130, 1), (210, 119, 3), (210, 119, 3), (250, 125, 5), (400, 250, 9)]
    messages = spark.createDataFrame(
        [(str(p), bytearray([8, n]), _ts(p), _ts(a)) for a, p, n in rows],
        "message_id string, payload binary, publish_time timestamp, arrival_time timestamp",
    )
    deliveries = spark.createDataFrame([(_ts(t),) for t in (100, 300, 200)], "opened_at timestamp")

    class Stopped(Exception):
        pass

    published = []
    once = late_rows.publish_once

    def stop_at_third(spark, source, target):
        if len(published) == 2:
            published.append(None)
            raise Stopped
        published.append(target)
        once(spark, source, target)

    monkeypatch.setattr(late_rows, "publish_once", stop_at_third)
    try:
        late_rows.replay_deliveries(messages, deliveries, scratch)
    except Stopped:
        pass
    for _ in range(2):  # the second run finds nothing new
        late_rows.replay_deliveries(messages, deliveries, scratch)
        found = late_rows.read_means_and_late_rows(spark, scratch).withColumn("start", F.unix_seconds("window_start"))
        got = sorted((r.late, r.start, r.mean, r.message_id) for r in found.collect())
        # The minute from 0 closes with the first delivery (61), so 59 is late; 130 closes the next one, so 119 is late, twice.
        assert got == [(False, 0, 5.0, None), (False, 60, 8.0, None), (False, 120, 3.0, None)] + [(True, 0, None, "59")] + [(True, 60, None, "119")] * 2


def test_current_table_has_one_row_per_key_after_a_crash(spark, scratch, monkeypatch):
    from countwise.sources import current

    def update(*rows):
        changes = spark.createDataFrame(rows, "k int, v string")
        current.update_current(changes, f"{scratch}/t", ["k"], F.col("k") % 2)

    def rows():
        return sorted((r.k, r.v) for r in spark.read.parquet(f"{scratch}/t").collect())

    assert current.read_current(spark, f"{scratch}/t", "k int, v string").count() == 0
    update((1, "a"), (2, "a"), (3, "a"))
    update((1, "b"), (5, None))
    assert rows() == [(1, "b"), (2, "a"), (3, "a"), (5, None)]
    rename = current.rename

    def crash(spark, source, target):
        if "/merged/" in source:
            raise OSError("lost")
        return rename(spark, source, target)

    monkeypatch.setattr(current, "rename", crash)
    try:
        update((1, "c"))
    except OSError:
        pass
    monkeypatch.setattr(current, "rename", rename)
    current.recover_current(spark, f"{scratch}/t")
    update((1, "c"))
    assert rows() == [(1, "c"), (2, "a"), (3, "a"), (5, None)]


def test_kafka_source_reports_a_missing_connector(spark):
    import pytest

    from countwise.sources.kafka import ConnectorMissing, read_kafka_messages

    try:
        df = read_kafka_messages(spark, "localhost:9", "numbers-pb", stream=True)
    except ConnectorMissing:
        return
    # With the connector installed, the columns match the message tables.
    assert df.columns == ["message_id", "topic", "payload", "publish_time", "arrival_time"]
    pytest.skip("Kafka connector installed; no broker to read from here")


def test_named_stream_runs_resume(spark, sf_small):
    import uuid

    from countwise.plans import jobs

    name = f"resume-{uuid.uuid4().hex[:8]}"
    first = jobs.consume_text_topic(spark, sf_small, run_name=name).count()
    again = jobs.consume_text_topic(spark, sf_small, run_name=name).count()
    assert first > 0 and again == first  # nothing new arrived, nothing delivered twice
    figures = jobs.line_length_stats_stream(spark, sf_small, run_name=name).first()
    assert tuple(jobs.line_length_stats_stream(spark, sf_small, run_name=name).first()) == tuple(figures)


def test_windowed_mean_keeps_every_window_of_many_files(spark, sf_small, scratch):
    import os
    import random

    from countwise.plans import jobs

    # Arrival-ordered files whose modification times are mixed, as parallel writers leave them.
    os.makedirs(f"{scratch}/data")
    messages = spark.read.parquet(f"{sf_small}/bus_messages.parquet")
    messages.repartitionByRange(100, "arrival_time").write.parquet(f"{scratch}/data/bus_messages.parquet")
    spark.read.parquet(f"{sf_small}/sink_fields.parquet").write.parquet(f"{scratch}/data/sink_fields.parquet")
    files = [f.path for f in os.scandir(f"{scratch}/data/bus_messages.parquet") if f.name.endswith(".parquet")]
    random.Random(5).shuffle(files)
    for i, path in enumerate(files):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    name = f"many-{random.randrange(10**12)}"
    streamed = {tuple(r) for r in jobs.windowed_mean(spark, f"{scratch}/data", run_name=name).collect()}
    batch = sorted(tuple(r) for r in jobs.windowed_mean_batch(spark, sf_small).collect())
    assert len(files) > 64 and streamed == set(batch[:-1])
    folder = f"{spark.conf.get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()}/countwise/windowed_mean/{name}"
    assert spark.read.parquet(f"{folder}/out/table").count() == len(streamed)
