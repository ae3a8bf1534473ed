"""Message jobs over the bus table, and their failure on malformed payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from countwise.operators import messages as msg
from countwise.operators import windows as win
from countwise.operators.conform import conform, declared_fields
from countwise.plans import jobs

SCHEMA = "message_id string, topic string, payload binary, arrival_time timestamp, publish_time timestamp"


def messages_df(spark, rows):
    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(m, t, bytes.fromhex(p), t0 + dt.timedelta(seconds=a), t0 + dt.timedelta(seconds=pub)) for m, t, p, a, pub in rows], SCHEMA
    )


def test_malformed_payload_fails_decoding(spark):
    df = messages_df(spark, [("1", "numbers-pb", "0801", 0, 0), ("2", "numbers-pb", "08", 1, 1)])
    with pytest.raises(Exception, match="malformed protobuf"):
        msg.decode_proto_payloads(df).collect()


def test_classify_never_fails(spark):
    df = messages_df(spark, [("1", "x", "0801", 0, 0), ("2", "x", "08", 1, 1), ("3", "x", "", 2, 2)])
    got = sorted(tuple(r) for r in msg.classify_payloads(df).select("message_id", "valid", "number").collect())
    assert got == [("1", True, 1), ("2", False, None), ("3", False, None)]


def test_global_mean_empty_topic_gives_no_row(spark):
    df = messages_df(spark, [("1", "numbers-pb", "0801", 0, 0)])
    assert win.global_mean(msg.with_number(msg.on_topic(df, "nothing"))).collect() == []
    assert win.global_mean(msg.with_number(df)).first().mean == 1.0


def test_window_means_and_event_time(spark):
    rows = [
        ("1", "numbers-pb", "0802", 10, 5),
        ("2", "numbers-pb", "0804", 50, 50),
        ("3", "numbers-pb", "0806", 75, 40),  # published in minute 0, arrived after it closed
        ("4", "numbers-pb", "0808", 130, 125),
    ]
    df = msg.with_number(messages_df(spark, rows))
    arrival = sorted((r.window_start.minute, r.mean) for r in win.window_means(df, "arrival_time").collect())
    assert arrival == [(0, 3.0), (1, 6.0), (2, 8.0)]
    on_time = sorted((r.window_start.minute, r.mean) for r in win.window_means(win.on_time(df, "publish_time", "arrival_time"), "publish_time").collect())
    assert on_time == [(0, 3.0), (2, 8.0)]


def test_conform_follows_declared_schema(spark):
    schema = spark.createDataFrame(
        [("t", 2, "mean", "float64", "required"), ("t", 1, "n", "INT64", None), ("t", 3, "extra", "STRING", "NULLABLE"),
         ("t", 1, "n", "INT64", None), ("u", 1, "x", "STRING", "REQUIRED")],
        "target string, ordinal int, field_name string, field_type string, mode string",
    )
    fields = declared_fields(schema, "t")
    assert [(f.name, f.spark_type, f.required) for f in fields] == [("n", "bigint", False), ("mean", "double", True), ("extra", "string", False)]
    rows = spark.createDataFrame([(1.5, 3, "drop me")], "mean double, n int, other string")
    out = conform(rows, fields)
    assert out.columns == ["n", "mean", "extra"] and [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "string"]
    assert tuple(out.first()) == (3, 1.5, None)
    with pytest.raises(Exception, match="null in required field mean"):
        conform(spark.createDataFrame([(None, 1)], "mean double, n int"), fields).collect()
    with pytest.raises(ValueError, match="required field 'x'"):
        conform(rows, declared_fields(schema, "u"))


def test_conform_window_means_job(spark, sf_small):
    out = jobs.conform_window_means(spark, sf_small)
    assert out.columns == ["window_start", "window_end", "mean", "n"]
    batch = {r.window_start: r.mean for r in jobs.windowed_mean_batch(spark, sf_small).collect()}
    assert {r.window_start: r.mean for r in out.collect()} == batch


def test_stamp_arrival_time_within_run(spark, sf_small):
    start = dt.datetime.now(dt.timezone.utc)
    rows = jobs.stamp_arrival_time(spark, sf_small).collect()
    end = dt.datetime.now(dt.timezone.utc)
    assert rows and all(start <= r.stamped_at.replace(tzinfo=dt.timezone.utc) <= end for r in rows)


def test_windows_do_not_depend_on_session_time_zone(spark, sf_small):
    def instants(df, cols):
        return sorted(tuple(r[c].timestamp() if hasattr(r[c], "timestamp") else r[c] for c in cols) for r in df.collect())

    before = instants(jobs.windowed_mean_batch(spark, sf_small), ["window_start", "mean"])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = instants(jobs.windowed_mean_batch(spark, sf_small), ["window_start", "mean"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before


def test_declared_schema_errors(spark):
    schema = spark.createDataFrame(
        [("t", 1, "x", "GEOGRAPHY", "NULLABLE")], "target string, ordinal int, field_name string, field_type string, mode string"
    )
    with pytest.raises(ValueError, match="no declared schema"):
        declared_fields(schema, "missing")
    with pytest.raises(ValueError, match="unsupported declared type"):
        conform(spark.createDataFrame([("a",)], "x string"), declared_fields(schema, "t"))


@pytest.mark.parametrize("length", ["80" * 9 + "01", "FF" * 9 + "01", "05"])
def test_impossible_field_lengths_are_malformed(spark, length):
    # A number, then field 2 with a length of 2^63, 2^64 - 1, or one past the payload's end.
    payload = bytes.fromhex("0801" + "12" + length + "00" * 4)
    rows = spark.createDataFrame([("a", payload)], "message_id string, payload binary")
    assert [tuple(r) for r in msg.classify_payloads(rows).select("valid", "number").collect()] == [(False, None)]


def test_appends_under_one_name_share_a_table(spark, sf_small):
    import uuid

    from countwise.plans import steps

    name = f"append-{uuid.uuid4().hex[:8]}"
    once = steps.sink_table_append(spark, sf_small, run_name=name).count()
    assert once > 0 and steps.sink_table_append(spark, sf_small, run_name=name).count() == 2 * once
    assert steps.project_mean_row(spark, sf_small).agg({"mean": "sum"}).first()[0] == pytest.approx(
        jobs.windowed_mean_batch(spark, sf_small).agg({"mean": "sum"}).first()[0]
    )
