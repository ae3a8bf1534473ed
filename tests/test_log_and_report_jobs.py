"""Incidence, tf-idf, delivery delays, record export and the current-report table, on small rows and against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from countwise.operators import messages as msg
from countwise.operators.regional import weekly_incidence
from countwise.operators.text import tf_idf
from countwise.plans import jobs
from countwise.streaming.reports import keep_current_reports

REPORT = "location_key string, date date, new_confirmed string, population bigint, last_update timestamp"


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour)


def test_incidence_takes_latest_versions_and_skips_missing_days(spark):
    rows = [
        ("A", dt.date(2024, 5, 1), "10", 1000, _at(1)),
        ("A", dt.date(2024, 5, 1), "4", 2000, _at(9)),
        ("A", dt.date(2024, 5, 1), "4", 2000, _at(9)),
        ("A", dt.date(2024, 5, 7), " 5", 2000, _at(8)),
        ("A", dt.date(2024, 5, 8), "-1", 0, _at(8)),
        ("B", dt.date(2024, 5, 8), "7", None, _at(8)),
    ]
    got = {(r.location, r.date.day): (r.cases, r.incidence) for r in weekly_incidence(spark.createDataFrame(rows, REPORT)).collect()}
    assert got == {("A", 1): (4, 200.0), ("A", 7): (4, 200.0), ("A", 8): (-1, None), ("B", 8): (7, None)}


def test_tf_idf_weights(spark):
    counts = [("x", "a", 3), ("x", "b", 1), ("y", "a", 5)]
    got = {(r.path, r.word): r.weight for r in tf_idf(spark.createDataFrame(counts, "path string, word string, n long")).collect()}
    assert got == pytest.approx({("x", "a"): 0.0, ("x", "b"): math.log(2) / 4, ("y", "a"): 0.0})


def test_delivery_delays_match_plain_counts(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/bus_messages.parquet").selectExpr(
        "topic", "message_id", "unix_micros(publish_time)", "unix_micros(arrival_time)"
    )
    groups = defaultdict(set)
    for topic, message, published, arrived in {tuple(r) for r in rows.collect()}:
        groups[topic, published // 3_600_000_000].add((message, arrived - published, arrived))
    found = jobs.delivery_delay_by_hour(spark, sf_small).selectExpr("*", "unix_micros(hour) div 3600000000 AS h").collect()
    assert len(found) == len(groups)
    for r in found:
        mine = groups[r.topic, r.h]
        delays = [d for _, d, _ in mine]
        assert (r.deliveries, r.messages, r.max_delay) == (len(mine), len({m for m, _, _ in mine}), max(delays))
        assert sum(d < r.p99_delay for d in delays) <= 0.995 * len(mine)
        assert sum(d <= r.p99_delay for d in delays) >= 0.985 * len(mine)


def test_records_keep_the_first_delivery_and_named_headers(spark):
    schema = (
        "topic string, message_id string, ordering_key string, payload binary, "
        "attributes array<struct<key: string, value: string>>, publish_time timestamp, arrival_time timestamp"
    )
    published = dt.datetime(2024, 5, 1, 0, 0, 0, 123456)
    rows = [
        ("t", "1", None, b"late", None, published, _at(3)),
        ("t", "1", "k", b"", [("a", None), None, (None, "x"), ("a", "b")], published, _at(2)),
        ("u", "1", None, b"u", [(None, "x")], published, _at(2)),
    ]
    t, u = msg.kafka_records(spark.createDataFrame(rows, schema)).orderBy("topic").collect()
    assert (bytes(t.key), bytes(t.value), t.timestamp.microsecond) == (b"k", b"", 123000)
    assert [(h.key, h.value and bytes(h.value)) for h in t.headers] == [("a", None), ("a", b"b")]
    assert (u.key, u.headers) == (None, None)


def test_current_reports_ignore_order_and_survive_restarts(spark, scratch):
    def arrive(*rows):
        spark.createDataFrame(rows, REPORT).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(REPORT).parquet(f"{scratch}/in")
        keep_current_reports(stream, f"{scratch}/out", f"{scratch}/checkpoint")
        return sorted((r.location_key, r.new_confirmed, r.versions) for r in spark.read.parquet(f"{scratch}/out").collect())

    day = dt.date(2024, 5, 1)
    newest = ("A", day, None, 5, _at(9))
    assert arrive(newest, newest) == [("A", None, 1)]
    assert arrive(("A", day, "3", 5, _at(2)), newest, ("B", day, "1", 5, _at(2))) == [("A", None, 2), ("B", "1", 1)]
