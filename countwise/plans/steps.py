"""Single steps of the three pipelines, runnable on their own over the tables.

Each step is a job of ``(spark, data_dir)`` so it can be inspected, tested and
timed apart from the pipeline it belongs to: the SQL read of recent reports,
the filters and projections of the regional job, the explicit join and
co-group forms, per-line measures, sinks that write and read back, and the
window assignment of the stream job.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.numbers import int_or_zero
from countwise.functions.payloads import encode_number
from countwise.functions.formats import region_label
from countwise.functions.text import is_blank, utf16_length, words
from countwise.operators import conform as conform_ops
from countwise.operators import messages as msg
from countwise.operators import regional as reg
from countwise.operators import windows as win
from countwise.plans.jobs import messages_of, case_reports_of, text_lines_of
from countwise.plans.workspace import run_folder
from countwise.sources.sinks import read_text_lines, write_text_lines
from countwise.sources.tables import read_table, stream_table
from countwise.streaming import topics
from countwise.streaming.tables import append_to_table

# Every character that is not a letter: the separators between words.
NON_LETTER_RUN_PATTERN = r"[^\p{L}]+"

RECENT_REPORTS_SQL = """
SELECT *
FROM {reports}
WHERE country_code = :country AND date > date_sub(:as_of, :days)
"""


# ------------------------------------------------------------------ case reports


def scan_sql_query(
    spark: SparkSession,
    data_dir: str,
    country: str = reg.DEFAULT_COUNTRY,
    days: int = reg.DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """One country's recent reports, read with SQL and bound parameters (no
    string formatting of values); Catalyst pushes both predicates into the scan."""
    return spark.sql(
        RECENT_REPORTS_SQL,
        args={"country": country, "as_of": as_of or dt.date.today(), "days": days},
        reports=case_reports_of(spark, data_dir),
    )


def filter_country(spark: SparkSession, data_dir: str, country: str = reg.DEFAULT_COUNTRY) -> DataFrame:
    """Reports of one country, every date."""
    return case_reports_of(spark, data_dir).where(F.col("country_code") == F.lit(country))


def filter_trailing_days(
    spark: SparkSession, data_dir: str, days: int = reg.DEFAULT_DAYS, as_of: dt.date | str | None = None
) -> DataFrame:
    """Reports dated after ``as_of`` minus ``days``, every country, future dates kept."""
    return case_reports_of(spark, data_dir).where(reg.trailing_days("date", days, as_of))


def project_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """``date, confirmed, location, subregion_name`` for every report."""
    return reg.case_records(case_reports_of(spark, data_dir))


def project_key_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """``location, value`` for every report: the lenient parse of ``new_confirmed``."""
    return reg.location_values(case_reports_of(spark, data_dir)).select("location", "value")


def project_key_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """``location, name`` for every report, a null name read as ''."""
    return reg.location_values(case_reports_of(spark, data_dir)).select("location", "name")


def int_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """``location_key, date, new_confirmed, value``: each raw count beside its parse."""
    return case_reports_of(spark, data_dir).select(
        "location_key", "date", "new_confirmed", int_or_zero("new_confirmed").alias("value")
    )


def _recent_values(spark: SparkSession, data_dir: str, as_of: dt.date | str | None) -> DataFrame:
    return reg.location_values(reg.recent_reports(case_reports_of(spark, data_dir), as_of=as_of))


def distinct_pairs(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """``location, name``: distinct pairs among one country's recent reports."""
    return _recent_values(spark, data_dir, as_of).select("location", "name").distinct()


def mean_per_key(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """``location, mean``: mean value per location over one country's recent reports."""
    return reg.mean_per_location(_recent_values(spark, data_dir, as_of))


def join_names_to_means(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The regional mean written as a join of distinct names and per-location means."""
    values = _recent_values(spark, data_dir, as_of)
    names = values.select("location", "name").distinct()
    return reg.join_names_to_means(names, reg.mean_per_location(values))


def cogroup_by_key(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """``location, names, values`` built by the general co-group of two inputs:
    distinct names of every date, and recent values."""
    reports = filter_country(spark, data_dir)
    names = reports.select(F.col("location_key").alias("location"), reg.name_or_empty().alias("name")).distinct()
    values = reg.location_values(reg.recent_reports(reports, as_of=as_of)).select("location", "value")
    grouped = reg.cogroup_by_key(names, values, "location", "name", "value")
    return grouped.select(
        "location", F.sort_array("left").alias("names"), F.sort_array("right").alias("values")
    )


def format_region_label(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """``location, name, label``: ``location:(name)`` for every distinct location
    and region name of one country's recent reports."""
    pairs = _recent_values(spark, data_dir, as_of).select("location", "name").distinct()
    return pairs.select("location", "name", region_label("location", "name").alias("label"))


def conform_to_schema(
    spark: SparkSession, data_dir: str, target: str = "regional_means", as_of: dt.date | str | None = None
) -> DataFrame:
    """The regional means held to the declared schema of ``target``."""
    means = reg.regional_mean(case_reports_of(spark, data_dir), as_of=as_of)
    fields = conform_ops.declared_fields(read_table(spark, data_dir, "sink_fields"), target)
    return conform_ops.conform(means, fields, target)


# ------------------------------------------------------------------ text lines


def split_on_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, tokens``: each line split on runs of non-letters, empty
    strings at the ends kept, case kept."""
    return text_lines_of(spark, data_dir).select(
        "path", "line_no", F.split("line", NON_LETTER_RUN_PATTERN, -1).alias("tokens")
    )


def filter_nonempty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, token``: the non-empty tokens of every line, case kept."""
    tokens = F.split("line", NON_LETTER_RUN_PATTERN, -1)
    return (
        text_lines_of(spark, data_dir)
        .select("path", "line_no", F.explode(tokens).alias("token"))
        .where(F.col("token") != F.lit(""))
    )


def lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, words``: each line's letter runs, lower-cased after splitting."""
    return text_lines_of(spark, data_dir).select("path", "line_no", words("line").alias("words"))


def utf16_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, length``: each line's length in UTF-16 units."""
    return text_lines_of(spark, data_dir).select("path", "line_no", utf16_length("line").alias("length"))


def blank_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, blank``: whether each line is blank once trimmed."""
    return text_lines_of(spark, data_dir).select("path", "line_no", is_blank("line").alias("blank"))


def sink_text_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line to a text folder and read it back: ``line``.

    The round trip is exact for lines without a line feed, which is what a
    line reader produces; a line holding one would come back as two.
    """
    folder = run_folder(spark, "sink_text_shards")
    write_text_lines(text_lines_of(spark, data_dir), f"{folder}/lines")
    return read_text_lines(spark, f"{folder}/lines")


# ------------------------------------------------------------------ messages


def tumbling_window(spark: SparkSession, data_dir: str, size: str = win.DEFAULT_WINDOW) -> DataFrame:
    """``message_id, arrival_time, window_start, window_end`` for every protobuf
    message: its epoch-aligned, half-open window of arrival."""
    w = F.window("arrival_time", size)
    return messages_of(spark, data_dir, msg.PROTO_TOPIC).select(
        "message_id", "arrival_time", w.start.alias("window_start"), w.end.alias("window_end")
    )


def project_mean_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mean``: the per-minute means of the protobuf topic as one-column rows,
    their windows dropped, the shape of the output table's rows."""
    means = win.window_means(msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC)), "arrival_time")
    return means.select("mean")


def drop_late_rows(spark: SparkSession, data_dir: str, size: str = win.DEFAULT_WINDOW) -> DataFrame:
    """``message_id, publish_time, arrival_time``: protobuf messages that arrived
    before the window of their publish time closed (zero allowed lateness)."""
    rows = messages_of(spark, data_dir, msg.PROTO_TOPIC).select("message_id", "publish_time", "arrival_time")
    return win.on_time(rows, "publish_time", "arrival_time", size)


def sink_table_append(spark: SparkSession, data_dir: str, run_name: str | None = None) -> DataFrame:
    """Append per-minute means to a catalogue table, creating it on the first
    append; returns the table. Runs under one ``run_name`` append to the same
    table, which holds exactly its declared columns."""
    folder = run_folder(spark, "sink_table_append", run_name)
    means = win.window_means(msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC)), "arrival_time")
    means.write.mode("append").parquet(f"{folder}/means")
    name = "window_means_" + re.sub(r"\W", "_", folder.rsplit("/", 1)[-1])
    arriving = spark.readStream.schema(means.schema).parquet(f"{folder}/means")
    append_to_table(arriving, name, f"{folder}/table", f"{folder}/checkpoint")
    return spark.table(name)


def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every protobuf message's number, re-encoded canonically, to a
    topic folder; returns what the folder holds."""
    folder = run_folder(spark, "sink_topic")
    published = msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC)).select(
        "message_id", encode_number("number").alias("payload"), "publish_time"
    )
    published.write.parquet(f"{folder}/topic")
    return topics.read_topic(spark, f"{folder}/topic")


def stream_read_topic(spark: SparkSession, data_dir: str, run_name: str | None = None) -> DataFrame:
    """Read the protobuf topic as a stream and land its messages, payloads
    untouched, in a checkpointed table: ``message_id, payload, publish_time``.
    A later run under the same ``run_name`` reads new messages only."""
    folder = run_folder(spark, "stream_read_topic", run_name)
    rows = msg.on_topic(stream_table(spark, data_dir, "bus_messages"), msg.PROTO_TOPIC).select(
        "message_id", "payload", "publish_time"
    )
    topics.append_to_folder(rows, f"{folder}/topic", f"{folder}/checkpoint")
    return topics.read_topic(spark, f"{folder}/topic")


__all__ = [
    "blank_flags",
    "cogroup_by_key",
    "conform_to_schema",
    "distinct_pairs",
    "drop_late_rows",
    "filter_country",
    "filter_nonempty_tokens",
    "filter_trailing_days",
    "format_region_label",
    "int_or_default",
    "join_names_to_means",
    "lowercase_tokens",
    "mean_per_key",
    "project_key_measure",
    "project_key_name",
    "project_mean_row",
    "project_record",
    "scan_sql_query",
    "sink_table_append",
    "sink_text_shards",
    "sink_topic",
    "split_on_non_letters",
    "stream_read_topic",
    "tumbling_window",
    "utf16_lengths",
]
