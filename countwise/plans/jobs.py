"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the tables
(``text_lines``, ``text_blobs``, ``pair_groups``, ``case_reports``,
``bus_messages``, ``sink_fields``) and returns its result as a DataFrame.
Jobs that write files (text outputs, output tables, topic folders, stream
checkpoints) put them in a fresh folder under the session's shared checkpoint
folder and return the result read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from countwise.functions.payloads import encode_number, encode_text
from countwise.functions.text import is_blank, utf16_length
from countwise.operators import conform as conform_ops
from countwise.operators import messages as msg
from countwise.operators import regional as reg
from countwise.operators import text as txt
from countwise.operators import windows as win
from countwise.plans.workspace import run_folder
from countwise.sources.current import read_current
from countwise.sources.kafka import write_kafka_records
from countwise.sources.sinks import read_text_lines, stage, write_text_lines
from countwise.sources.tables import lines_of_bodies, read_table, read_text_files, stream_table
from countwise.streaming import clock, counters, late_rows, reports, topics, windowed

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ text lines


def text_lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, line`` of the ``text_lines`` table."""
    return read_table(spark, data_dir, "text_lines").select("path", "line_no", "line")


def _metric_columns(line: str):
    length = utf16_length(line)
    return [
        F.count_if(is_blank(line)).alias("blank_lines"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(length).alias("total_length"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.avg(length).alias("mean_length"),
    ]


def line_metrics(lines: DataFrame, name: str = "input_lines", line: str = "line") -> tuple[DataFrame, Observation]:
    """Attach job metrics to a lines DataFrame: blank-line count and the
    line-length distribution (count, sum, min, max, mean), filled in by the
    first action that reads the lines."""
    obs = Observation(name)
    return lines.observe(obs, *_metric_columns(line)), obs


def observed_metrics(obs: Observation, lines: DataFrame, line: str = "line") -> dict:
    """The metrics an action filled in; an input with no partitions at all never
    fills them, and then they are computed directly (all counts 0)."""
    try:
        return obs.get
    except Exception:
        return lines.agg(*_metric_columns(line)).first().asDict()


# Name and type of each input line metric.
METRIC_TYPES = {
    "blank_lines": "bigint",
    "n_lines": "bigint",
    "total_length": "bigint",
    "shortest": "bigint",
    "longest": "bigint",
    "mean_length": "double",
}


def metrics_row(spark: SparkSession, metrics: dict) -> DataFrame:
    """The metrics as a one-row table."""
    return spark.range(1).select(*[F.lit(metrics.get(k)).cast(t).alias(k) for k, t in METRIC_TYPES.items()])


def frequent_words_to_text(
    lines: DataFrame, folder: str, threshold: int = txt.DEFAULT_THRESHOLD, line: str = "line"
) -> tuple[DataFrame, DataFrame, dict]:
    """Count words, keep those above ``threshold``, and write ``word: n`` lines.

    The input's line metrics (blank lines, line-length count, sum, min, max
    and mean) are gathered while the words are counted, logged, and saved as a
    one-row table in ``folder/metrics``. Returns the counts and the
    written lines (both read back from ``folder``) and the metrics.
    """
    spark = lines.sparkSession
    observed, obs = line_metrics(lines, line=line)
    counts = stage(txt.word_frequency(observed, line, threshold), f"{folder}/counts")
    metrics = observed_metrics(obs, lines, line)
    log.info("input line metrics: %s", metrics)
    metrics_row(spark, metrics).write.mode("errorifexists").parquet(f"{folder}/metrics")
    write_text_lines(txt.word_count_lines(counts), f"{folder}/lines")
    return counts, read_text_lines(spark, f"{folder}/lines"), metrics


def word_frequency(spark: SparkSession, data_dir: str, threshold: int = txt.DEFAULT_THRESHOLD) -> DataFrame:
    """Words occurring more than ``threshold`` times in ``text_lines``: ``word, n``.

    Also writes the ``word: n`` lines and logs the input's line metrics.
    """
    counts, _, _ = frequent_words_to_text(text_lines_of(spark, data_dir), run_folder(spark, "word_frequency"), threshold)
    return counts


def word_frequency_lines(spark: SparkSession, data_dir: str, threshold: int = txt.DEFAULT_THRESHOLD) -> DataFrame:
    """The ``word: n`` lines the word-frequency job writes, read back: ``line``."""
    _, written, _ = frequent_words_to_text(
        text_lines_of(spark, data_dir), run_folder(spark, "word_frequency_lines"), threshold
    )
    return written


def word_frequency_of_files(
    spark: SparkSession, output: str, pattern: str, threshold: int = txt.DEFAULT_THRESHOLD
) -> dict:
    """Word frequency over text files: read every file ``pattern`` matches (failing
    when none does), write ``word: n`` lines under ``output``, return the metrics."""
    if not output:
        raise ValueError("an output location is required")
    _, _, metrics = frequent_words_to_text(read_text_files(spark, pattern), output, threshold)
    return metrics


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n`` for every distinct lower-cased word of ``text_lines``."""
    return txt.count_words(text_lines_of(spark, data_dir))


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, position, word`` per word occurrence of ``text_lines``."""
    return txt.extract_words(text_lines_of(spark, data_dir), keep=["path", "line_no"])


def word_frequency_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, word, n``: word counts within each source file."""
    return txt.word_counts_per_group(text_lines_of(spark, data_dir), "path")


def tf_idf_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, word, weight``: how characteristic each word is of each source file."""
    counts = stage(word_frequency_per_file(spark, data_dir), f"{run_folder(spark, 'tf_idf_per_file')}/counts")
    return txt.tf_idf(counts)


def line_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_lines, total, shortest, longest, mean`` of line lengths in UTF-16 units."""
    return txt.line_length_stats(text_lines_of(spark, data_dir))


def count_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``blank_lines``: lines holding nothing above U+0020."""
    return txt.count_blank_lines(text_lines_of(spark, data_dir))


def line_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, n_lines, blank_lines, total, longest`` for each source file."""
    return txt.line_stats_per_group(text_lines_of(spark, data_dir), "path")


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, length`` for the median, 90th and 99th percentile of line length."""
    return txt.line_length_quantiles(text_lines_of(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_words``: sketch estimate of the number of distinct words."""
    return txt.approx_distinct_words(text_lines_of(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str, threshold: int = txt.DEFAULT_THRESHOLD) -> DataFrame:
    """``word, n`` for words above ``threshold`` with counts inside a 0.0001-of-total bound."""
    return txt.frequent_words_within(text_lines_of(spark, data_dir), threshold=threshold)


# ------------------------------------------------------------------ file bodies


def blob_lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """``blob_id, line_no, line`` of every body in the ``text_blobs`` table."""
    return lines_of_bodies(read_table(spark, data_dir, "text_blobs"))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``blob_id, line_no, line`` for every line of the raw bodies in ``text_blobs``."""
    return blob_lines_of(spark, data_dir)


def word_frequency_from_blobs(spark: SparkSession, data_dir: str, threshold: int = txt.DEFAULT_THRESHOLD) -> DataFrame:
    """Frequent words over the lines of raw bodies; also writes ``word: n`` lines."""
    counts, _, _ = frequent_words_to_text(
        blob_lines_of(spark, data_dir), run_folder(spark, "word_frequency_from_blobs"), threshold
    )
    return counts


def flatten_grouped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line``: one ``n:word`` line per pair in ``pair_groups``."""
    return txt.flatten_grouped_pairs(read_table(spark, data_dir, "pair_groups"))


# ------------------------------------------------------------------ case reports


def case_reports_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``case_reports`` table."""
    return read_table(spark, data_dir, "case_reports")


def regional_means_to_text(means: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stage the means and write ``location:(name);mean`` lines; returns both, read back."""
    staged = stage(means, f"{folder}/means")
    write_text_lines(reg.regional_mean_lines(staged), f"{folder}/lines")
    return staged, read_text_lines(means.sparkSession, f"{folder}/lines")


def regional_mean(
    spark: SparkSession,
    data_dir: str,
    country: str = reg.DEFAULT_COUNTRY,
    days: int = reg.DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """``location, name, mean``: trailing mean daily new cases of one country's
    locations, one row per region name. Also writes the ``location:(name);mean`` lines."""
    means = reg.regional_mean(case_reports_of(spark, data_dir), country, days, as_of)
    staged, _ = regional_means_to_text(means, run_folder(spark, "regional_mean"))
    return staged


def regional_mean_lines(
    spark: SparkSession,
    data_dir: str,
    country: str = reg.DEFAULT_COUNTRY,
    days: int = reg.DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """The ``location:(name);mean`` lines of the regional-mean job, read back: ``line``."""
    means = reg.regional_mean(case_reports_of(spark, data_dir), country, days, as_of)
    _, written = regional_means_to_text(means, run_folder(spark, "regional_mean_lines"))
    return written


def regional_mean_latest(
    spark: SparkSession,
    data_dir: str,
    country: str = reg.DEFAULT_COUNTRY,
    days: int = reg.DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """``location, name, mean`` like :func:`regional_mean`, but each location and
    day counts once, by its latest restatement."""
    return reg.regional_mean_latest(case_reports_of(spark, data_dir), country, days, as_of)


def regional_mean_by_country(
    spark: SparkSession, data_dir: str, days: int = reg.DEFAULT_DAYS, as_of: dt.date | str | None = None
) -> DataFrame:
    """``country_code, location, name, mean`` for every country's locations."""
    return reg.regional_mean(case_reports_of(spark, data_dir), None, days, as_of)


def recent_case_records(
    spark: SparkSession,
    data_dir: str,
    country: str = reg.DEFAULT_COUNTRY,
    days: int = reg.DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """``date, confirmed, location, subregion_name``: one country's recent reports."""
    return reg.case_records(reg.recent_reports(case_reports_of(spark, data_dir), country, days, as_of))


def weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``location, date, cases, incidence``: new cases of seven days per 100,000 people."""
    return reg.weekly_incidence(case_reports_of(spark, data_dir))


def distinct_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``location, name``: every distinct location and region-name pairing."""
    return reg.distinct_location_names(case_reports_of(spark, data_dir))


def cogroup_by_location(
    spark: SparkSession,
    data_dir: str,
    country: str = reg.DEFAULT_COUNTRY,
    days: int = reg.DEFAULT_DAYS,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """``location, names, values``: names ever seen beside recent daily values."""
    return reg.cogroup_names_and_recent_values(case_reports_of(spark, data_dir), country, days, as_of)


# ------------------------------------------------------------------ bus messages


def messages_of(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Messages of one topic of the ``bus_messages`` table."""
    return msg.on_topic(read_table(spark, data_dir, "bus_messages"), topic)


def decode_proto_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``message_id, number`` for the protobuf topic; a malformed payload fails the job."""
    return msg.decode_proto_payloads(messages_of(spark, data_dir, msg.PROTO_TOPIC))


def encode_proto_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``message_id, payload``: each message's number re-encoded canonically."""
    rows = msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC))
    return rows.select("message_id", encode_number("number").alias("payload"))


def decode_text_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``message_id, text`` for the text topic."""
    return msg.decode_text_payloads(messages_of(spark, data_dir, msg.TEXT_TOPIC))


def encode_text_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``message_id, payload``: each protobuf message's number as decimal text."""
    rows = msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC))
    return rows.select("message_id", encode_text("number").alias("payload"))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mean`` of every number on the protobuf topic; no row for an empty topic."""
    return win.global_mean(msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC)))


def windowed_mean_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_start, window_end, mean`` per minute of arrival, every window included."""
    return win.window_means(msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC)), "arrival_time")


def windowed_mean_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_start, window_end, mean`` per minute of publish time, leaving out
    messages that arrived after their window had closed."""
    rows = win.on_time(msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC)), "publish_time", "arrival_time")
    return win.window_means(rows, "publish_time")


def stamp_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``message_id, number, stamped_at``: decoded messages stamped with the job's clock."""
    rows = msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC)).select("message_id", "number")
    return msg.stamp_arrival(rows, "stamped_at")


def conform_window_means(spark: SparkSession, data_dir: str, target: str = "window_means_wide") -> DataFrame:
    """Per-minute ``mean`` and count ``n`` held to the declared schema of ``target``."""
    rows = msg.with_number(messages_of(spark, data_dir, msg.PROTO_TOPIC))
    means = win.window_means(rows, "arrival_time", with_count=True)
    fields = conform_ops.declared_fields(read_table(spark, data_dir, "sink_fields"), target)
    return conform_ops.conform(means, fields, target)


def quarantine_proto_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``message_id, valid, number`` for the import topic, never failing.

    Writes valid rows (``message_id, number``) to a decoded table and malformed
    messages, unchanged, to a quarantine table.
    """
    folder = run_folder(spark, "quarantine_proto_payloads")
    classified = stage(msg.classify_payloads(messages_of(spark, data_dir, msg.PROTO_IMPORT_TOPIC)), f"{folder}/classified")
    classified.where(F.col("valid")).select("message_id", "number").write.parquet(f"{folder}/decoded")
    classified.where(~F.col("valid")).drop("valid", "number").write.parquet(f"{folder}/quarantine")
    return classified.select("message_id", "valid", "number")


def delivery_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, messages and delays of each topic and hour, to choose a stream's lateness."""
    return msg.delivery_delays(read_table(spark, data_dir, "bus_messages"))


def migrate_topics_to_kafka(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every message of every topic once; returns the records.

    They are written to a topic folder that a stream can read, and from there
    to Kafka if ``bootstrap_servers`` names a cluster.
    """
    folder = run_folder(spark, "migrate_topics_to_kafka")
    records = stage(msg.kafka_records(read_table(spark, data_dir, "bus_messages")), f"{folder}/topics")
    if bootstrap_servers:
        write_kafka_records(records, bootstrap_servers)
    return records


# ------------------------------------------------------------------ streams
#
# Each stream job drains what is available and stops. With ``run_name`` its
# outputs and checkpoint live in a fixed folder, so running it again under the
# same name picks up only what arrived since, without repeating a row.


def windowed_mean(
    spark: SparkSession, data_dir: str, target: str = "window_means", run_name: str | None = None
) -> DataFrame:
    """Stream the protobuf topic and append each closed minute's mean to an
    output table held to ``target``'s declared schema; returns the emitted
    ``window_start, window_end, mean``.

    All pending files form one micro-batch: a later one would judge its rows by
    the watermark that the files before it left, whatever order they came in.
    """
    folder = run_folder(spark, "windowed_mean", run_name)
    fields = conform_ops.declared_fields(read_table(spark, data_dir, "sink_fields"), target)
    means = windowed.closed_window_means(stream_table(spark, data_dir, "bus_messages"), "arrival_time")
    windowed.append_window_means(means, fields, f"{folder}/out", f"{folder}/checkpoint", target)
    return windowed.read_window_means(spark, f"{folder}/out")


def windowed_mean_arrival_clock(
    spark: SparkSession, data_dir: str, target: str = "window_means", max_wait_seconds: float | None = None
) -> DataFrame:
    """The stream job windowing by the reader's clock instead of a stored time.

    Each micro-batch is stamped when read, and its numbers are averaged per
    one-minute window of those stamps. A timer closes each window once its minute
    is over. The job stops when the closed windows hold every message of the topic,
    up to a minute after the input ends, and returns the emitted ``window_start,
    window_end, mean``; an empty topic gives none. With ``max_wait_seconds`` it
    fails, rather than return part of the result, if that takes longer.
    """
    folder = run_folder(spark, "windowed_mean_arrival_clock")
    fields = conform_ops.declared_fields(read_table(spark, data_dir, "sink_fields"), target)
    expected = messages_of(spark, data_dir, msg.PROTO_TOPIC).count()
    means = clock.clock_window_means(stream_table(spark, data_dir, "bus_messages"))
    query = windowed.append_window_means(
        means, fields, f"{folder}/out", f"{folder}/checkpoint", target, once=False, interval="1 second"
    )
    clock.await_messages(spark, query, f"{folder}/out", expected, max_wait_seconds)
    return windowed.read_window_means(spark, f"{folder}/out")


def windowed_mean_late_rows(spark: SparkSession, data_dir: str, run_name: str | None = None) -> DataFrame:
    """Per-minute means of the protobuf topic by publish time, replayed in its real
    deliveries, and every row that came too late for its minute."""
    folder = run_folder(spark, "windowed_mean_late_rows", run_name)
    late_rows.replay_deliveries(
        messages_of(spark, data_dir, msg.PROTO_TOPIC), read_table(spark, data_dir, "delivery_batches"), folder
    )
    return late_rows.read_means_and_late_rows(spark, folder)


def consume_text_topic(spark: SparkSession, data_dir: str, run_name: str | None = None) -> DataFrame:
    """Stream the text topic into an output table: ``message_id, publish_time, text``."""
    folder = run_folder(spark, "consume_text_topic", run_name)
    topics.consume_text_topic(stream_table(spark, data_dir, "bus_messages"), f"{folder}/delivered", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/delivered")


def publish_text_topic(spark: SparkSession, data_dir: str, run_name: str | None = None) -> DataFrame:
    """Publish the protobuf topic's numbers as text messages; returns what was published."""
    folder = run_folder(spark, "publish_text_topic", run_name)
    topics.publish_text_topic(stream_table(spark, data_dir, "bus_messages"), f"{folder}/topic", f"{folder}/checkpoint")
    return topics.read_topic(spark, f"{folder}/topic")


def publish_proto_topic(spark: SparkSession, data_dir: str, run_name: str | None = None) -> DataFrame:
    """Import the protobuf import topic: publish well-formed messages canonically,
    quarantine the rest; returns what was published."""
    folder = run_folder(spark, "publish_proto_topic", run_name)
    topics.import_numbers(stream_table(spark, data_dir, "bus_messages"), f"{folder}/imported", f"{folder}/checkpoint")
    return topics.read_imported(spark, f"{folder}/imported")


def line_length_stats_stream(spark: SparkSession, data_dir: str, run_name: str | None = None) -> DataFrame:
    """Keep line figures current over a stream of ``text_lines``; returns the latest."""
    folder = run_folder(spark, "line_length_stats_stream", run_name)
    lines = stream_table(spark, data_dir, "text_lines")
    counters.running_line_figures(lines, f"{folder}/figures", f"{folder}/checkpoint")
    return counters.current_line_figures(spark, f"{folder}/figures")


def word_frequency_stream(
    spark: SparkSession, data_dir: str, threshold: int = txt.DEFAULT_THRESHOLD, run_name: str | None = None
) -> DataFrame:
    """Keep frequent-word counts current in one table over a stream of ``text_lines``; returns that table."""
    folder = run_folder(spark, "word_frequency_stream", run_name)
    lines = stream_table(spark, data_dir, "text_lines")
    counters.running_word_frequency(lines, f"{folder}/counts", f"{folder}/checkpoint", threshold=threshold)
    return counters.current_word_frequency(spark, f"{folder}/counts")


def current_case_reports(spark: SparkSession, data_dir: str, run_name: str | None = None) -> DataFrame:
    """Keep the current version of every case report from a stream of versions; returns the current table."""
    folder = run_folder(spark, "current_case_reports", run_name)
    reports.keep_current_reports(stream_table(spark, data_dir, "case_reports"), f"{folder}/reports", f"{folder}/checkpoint")
    schema = read_table(spark, data_dir, "case_reports").schema.add("versions", "long")
    return read_current(spark, f"{folder}/reports", schema)
