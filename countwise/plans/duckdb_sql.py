"""DuckDB SQL stating what some of the jobs return, used to test them.

Each ``sql/*.sql`` file computes the result of one or more jobs (``SQL_FILES``
maps job names to files) over views named after the input tables, in UTC.
SQL exists only where it can state the result exactly; jobs whose results
depend on byte-level codecs (UTF-8 repair, protobuf varints) or on sketches
have none.
"""

from __future__ import annotations

from importlib import resources

from countwise.functions.numbers import non_ascii_digits

# Job name -> SQL file computing its result.
SQL_FILES = {
    "word_frequency": "word_frequency",
    "word_frequency_stream": "word_frequency",
    "word_frequency_lines": "word_frequency_lines",
    "count_words": "count_words",
    "extract_words": "extract_words",
    "word_frequency_per_file": "word_frequency_per_file",
    "line_length_stats": "line_length_stats",
    "count_blank_lines": "count_blank_lines",
    "line_stats_per_file": "line_stats_per_file",
    "line_length_stats_stream": "line_length_figures",
    "flatten_grouped_pairs": "grouped_pair_lines",
    "regional_mean": "regional_mean",
    "regional_mean_by_country": "regional_mean_by_country",
    "regional_mean_latest": "regional_mean_latest",
    "recent_case_records": "recent_case_records",
    "distinct_location_names": "distinct_location_names",
    "cogroup_by_location": "cogroup_by_location",
    "scan_sql_query": "recent_country_reports",
    "filter_country": "country_reports",
    "filter_trailing_days": "trailing_reports",
    "project_record": "case_records",
    "project_key_measure": "location_values",
    "project_key_name": "location_names",
    "int_or_default": "parsed_counts",
    "distinct_pairs": "recent_location_names",
    "mean_per_key": "recent_location_means",
    "join_names_to_means": "regional_mean",
    "conform_to_schema": "regional_mean",
    "cogroup_by_key": "cogroup_by_location",
    "split_on_non_letters": "non_letter_splits",
    "filter_nonempty_tokens": "nonempty_tokens",
    "utf16_length": "line_lengths",
    "is_blank": "blank_lines",
    "sink_text_shards": "all_lines",
    "tumbling_window": "message_windows",
    "stream_read_topic": "proto_topic_messages",
    "lowercase_tokens": "lowercase_words",
    "format_region_label": "region_labels",
    "drop_late_rows": "on_time_messages",
}


def sql_for(file_name: str) -> str:
    """Text of ``sql/<file_name>.sql`` with the digit placeholders filled in."""
    text = resources.files("countwise.plans").joinpath("sql", f"{file_name}.sql").read_text(encoding="utf-8")
    digits, values = non_ascii_digits()
    return text.replace("{digits}", digits).replace("{digit_values}", values)


def all_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has one."""
    return {job: sql_for(f) for job, f in SQL_FILES.items()}
