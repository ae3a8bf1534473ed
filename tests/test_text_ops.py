"""Word and line operators on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from countwise.operators import text as txt
from countwise.plans import jobs
from countwise.sources.sinks import write_text_lines
from countwise.sources.tables import lines_of_bodies, read_text_files

EDGE_LINES = ["Don't stop-me_now 42x", "", "\t \x01", "\u00a0", "Été, ÉTÉ été", "a\U0001F600"]


def lines_df(spark, lines):
    return spark.createDataFrame([(f"f{i % 2}", i + 1, s) for i, s in enumerate(lines)], "path string, line_no bigint, line string")


def test_threshold_is_strict(spark):
    lines = ["alpha beta"] * 101 + ["alpha"] * 0 + ["gamma"] * 100
    df = lines_df(spark, lines)
    got = {r.word: r.n for r in txt.word_frequency(df).collect()}
    assert got == {"alpha": 101, "beta": 101}
    zero = txt.word_frequency(df, threshold=0)
    assert zero.agg(F.sum("n")).first()[0] == 101 * 2 + 100


def test_line_length_stats_edge_cases(spark):
    r = txt.line_length_stats(lines_df(spark, EDGE_LINES)).first()
    assert (r.n_lines, r.total, r.shortest, r.longest) == (6, 40, 0, 21)
    assert abs(r.mean - 40 / 6) < 1e-12
    assert txt.count_blank_lines(lines_df(spark, EDGE_LINES)).first().blank_lines == 2


def test_empty_input(spark):
    empty = spark.createDataFrame([], "path string, line_no bigint, line string")
    r = txt.line_length_stats(empty).first()
    assert (r.n_lines, r.total, r.shortest, r.longest, r.mean) == (0, 0, None, None, None)
    assert txt.count_blank_lines(empty).first().blank_lines == 0
    assert txt.count_words(empty).count() == 0


def test_per_file_figures_and_words(spark):
    df = lines_df(spark, EDGE_LINES + ["été"])
    per = {r.path: tuple(r)[1:] for r in txt.line_stats_per_group(df, "path").collect()}
    # f0 holds lines 1, 3, 5, 7; f1 lines 2, 4, 6.
    assert per == {"f0": (4, 1, 21 + 3 + 12 + 3, 21), "f1": (3, 1, 0 + 1 + 3, 3)}
    words = {(r.path, r.word): r.n for r in txt.word_counts_per_group(df, "path").collect()}
    assert words[("f0", "été")] == 4 and ("f1", "été") not in words
    total = {r.word: r.n for r in txt.count_words(df).collect()}
    summed = {}
    for (_, w), n in words.items():
        summed[w] = summed.get(w, 0) + n
    assert summed == total


def test_extract_words_positions(spark):
    df = lines_df(spark, ["42 Ab-cd 9", "", "x"])
    got = [tuple(r) for r in txt.extract_words(df, keep=["line_no"]).orderBy("line_no", "position").collect()]
    assert got == [(1, 1, "ab"), (1, 2, "cd"), (3, 1, "x")]


def test_flatten_grouped_pairs(spark):
    groups = spark.createDataFrame(
        [
            (7, [(3, "a"), (2, "b")]),
            (8, []),
            (9, None),
            (10, [None, (None, "w"), (4, None), (-1, "c:d"), (3, "a")]),
        ],
        "group_id bigint, pairs array<struct<n: bigint, word: string>>",
    )
    got = sorted(r.line for r in txt.flatten_grouped_pairs(groups).collect())
    assert got == sorted(["3:a", "2:b", "null:w", "4:null", "-1:c:d", "3:a"])


def test_line_length_quantiles_bounds(spark):
    lengths = list(range(1000)) + [5] * 300
    df = lines_df(spark, ["x" * n for n in lengths])
    n = len(lengths)
    for r in txt.line_length_quantiles(df).collect():
        shorter = sum(1 for x in lengths if x < r.length)
        no_longer = sum(1 for x in lengths if x <= r.length)
        assert shorter <= (r.q + 0.01) * n and no_longer >= (r.q - 0.01) * n


def test_lines_of_bodies(spark):
    blobs = spark.createDataFrame(
        [(1, b"a\r\nb\rc\n\nd"), (2, None), (3, b"\xef\xbb\xbfhead\n"), (4, b"")], "blob_id bigint, body binary"
    )
    got = sorted(tuple(r) for r in lines_of_bodies(blobs).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, ""), (1, 5, "d"), (3, 1, "head")]


def test_text_files_round_trip(spark, scratch):
    src = f"{scratch}/in"
    import os

    os.makedirs(src)
    with open(f"{src}/one.txt", "wb") as f:
        f.write("Alpha alpha\r\nbeta\rALPHA\n\n".encode())
    metrics = jobs.word_frequency_of_files(spark, f"{scratch}/out", f"{src}/*.txt", threshold=1)
    assert metrics["n_lines"] == 4 and metrics["blank_lines"] == 1
    written = sorted(r.value for r in spark.read.text(f"{scratch}/out/lines").collect())
    assert written == ["alpha: 3"]
    lines = read_text_files(spark, f"{src}/*.txt")
    assert lines.count() == 4


def test_missing_input_fails(spark, scratch):
    import pytest

    with pytest.raises(Exception):
        jobs.word_frequency_of_files(spark, f"{scratch}/out", f"{scratch}/nothing/*.txt")
    with pytest.raises(ValueError):
        jobs.word_frequency_of_files(spark, "", f"{scratch}/nothing/*.txt")


def test_write_text_lines(spark, scratch):
    df = spark.createDataFrame([("w: 1",), ("x;y,\"z\"",)], "line string")
    write_text_lines(df, f"{scratch}/t")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/t").collect()) == sorted(["w: 1", "x;y,\"z\""])


def test_word_frequency_saves_metrics(spark, scratch):
    df = lines_df(spark, EDGE_LINES)
    counts, written, metrics = jobs.frequent_words_to_text(df, f"{scratch}/wf", threshold=0)
    assert metrics["n_lines"] == 6 and metrics["blank_lines"] == 2 and metrics["total_length"] == 40
    saved = spark.read.parquet(f"{scratch}/wf/metrics").first()
    assert (saved.n_lines, saved.blank_lines, saved.shortest, saved.longest) == (6, 2, 0, 21)
    assert sorted(r.line for r in written.collect()) == sorted(f"{r.word}: {r.n}" for r in counts.collect())


def test_word_frequency_of_empty_input(spark, scratch):
    empty = spark.createDataFrame([], "path string, line_no bigint, line string")
    counts, written, metrics = jobs.frequent_words_to_text(empty, f"{scratch}/wf")
    assert counts.count() == 0 and written.count() == 0
    assert metrics["n_lines"] == 0 and metrics["shortest"] is None
    assert spark.read.parquet(f"{scratch}/wf/metrics").first().n_lines == 0
