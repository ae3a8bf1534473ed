"""Jobs without DuckDB SQL against plain-Python versions of the same rules,
on the smallest scale and on the small tables with nulls, repeats and repeated
keys."""

from __future__ import annotations

import collections
import datetime as dt
import os
import unicodedata

import pyarrow.parquet as pq
import pytest
import regex

from countwise.functions.formats import shortest_double_text
from countwise.plans import jobs, steps
from wire_format import parse_number_message

WORD = regex.compile(r"\p{L}+")
LINE_BREAK = regex.compile(r"\r\n|\r|\n")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def body_lines(body: bytes) -> list[str]:
    text = body.decode("utf-8", "replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    parts = LINE_BREAK.split(text)
    return parts[:-1] if parts[-1] == "" else parts


def parse_count(s):
    if s is None or not regex.fullmatch(r"[+-]?\p{Nd}+", s):
        return 0
    digits = "".join(str(unicodedata.decimal(c)) for c in s.lstrip("+-"))
    v = int(digits) * (-1 if s[0] == "-" else 1)
    return v if -(2**31) <= v < 2**31 else 0


def encode(n: int) -> bytes:
    v, out = n & (2**64 - 1), bytearray([8])
    while True:
        b, v = v & 0x7F, v >> 7
        out.append(b | 0x80 if v else b)
        if not v:
            return bytes(out)


def test_scan_and_count_blob_lines(spark, folder):
    blobs = table(folder, "text_blobs")
    expected = [
        (bid, i + 1, line)
        for bid, body in zip(blobs.blob_id, blobs.body)
        if body is not None
        for i, line in enumerate(body_lines(bytes(body)))
    ]
    assert sorted(tuple(r) for r in jobs.scan_text_lines(spark, folder).collect()) == sorted(expected)
    counts = collections.Counter(w.lower() for _, _, line in expected for w in WORD.findall(line))
    got = {r.word: r.n for r in jobs.word_frequency_from_blobs(spark, folder).collect()}
    assert got == {w: n for w, n in counts.items() if n > 100}


def test_regional_mean_lines(spark, folder):
    reports = table(folder, "case_reports")
    kept = reports[(reports.country_code == "UA") & (reports.date > dt.date(2024, 12, 2))]
    values = collections.defaultdict(list)
    names = set()
    for loc, name, raw in zip(kept.location_key, kept.subregion1_name, kept.new_confirmed):
        values[loc].append(parse_count(raw))
        names.add((loc, name or ""))
    expected = {f"{loc}:({name});{shortest_double_text(sum(values[loc]) / len(values[loc]))}" for loc, name in names}
    got = [r.line for r in jobs.regional_mean_lines(spark, folder, as_of="2025-01-01").collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_protobuf_jobs(spark, folder):
    messages = table(folder, "bus_messages")
    pb = messages[messages.topic == "numbers-pb"]
    numbers = [parse_number_message(bytes(p)) for p in pb.payload]
    assert None not in numbers  # the topic's payloads are all well formed
    pairs = collections.Counter(zip(pb.message_id, numbers))
    assert collections.Counter(tuple(r) for r in jobs.decode_proto_payloads(spark, folder).collect()) == pairs
    encoded = collections.Counter((m, encode(n)) for m, n in zip(pb.message_id, numbers))
    assert collections.Counter((r.message_id, bytes(r.payload)) for r in jobs.encode_proto_payloads(spark, folder).collect()) == encoded
    assert collections.Counter((r.message_id, bytes(r.payload)) for r in steps.sink_topic(spark, folder).collect()) == encoded
    text = collections.Counter((m, str(n).encode()) for m, n in zip(pb.message_id, numbers))
    assert collections.Counter((r.message_id, bytes(r.payload)) for r in jobs.encode_text_payloads(spark, folder).collect()) == text
    published = collections.Counter((r.message_id, bytes(r.payload)) for r in jobs.publish_text_topic(spark, folder).collect())
    assert published == text
    mean = jobs.global_mean(spark, folder).collect()
    assert len(mean) == 1 and mean[0].mean == pytest.approx(sum(numbers) / len(numbers), rel=1e-12)

    minutes = collections.defaultdict(list)
    for t, n in zip(pb.arrival_time, numbers):
        minutes[t.floor("min").to_pydatetime().replace(tzinfo=None)].append(n)
    batch = {k: sum(v) / len(v) for k, v in minutes.items()}
    got = {r.window_start.replace(tzinfo=None): r.mean for r in jobs.windowed_mean_batch(spark, folder).collect()}
    assert got.keys() == batch.keys() and all(got[k] == pytest.approx(batch[k], rel=1e-12) for k in got)
    by_publish = collections.defaultdict(list)
    for pub, arr, n in zip(pb.publish_time, pb.arrival_time, numbers):
        start = pub.floor("min")
        if arr < start + dt.timedelta(minutes=1):
            by_publish[start.to_pydatetime().replace(tzinfo=None)].append(n)
    on_time = {k: sum(v) / len(v) for k, v in by_publish.items()}
    got = {r.window_start.replace(tzinfo=None): r.mean for r in jobs.windowed_mean_event_time(spark, folder).collect()}
    assert got.keys() == on_time.keys() and all(got[k] == pytest.approx(on_time[k], rel=1e-12) for k in got)
    last = pb.arrival_time.max().to_pydatetime().replace(tzinfo=None)
    closed = {k: v for k, v in batch.items() if k + dt.timedelta(minutes=1) <= last}
    streamed = {r.window_start.replace(tzinfo=None): r.mean for r in jobs.windowed_mean(spark, folder).collect()}
    assert streamed.keys() == closed.keys() and all(streamed[k] == pytest.approx(closed[k], rel=1e-12) for k in streamed)


def test_text_and_import_topics(spark, folder):
    messages = table(folder, "bus_messages")
    txt = messages[messages.topic == "numbers-txt"]
    decoded = collections.Counter(zip(txt.message_id, (bytes(p).decode("utf-8", "replace") for p in txt.payload)))
    assert collections.Counter(tuple(r) for r in jobs.decode_text_payloads(spark, folder).collect()) == decoded
    delivered = collections.Counter((r.message_id, r.text) for r in jobs.consume_text_topic(spark, folder).collect())
    assert delivered == decoded

    imp = messages[messages.topic == "numbers-pb-import"]
    parsed = [parse_number_message(bytes(p)) for p in imp.payload]
    classified = collections.Counter((m, n is not None, n) for m, n in zip(imp.message_id, parsed))
    assert collections.Counter(tuple(r) for r in jobs.quarantine_proto_payloads(spark, folder).collect()) == classified
    published = collections.Counter((r.message_id, bytes(r.payload)) for r in jobs.publish_proto_topic(spark, folder).collect())
    assert published == collections.Counter((m, encode(n)) for m, n in zip(imp.message_id, parsed) if n is not None)


def test_approximate_text_figures(spark, folder):
    lines = table(folder, "text_lines").line
    counts = collections.Counter(w.lower() for line in lines for w in WORD.findall(line))
    distinct = jobs.approx_distinct_words(spark, folder).first().distinct_words
    assert abs(distinct - len(counts)) <= 0.05 * len(counts)
    total = sum(counts.values())
    got = {r.word: r.n for r in jobs.approx_frequent_words(spark, folder).collect()}
    assert all(w in got for w, c in counts.items() if c > 100)
    assert all(counts[w] > 100 - 1e-4 * total and counts[w] <= n <= counts[w] + 1e-4 * total for w, n in got.items())
    lengths = [len(line.encode("utf-16-le")) // 2 for line in lines]
    n = len(lengths)
    for r in jobs.approx_line_length_quantiles(spark, folder).collect():
        assert sum(x < r.length for x in lengths) <= (r.q + 0.01) * n
        assert sum(x <= r.length for x in lengths) >= (r.q - 0.01) * n
