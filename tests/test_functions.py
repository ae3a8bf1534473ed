"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countwise.functions.formats import shortest_double_text
from countwise.functions.numbers import int_or_zero
from countwise.functions.payloads import decode_number, encode_number, encode_text
from countwise.functions.text import body_lines, is_blank, utf16_length, words
from wire_format import parse_number_message

LINES = [
    ("Don't stop-me_now 42x", ["don", "t", "stop", "me", "now", "x"], 21, False),
    ("", [], 0, True),
    ("\t \x01", [], 3, True),
    ("\u00a0", [], 1, False),
    ("\u3000", [], 1, False),
    ("\ufeff", [], 1, False),
    ("Été, ÉTÉ été", ["été", "été", "été"], 12, False),
    ("a\U0001F600", ["a"], 3, False),
    ("İSTANBUL ΟΔΟΣ Straße ẞ", ["i̇stanbul", "οδος", "straße", "ß"], 22, False),
    ("école", ["e", "cole"], 6, False),
    ("𝐀𝐁c", ["𝐀𝐁c"], 5, False),
    ("x y\x0bz", ["x", "y", "z"], 5, False),
]


def test_words_lengths_and_blanks(spark):
    df = spark.createDataFrame([(i, s) for i, (s, *_) in enumerate(LINES)], "i int, line string")
    got = {
        r.i: (list(r.w), r.n, r.b)
        for r in df.select("i", words("line").alias("w"), utf16_length("line").alias("n"), is_blank("line").alias("b")).collect()
    }
    for i, (_, expected_words, expected_len, expected_blank) in enumerate(LINES):
        assert got[i] == (expected_words, expected_len, expected_blank), LINES[i][0]


COUNTS = [
    ("10", 10),
    (None, 0),
    ("", 0),
    (" 3", 0),
    ("3 ", 0),
    ("12.5", 0),
    ("12.0", 0),
    ("1e3", 0),
    ("n/a", 0),
    ("+5", 5),
    ("-2", -2),
    ("-0012", -12),
    ("2147483647", 2147483647),
    ("2147483648", 0),
    ("-2147483648", -2147483648),
    ("١٢", 12),
    ("-۳", -3),
    ("12\n", 0),
    ("+", 0),
    ("-", 0),
]


def test_int_or_zero(spark):
    df = spark.createDataFrame(COUNTS, "s string, expected int")
    for r in df.select("s", "expected", int_or_zero("s").alias("v")).collect():
        assert r.v == r.expected, repr(r.s)


@pytest.mark.parametrize(
    "value, text",
    [
        (5.0, "5.0"),
        (2.5, "2.5"),
        (-0.5, "-0.5"),
        (0.0, "0.0"),
        (1e7, "1.0E7"),
        (9999999.0, "9999999.0"),
        (1.5e-4, "1.5E-4"),
        (0.001, "0.001"),
        (123456.789, "123456.789"),
        (1 / 3, "0.3333333333333333"),
        (2e23, "2.0E23"),
        (-1.25e-7, "-1.25E-7"),
    ],
)
def test_shortest_double_text(value, text):
    assert shortest_double_text(value) == text


PAYLOADS = [
    ("0800", 0),
    ("0863", 99),
    ("088001", 128),
    ("08FFFFFFFF07", 2147483647),
    ("08FFFFFFFFFFFFFFFFFF01", -1),
    ("0880808080F8FFFFFFFF01", -2147483648),
    ("08011005", 1),
    ("10050807", 7),
    ("08010802", 2),
    ("0801120361626308", None),  # field 2 holds 3 bytes, then a cut-short tag value
    ("08011203616263", 1),  # length-delimited field 2 skipped
    ("0801190102030405060708", 1),  # 8-byte field 3 skipped
    ("08011d01020304", 1),  # 4-byte field 3 skipped
    ("0801230802240805", 5),  # group 4 holds a field 1 that is not the message's
    ("08012308", None),  # group never closed
    ("080124", None),  # group end with no start
    ("08012324", 1),  # empty group 4, properly closed
    ("0801232C", None),  # group 4 closed as group 5
    ("", None),
    ("1005", None),
    ("08", None),
    ("0880", None),
    ("0F01", None),  # wire type 7
    ("0001", None),  # field number 0
    ("08FFFFFFFFFFFFFFFFFFFF01", None),  # varint longer than ten bytes
    ("0A0100", None),  # field 1 only as length-delimited
]


def _expected(hex_payload):
    return parse_number_message(bytes.fromhex(hex_payload))


def test_parser_cases():
    for hex_payload, expected in PAYLOADS:
        assert _expected(hex_payload) == expected, hex_payload


def test_decode_number_matches_parser(spark):
    rows = [(bytes.fromhex(h),) for h, _ in PAYLOADS]
    df = spark.createDataFrame(rows, "p binary")
    for r in df.select("p", decode_number("p").alias("d")).collect():
        expected = parse_number_message(bytes(r.p))
        assert r.d.valid == (expected is not None), bytes(r.p).hex()
        assert r.d.number == expected, bytes(r.p).hex()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=300))
def test_encode_then_decode_round_trip(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n int")
    out = df.select("n", encode_number("n").alias("p")).select("n", "p", decode_number("p").alias("d")).collect()
    for r in out:
        assert r.d.valid and r.d.number == r.n
        assert parse_number_message(bytes(r.p)) == r.n
        assert bytes(r.p)[0] == 0x08 and len(r.p) <= 11


def test_text_payloads(spark):
    df = spark.createDataFrame([(42, bytes.fromhex("34FF32")), (-7, b""), (0, b"\xef\xbb\xbf1")], "n int, p binary")
    out = df.select(encode_text("n").alias("e"), F.make_valid_utf8(F.col("p").cast("string")).alias("t")).collect()
    assert [bytes(r.e) for r in out] == [b"42", b"-7", b"0"]
    assert [r.t for r in out] == ["4\ufffd2", "", "\ufeff1"]


def test_body_lines(spark):
    bodies = [
        (1, b"a\r\nb\rc\n\nd"),
        (2, b"a\n"),
        (3, b"\n"),
        (4, b""),
        (5, b"\xef\xbb\xbfx\r\n"),
        (6, b"p\x0bq\xe2\x80\xa8r\n\n"),
        (7, b"bad\xffbyte"),
    ]
    df = spark.createDataFrame(bodies, "id int, body binary")
    got = {r.id: list(r.lines) for r in df.select("id", body_lines("body").alias("lines")).collect()}
    assert got == {
        1: ["a", "b", "c", "", "d"],
        2: ["a"],
        3: [""],
        4: [],
        5: ["x"],
        6: ["p\x0bq\u2028r", ""],
        7: ["bad\ufffdbyte"],
    }


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.binary(max_size=14),
            st.binary(max_size=12).map(lambda b: b"\x08" + b),
            st.lists(st.sampled_from([b"\x08\x01", b"\x10\x05", b"\x19" + bytes(8), b"\x1d" + bytes(4), b"\x12\x01a", b"\x23", b"\x24"]), max_size=5).map(b"".join),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_decode_number_matches_reference_on_any_bytes(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "p binary")
    for r in df.select("p", decode_number("p").alias("d")).collect():
        expected = parse_number_message(bytes(r.p))
        assert (r.d.valid, r.d.number) == (expected is not None, expected), bytes(r.p).hex()
