"""Message payload codecs: protobuf number messages and UTF-8 decimal text.

A number message has one field, ``number`` (field 1, a required int32 varint).
Almost every payload on a topic is in canonical form, byte 0x08 followed by one
varint. That form is decoded and encoded with short column expressions (hex
digits, shifts and masks) inside generated code. Payloads that are not
canonical (unknown fields, field 1 repeated, malformed bytes) get a full wire
format parse, also a built-in expression: an ``aggregate`` over their bytes.
No Python runs in the tasks.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from countwise.functions.numbers import low32_signed
from countwise.functions.text import col, decode_utf8

# Canonical payload in upper-case hex: tag 08, then a varint of one to ten
# bytes, every byte but the last having its high bit set.
CANONICAL_HEX_PATTERN = r"\A08(?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F]\z"

MAX_VARINT_BYTES = 10



# ---------------------------------------------------------------- text payloads


def decode_text(payload: str | Column) -> Column:
    """Payload bytes as text; ill-formed UTF-8 becomes U+FFFD, nothing is trimmed."""
    return decode_utf8(payload)


def encode_text(number: str | Column) -> Column:
    """UTF-8 decimal text of an integer: ASCII digits, '-' when negative."""
    return F.encode(col(number).cast("string"), "UTF-8")


# ------------------------------------------------------------ protobuf payloads


def encode_number(number: str | Column) -> Column:
    """Canonical number message: 0x08, then the varint of ``number``.

    Negative numbers are sign-extended to 64 bits and take ten bytes.
    """
    v = col(number).cast("long")
    hex_bytes = []
    for i in range(MAX_VARINT_BYTES):
        rest = F.shiftrightunsigned(v, 7 * i)
        # The tenth byte is always the last; Java masks shift distances to six
        # bits, so shifting by 70 would not give zero.
        last = i == MAX_VARINT_BYTES - 1
        more = F.lit(False) if last else F.shiftrightunsigned(v, 7 * (i + 1)) != F.lit(0)
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        text = F.lpad(F.hex(byte), 2, "0")
        hex_bytes.append(text if i == 0 else F.when(rest != F.lit(0), text).otherwise(F.lit("")))
    return F.when(v.isNotNull(), F.unhex(F.concat(F.lit("08"), *hex_bytes)))


def is_canonical(payload: str | Column) -> Column:
    """True when the payload is exactly tag 0x08 and one well-formed varint."""
    return F.hex(col(payload)).rlike(CANONICAL_HEX_PATTERN)


def canonical_number(payload: str | Column) -> Column:
    """Number held by a canonical payload (undefined for other payloads).

    Only the first five varint bytes carry the low 32 bits that make the
    number, and they lie within the first seven bytes after the tag. Those seven
    bytes are read as one big-endian integer (fewer than 2^56, so it fits a
    BIGINT), and each byte's seven payload bits are shifted into place.
    """
    p = col(payload)
    n_bytes = F.octet_length(p) - F.lit(1)
    head_bytes = F.least(n_bytes, F.lit(7))
    head = F.conv(F.substring(F.hex(p), 3, 14), 16, 10).cast("long")
    value = F.lit(0).cast("long")
    for i in range(5):
        shift = (head_bytes - F.lit(1 + i)) * F.lit(8)
        byte = F.call_function("shiftright", head, shift).bitwiseAND(F.lit(0x7F))
        value = value.bitwiseOR(F.when(n_bytes > F.lit(i), F.shiftleft(byte, 7 * i)).otherwise(F.lit(0)))
    return low32_signed(value)


# Parser state while folding over a payload's bytes.
STATE_FIELDS = [
    ("mode", "int"),     # 0 tag start, 1 in tag, 2 in value varint, 3 in length varint, 4 skipping bytes
    ("acc", "bigint"),   # varint being read (low 64 bits)
    ("nb", "int"),       # bytes of that varint read so far
    ("field", "bigint"), # field number of the current tag
    ("skip", "bigint"),  # bytes still to skip
    ("groups", "array<bigint>"),  # open group field numbers
    ("number", "bigint"),  # last top-level field 1 varint
    ("bad", "boolean"),
]


def _state(**values):
    return F.struct(*[values[name].cast(t).alias(name) for name, t in STATE_FIELDS])


def _start():
    return _state(
        mode=F.lit(0), acc=F.lit(0), nb=F.lit(0), field=F.lit(0), skip=F.lit(0),
        groups=F.array().cast("array<bigint>"), number=F.lit(None), bad=F.lit(False),
    )


def _step(s, b):
    mode, acc, nb, field, skip, groups, number, bad = (s[n] for n, _ in STATE_FIELDS)
    keep = {n: s[n] for n, _ in STATE_FIELDS}
    # skipping the bytes of a fixed-size or length-delimited field
    skipping = dict(keep, skip=skip - 1, mode=F.when(skip - 1 == 0, F.lit(0)).otherwise(F.lit(4)))
    # reading a varint byte
    acc2 = acc.bitwiseOR(F.call_function("shiftleft", b.bitwiseAND(F.lit(0x7F)).cast("bigint"), nb * 7))
    nb2 = nb + 1
    cont = b >= 128
    more = dict(keep, acc=acc2, nb=nb2, mode=F.when(mode == 0, F.lit(1)).otherwise(mode), bad=nb2 >= 10)
    reset = dict(keep, acc=F.lit(0), nb=F.lit(0), mode=F.lit(0))
    # a finished tag
    tag_field = F.shiftrightunsigned(acc2, 3)
    wire = acc2.bitwiseAND(F.lit(7))
    top = F.size(groups) == 0
    last_group = F.element_at(groups, -1)
    tag_done = dict(
        reset,
        field=tag_field,
        mode=F.when(wire == 0, F.lit(2)).when(wire == 2, F.lit(3)).when((wire == 1) | (wire == 5), F.lit(4)).otherwise(F.lit(0)),
        skip=F.when(wire == 1, F.lit(8)).when(wire == 5, F.lit(4)).otherwise(skip),
        groups=F.when(wire == 3, F.concat(groups, F.array(tag_field)))
        .when(wire == 4, F.when(top, groups).otherwise(F.slice(groups, 1, F.greatest(F.size(groups) - 1, F.lit(0)))))
        .otherwise(groups),
        bad=(tag_field < 1) | (wire > 5) | ((wire == 4) & (top | (last_group != tag_field))),
    )
    value_done = dict(reset, number=F.when((field == 1) & top, acc2).otherwise(number))
    # A length of 2^63 or more reads as negative; no payload is that long.
    length_done = dict(reset, skip=acc2, mode=F.when(acc2 == 0, F.lit(0)).otherwise(F.lit(4)), bad=acc2 < 0)

    def pick(cases, default):
        out = {}
        for n, _ in STATE_FIELDS:
            expr = None
            for cond, st in cases:
                expr = F.when(cond, st[n]) if expr is None else expr.when(cond, st[n])
            out[n] = expr.otherwise(default[n])
        return out

    varint_mode = mode <= 3
    chosen = pick(
        [
            (bad, keep),
            (mode == 4, skipping),
            (varint_mode & cont, more),
            (varint_mode & (mode <= 1), tag_done),
            (varint_mode & (mode == 2), value_done),
        ],
        length_done,
    )
    return _state(**chosen)


def _finish(s):
    valid = ~s["bad"] & (s["mode"] == 0) & (F.size(s["groups"]) == 0) & s["number"].isNotNull()
    return F.struct(valid.alias("valid"), F.when(valid, low32_signed(s["number"])).alias("number"))


def parse_message(payload: str | Column) -> Column:
    """Struct ``(valid, number)`` from a full parse of any payload, in the JVM.

    See :func:`_parse_expression` for the rules. The expression is large, and building it
    takes thousands of calls into the JVM, so for a column given by name it is
    built once per Spark context and reused.
    """
    if isinstance(payload, str):
        return _parse_by_name(payload, id(SparkContext._active_spark_context))
    return _parse_expression(payload)


@lru_cache(maxsize=32)
def _parse_by_name(name: str, context: int) -> Column:
    return _parse_expression(F.col(name))


def _parse_expression(payload: Column) -> Column:
    """The full-parse expression for ``payload``.

    The payload's bytes are folded through a small state machine
    (``aggregate``): each field must be a varint tag of at most ten bytes with
    field number at least 1, followed by a varint (wire type 0), 8 or 4 bytes
    (1, 5), a varint length and that many bytes (2), or a group start or
    matching end (3, 4); nothing may be cut short. The last top-level field 1
    varint is the number, read as its low 32 bits, signed. Used only for
    payloads that are not canonical, a small share of a topic.
    """
    # One pass over the hex text; cutting each byte out of it would start from the front every time.
    digits = F.regexp_extract_all(F.hex(payload), F.lit(".."), 0)
    byte_values = F.transform(digits, lambda b: F.conv(b, 16, 10).cast("int"))
    return F.aggregate(byte_values, _start(), _step, _finish)


def decode_number(payload: str | Column) -> Column:
    """Struct ``(valid, number)`` for a protobuf payload; number is null when not valid.

    Canonical payloads take the short expression; the rest get the full parse.
    Both are built-in expressions, so decoding runs in the JVM throughout.
    """
    if isinstance(payload, str):
        return _decode_by_name(payload, id(SparkContext._active_spark_context))
    return _decode_expression(payload)


@lru_cache(maxsize=32)
def _decode_by_name(name: str, context: int) -> Column:
    return _decode_expression(F.col(name), name)


def _decode_expression(p: Column, name: str | None = None) -> Column:
    return F.when(
        is_canonical(p), F.struct(F.lit(True).alias("valid"), canonical_number(p).alias("number"))
    ).otherwise(parse_message(name if name is not None else p))


def require_number(decoded: str | Column, what: str = "payload") -> Column:
    """The number of a decoded payload, failing the job when it is not valid.

    The message declares ``number`` required, so a malformed payload is an error.
    """
    d = col(decoded)
    return F.when(
        d["valid"], d["number"]
    ).otherwise(F.raise_error(F.lit(f"malformed protobuf number message in {what}"))).cast("int")
