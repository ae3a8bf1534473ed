"""A plain-Python reading of the protobuf wire format, the reference the
Spark decoder is tested against."""

from __future__ import annotations

MAX_VARINT_BYTES = 10


def _read_varint(buf: bytes, pos: int) -> tuple[int | None, int]:
    """Varint at ``pos``: (value, next position), or (None, pos) when it is cut
    short or longer than ten bytes."""
    value = shift = 0
    for i in range(MAX_VARINT_BYTES):
        if pos + i >= len(buf):
            return None, pos
        b = buf[pos + i]
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return value, pos + i + 1
    return None, pos


def parse_number_message(buf: bytes) -> int | None:
    """Validate a protobuf payload and return its ``number``, or None.

    The payload must parse completely as fields: a varint tag with field number
    at least 1 and wire type 0 (varint), 1 (8 bytes), 2 (length-delimited),
    5 (4 bytes) or properly nested group markers 3 and 4. Field 1 must occur at
    the top level with wire type 0; its last occurrence wins, read as the low
    32 bits of the varint, signed.
    """
    pos, end = 0, len(buf)
    number = None
    groups: list[int] = []
    while pos < end:
        tag, pos = _read_varint(buf, pos)
        if tag is None:
            return None
        field, wire = tag >> 3, tag & 7
        if field < 1:
            return None
        if wire == 0:
            value, pos = _read_varint(buf, pos)
            if value is None:
                return None
            if field == 1 and not groups:
                number = value
        elif wire in (1, 5):
            pos += 8 if wire == 1 else 4
            if pos > end:
                return None
        elif wire == 2:
            size, pos = _read_varint(buf, pos)
            if size is None or pos + size > end:
                return None
            pos += size
        elif wire == 3:
            groups.append(field)
        elif wire == 4:
            if not groups or groups.pop() != field:
                return None
        else:
            return None
    if groups or number is None:
        return None
    low = number & 0xFFFFFFFF
    return low - (1 << 32) if low >= 1 << 31 else low
