"""Column expressions: words and lines, lenient numbers, payload codecs, text renderings."""

from countwise.functions.formats import count_line, delimited_row, double_text, pair_line, region_label
from countwise.functions.numbers import int_or_zero, low32_signed
from countwise.functions.payloads import (
    decode_number,
    decode_text,
    encode_number,
    encode_text,
    require_number,
)
from countwise.functions.text import body_lines, decode_utf8, is_blank, letter_runs, split_lines, utf16_length, words

__all__ = [
    "body_lines",
    "count_line",
    "decode_number",
    "decode_text",
    "decode_utf8",
    "delimited_row",
    "double_text",
    "encode_number",
    "encode_text",
    "int_or_zero",
    "is_blank",
    "letter_runs",
    "low32_signed",
    "pair_line",
    "region_label",
    "require_number",
    "split_lines",
    "utf16_length",
    "words",
]
