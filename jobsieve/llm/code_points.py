"""Convert between UTF-8 and NumPy code point arrays, and look up Unicode 16 character classes."""

import sys
import unicodedata

import numpy as np

LETTER, NUMBER, OTHER, SPACE = range(4)

# Letters and numbers added in Unicode 16, which are missing from `unicodedata` before Python 3.14.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B
    1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF
    1E5D0-1E5ED 1E5F0
"""
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"

# Control characters that count as whitespace.
_CONTROL_SPACES = "9-D 85"


def build_class_table() -> np.ndarray:
    """Build a lookup table mapping each code point to `LETTER`, `NUMBER`, `SPACE` or `OTHER`."""
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    major_categories = np.frombuffer(categories[::2].encode(), np.uint8)
    table = np.full(len(major_categories), OTHER, np.uint8)
    for char_class, major_category, extra_ranges in (
        (LETTER, "L", _NEW_LETTERS),
        (NUMBER, "N", _NEW_NUMBERS),
        (SPACE, "Z", _CONTROL_SPACES),
    ):
        table[major_categories == ord(major_category)] = char_class
        for hex_range in extra_ranges.split():
            first, _, last = hex_range.partition("-")
            table[int(first, 16) : int(last or first, 16) + 1] = char_class
    return table


def from_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 and return the code points and their byte bounds."""
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def to_utf8(code_points: np.ndarray) -> np.ndarray:
    return np.frombuffer(
        str(code_points.astype("<u4").data, "utf-32-le").encode(), np.uint8
    )
