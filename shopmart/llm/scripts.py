"""Scripts written without spaces between words, where characters take the place of words."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np

# Code points (first, last) of letters, marks and digits of these scripts.
SPACELESS = [
    (0x0E01, 0x0E3A), (0x0E40, 0x0E4E), (0x0E50, 0x0E59), (0x0E81, 0x0EDF), (0x0F0B, 0x0F0B), (0x0F40, 0x0FBC),
    (0x1000, 0x1049), (0x1050, 0x109F), (0x1780, 0x17D3), (0x17DC, 0x17E9), (0x1950, 0x19D9), (0x1A20, 0x1A99),
    (0x1B00, 0x1B59), (0x2E80, 0x2FD5), (0x3005, 0x3007), (0x3021, 0x302F), (0x3031, 0x3035), (0x3038, 0x303C),
    (0x3041, 0x309F), (0x30A1, 0x30FA), (0x30FC, 0x30FF), (0x3105, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA000, 0xA48C), (0xA980, 0xA9C0), (0xA9D0, 0xA9D9), (0xA9E0, 0xA9FE),
    (0xAA60, 0xAADD), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x17000, 0x18DFF), (0x1AFF0, 0x1B2FF), (0x20000, 0x323AF),
]
_CLASS = "".join(f"{chr(a)}-{chr(b)}" for a, b in SPACELESS)
_CHARACTER = re.compile(f"[{_CLASS}]")
# Such a character, a run between spaces without any, or letters and digits beside one.
_WORD = re.compile(rf"[{_CLASS}]|(?<!\S)[^\s{_CLASS}]+(?!\S)|[^\W{_CLASS}]+")

PARTS, JOINS, STANDS_ALONE = range(3)


@cache
def character_kinds() -> np.ndarray:
    """By code point: does it part words, join with its neighbours to one, or count by itself.

    The last entry is for all higher code points.
    """
    kinds = np.full(0x323B1, JOINS, dtype=np.uint8)
    for c in range(0x1F000):
        if c < 128:
            parts = not chr(c).isalnum()
        else:
            parts = unicodedata.category(chr(c))[0] in "PZ" or c in (0x85, 0x200B, 0xFEFF)
        if parts:
            kinds[c] = PARTS
    for first, last in SPACELESS:
        kinds[first : last + 1] = STANDS_ALONE
    return kinds


def count_words(text: bytes) -> int:
    """Words parted by spaces, where each character of a script without spaces is one."""
    if text.isascii():
        return len(text.split())
    decoded = text.decode("utf-8", "replace")
    return len(_WORD.findall(decoded) if _CHARACTER.search(decoded) else decoded.split())
