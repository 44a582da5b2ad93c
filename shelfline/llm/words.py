"""Words of a text as bytes: A-Z lower-cased, cut at ASCII characters that are no letter or digit.

Equal to the matches of ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` in the lower-cased text.
"""

from __future__ import annotations

SPLIT_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _as_word_byte(b: int) -> int:
    if 65 <= b <= 90:
        return b + 32
    return b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32


WORD_BYTES = bytes(_as_word_byte(b) for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
