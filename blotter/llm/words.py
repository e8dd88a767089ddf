"""Words of a text as bytes, and their 64-bit hashes, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)

# A-Z become a-z; digits, a-z and every byte of a non-ASCII letter stay; the rest separates words.
_ALNUM = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs of anything but ASCII white space."""
    return text.lower().split()


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def texts(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a string column as UTF-8 bytes, one at a time, so that long texts are never copied together."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()
