"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Texts are joined into one byte buffer, so splitting, ASCII lower-casing and
hashing cost a few vector operations per byte instead of Python work per word.
UTF-8 puts no ASCII byte inside other characters, so a table over the 256 byte
values is enough to tell separators from word bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return separate words.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but digits and letters separates words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Texts are hashed together until their bytes reach this many.
BLOCK_BYTES = 1 << 18
#: Words of so many bytes are hashed one by one, as regular patterns of that length can have equal sums of powers.
LONG_WORD = 256
_powers: dict[str, np.ndarray] = {}


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: hash, index of the text, and first and end byte within that text."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(texts: list[bytes], separators: np.ndarray = WHITESPACE) -> Words:
    """The words of ``texts``, with A-Z counted as a-z."""
    joined = np.frombuffer((b"\n".join(texts) + b"\n").lower(), dtype=np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    begins = np.cumsum(lengths) - lengths
    inside = np.concatenate([[False], ~separators[joined]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _power_tables(len(joined))
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[: len(joined)], out=sums[1:])
    text = np.searchsorted(begins, start, side="right") - 1
    hashes = mix((sums[end] - sums[start]) * down[start])
    for i in np.flatnonzero(end - start >= LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(joined[start[i] : end[i]], digest_size=8).digest(), "little")
    return Words(hashes, text, start - begins[text], end - begins[text])


def blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``BLOCK_BYTES`` together, with the index of the first."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t) + 1
        if size >= BLOCK_BYTES:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds fewer texts as Python objects."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of an Arrow text column; NULL counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def n_gram_hashes(words: Words, n: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and the text of each.

    A text with fewer words, but at least one, has one run: all its words.
    """
    h, text = words.hashes, words.text
    counts = np.bincount(text, minlength=texts)
    rows = max(0, len(h) - n + 1)
    whole = text[:rows] == text[n - 1 :] if rows else np.zeros(0, dtype=bool)
    value = np.zeros(rows, dtype=np.uint64)
    for k in range(n):
        value = mix(value + h[k : k + rows] + np.uint64(k + 1))
    value, owner = value[whole], text[:rows][whole]
    firsts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < n))
    one = counts[short].astype(np.uint64)
    for k in range(n - 1):
        more = counts[short] > k
        one[more] = mix(one[more] + h[firsts[short[more]] + k])
    value, owner = np.concatenate([value, one]), np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    return value[order], owner[order]
