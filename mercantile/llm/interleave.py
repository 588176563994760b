"""Repeated strings from merged Burrows-Wheeler transforms.

A text is cut into shards. Each shard's suffixes are sorted on their own, and
the sorted lists are then interleaved without sorting all suffixes again: the
letters that stand before the suffixes in their present order, which are the
Burrows-Wheeler transform of the merged text, deal the suffixes out anew, and
every such step makes the order right for two more letters. Neighbours in the
final order that agree in their first letters are repeats of each other.
"""

from __future__ import annotations

import numpy as np

#: Letters of a shard at most, so that ranks within it fit 16 bits and sort in linear time.
SHARD = 1 << 16


def sort_shard(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``text``, read as a circle, ordered by at least the ``length`` letters that start there."""
    rank, width = text.astype(np.uint16), 1
    order = np.argsort(rank, kind="stable")
    while width < length:
        after = np.roll(rank, -width % -len(text))
        order = np.argsort(after, kind="stable")
        order = order[np.argsort(rank[order], kind="stable")]
        a, b = rank[order], after[order]
        steps = np.zeros(len(text), dtype=np.uint16)
        np.cumsum((a[1:] != a[:-1]) | (b[1:] != b[:-1]), out=steps[1:], dtype=np.uint16)
        rank = np.empty_like(rank)
        rank[order] = steps
        width *= 2
    return order


def cut_shards(ends: np.ndarray, size: int = SHARD) -> np.ndarray:
    """Ends of shards that hold whole strings, given the strings' ascending ``ends``; a string has ``size`` letters at most."""
    cuts, done = [], 0
    while done < ends[-1]:
        done = int(ends[np.searchsorted(ends, done + size, side="right") - 1])
        cuts.append(done)
    return np.array(cuts)


def merge_shards(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``text`` ordered by the ``length`` letters from there on, each shard being a circle of its own."""
    starts = np.append(0, ends[:-1])
    order = np.concatenate([a + sort_shard(text[a:b], length) for a, b in zip(starts, ends, strict=True)]).astype(np.int32)
    before = np.arange(-1, len(text) - 1, dtype=np.int32)
    before[starts] = ends - 1
    second = before[before]
    letters = text[second].astype(np.uint16) * np.uint16(256) + text[before]
    for _ in range(-(-length // 2)):
        refined = second[order[np.argsort(letters[order], kind="stable")]]
        if np.array_equal(refined, order):
            break
        order = refined
    return order


def earlier_copies(text: np.ndarray, ends: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` (a mask over positions) whose next ``length`` letters, 8 at least, also begin at an earlier one.

    ``ends`` are the ends of shards, none of which cuts through those letters.
    """
    order = merge_shards(text, ends, length)
    order = order[starts[order]]
    words = np.ndarray(len(text) - 7, dtype="<u8", buffer=np.ascontiguousarray(text), strides=(1,))
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for offset in (*range(0, length - 8, 8), length - 8):
        found = words[order + offset]
        same &= found[1:] == found[:-1]
    out = np.zeros(len(text), dtype=bool)
    if len(order):
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        sizes = np.diff(np.append(first, len(order)))
        out[order] = order != np.repeat(np.minimum.reduceat(order, first), sizes)
    return out
