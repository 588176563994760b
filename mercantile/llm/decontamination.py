"""Finding and removing benchmark passages in training texts with a suffix automaton.

The words of all test items form one generalised suffix automaton. Training
texts stream through it word by word; the automaton's state gives the longest
run of words, ending at the current one, that also occurs in some item. Every
window of ``window`` words of an item is then found as soon as that length
reaches the window, at a cost that does not depend on the number of items.

Words are runs of digits, letters and characters outside ASCII; A-Z count as
a-z. An item with fewer words than a window is one window as a whole. NULL or
empty items have none, NULL or empty texts no words and no hits. Repeated
items are all reported, repeated texts each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantile.llm.words import NOT_ALPHANUMERIC, blocks, find_words, text_bytes

WINDOW = 13
#: Items are collected into automata of at most about this many words, so what is broadcast at once has a
#: bound; more items make more automata, and the texts stream through one after the other.
WORDS_PER_AUTOMATON = 200_000

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


class PassageAutomaton:
    """Suffix automaton over the words of several items; state 0 is the empty run."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        words = np.concatenate([w for _, w in items]) if items else np.zeros(0, dtype=np.uint64)
        self.vocabulary = np.unique(words)
        self.shortest = min((min(len(w), window) for _, w in items if len(w)), default=0)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: dict[int, set[str]] = {}
        for name, hashes in items:
            state = 0
            for word in np.searchsorted(self.vocabulary, hashes).tolist():
                state = self._extend(state, word)
                self.items[state].add(name)
            if 0 < len(hashes) < window:
                self.whole.setdefault(state, set()).add(name)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.items[self.link[state]] |= self.items[state] if self.link[state] else set()

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.link) - 1

    def _split(self, before: int, word: int) -> int:
        """The state reached from ``before`` by ``word``, holding no run longer than through ``before``."""
        found = self.next[before][word]
        if self.length[found] == self.length[before] + 1:
            return found
        copy = self._state(self.length[before] + 1, self.link[found], dict(self.next[found]))
        self.link[found] = copy
        while before >= 0 and self.next[before].get(word) == found:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, set[str]]]:
        """For each window that ends at a word: the word's position, the window's length and its items."""
        state, length = 0, 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            suffix = state
            if length >= self.window:
                while self.length[self.link[suffix]] >= self.window:
                    suffix = self.link[suffix]
                yield at, self.window, self.items[suffix]
            while self.whole and suffix > 0:
                if suffix in self.whole and self.length[suffix] <= length:
                    yield at, self.length[suffix], self.whole[suffix]
                suffix = self.link[suffix]

    def scan(self, texts: list[bytes]) -> list[dict]:
        """Per text: words, hit words, items with windows in it, and byte ranges of the hit passages."""
        words = find_words(texts, NOT_ALPHANUMERIC)
        ids = np.searchsorted(self.vocabulary, words.hashes)
        known = np.zeros(len(ids), dtype=bool)
        if len(self.vocabulary):
            known = self.vocabulary[np.minimum(ids, len(self.vocabulary) - 1)] == words.hashes
        n_words = np.bincount(words.text, minlength=len(texts))
        hit = np.zeros(len(ids) + 1, dtype=np.int64)  # +1 where a window begins, -1 behind its end
        items: dict[int, set[str]] = {}
        # Only runs of words that all occur in items can hold a window.
        new_text = np.diff(words.text, prepend=-1) != 0
        begins = np.flatnonzero(known & (new_text | ~np.concatenate([[False], known[:-1]])))
        stops = np.concatenate([new_text[1:], [True]]) if len(ids) else new_text
        ends = np.flatnonzero(known & (stops | ~np.concatenate([known[1:], [False]]))) + 1
        for first, end in zip(begins.tolist(), ends.tolist(), strict=True):
            if end - first < self.shortest:
                continue
            for at, length, names in self.matches(ids[first:end].tolist()):
                hit[first + at + 1 - length] += 1
                hit[first + at + 1] -= 1
                items.setdefault(int(words.text[first]), set()).update(names)
        covered = np.cumsum(hit[:-1]) > 0
        n_hit = np.bincount(words.text[covered], minlength=len(texts))
        spans: dict[int, list[dict]] = {}
        at = np.flatnonzero(covered)
        for group in np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(words.text[at]) > 0)) + 1):
            if len(group):
                one = {"start": int(words.start[group[0]]), "end": int(words.end[group[-1]])}
                spans.setdefault(int(words.text[group[0]]), []).append(one)
        return [
            {"n_words": int(n_words[i]), "n_hit": int(n_hit[i]), "items": sorted(items.get(i, ())), "spans": spans.get(i, [])}
            for i in range(len(texts))
        ]


def _joined(a: dict, b: dict) -> dict:
    """Findings of two automata over the same text; hit words are counted again by the caller."""
    spans: list[dict] = []
    for s in sorted(a["spans"] + b["spans"], key=lambda s: s["start"]):
        if spans and s["start"] <= spans[-1]["end"]:
            spans[-1] = {"start": spans[-1]["start"], "end": max(spans[-1]["end"], s["end"])}
        else:
            spans.append(s)
    return {"n_words": a["n_words"], "n_hit": 0, "items": sorted({*a["items"], *b["items"]}), "spans": spans}


def automata(benchmark: DataFrame, item_id: str, text: str, window: int, words_per_automaton: int) -> Iterator[PassageAutomaton]:
    """Automata over all items, each over at most about ``words_per_automaton`` words."""
    items, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        hashes = find_words([(row[1] or "").encode()], NOT_ALPHANUMERIC).hashes
        items.append((row[0] if row[0] is not None else "", hashes))
        size += len(hashes)
        if size >= words_per_automaton:
            yield PassageAutomaton(items, window)
            items, size = [], 0
    yield PassageAutomaton(items, window)


def _findings(shared: list[Broadcast], texts: list[bytes]) -> list[dict]:
    """What the automata find in each text, as :meth:`PassageAutomaton.scan` does."""
    out = []
    for _, some in blocks(texts):
        found = shared[0].value.scan(some)
        for more in shared[1:]:
            found = [_joined(a, b) for a, b in zip(found, more.value.scan(some), strict=True)]
        if len(shared) > 1:
            for one, t in zip(found, some, strict=True):
                one["n_hit"] = sum(len(find_words([t[s["start"] : s["end"]]], NOT_ALPHANUMERIC).hashes) for s in one["spans"])
        out += found
    return out


def _scan_with(shared: list[Broadcast]):
    @F.arrow_udf(FOUND)
    def scan(text: pa.Array) -> pa.Array:
        return pa.array([f for at in range(0, len(text), 1024) for f in _findings(shared, text_bytes(text.slice(at, 1024)))], type=_FOUND_ARROW)

    return scan


def _without_spans(text: bytes, spans: list[dict]) -> bytes:
    for s in reversed(spans):
        text = text[: s["start"]] + text[s["end"] :]
    return text


def _clean_with(shared: list[Broadcast]):
    """Counts and, for texts with a hit, what is left without the passages."""
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("rest", pa.string())])

    @F.arrow_udf("struct<n_words:bigint,n_hit:bigint,rest:string>")
    def clean(text: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(text), 1024):
            texts = text_bytes(text.slice(at, 1024))
            for t, f in zip(texts, _findings(shared, texts), strict=True):
                out.append({"n_words": f["n_words"], "n_hit": f["n_hit"], "rest": _without_spans(t, f["spans"]).decode() if f["n_hit"] else None})
        return pa.array(out, type=kind)

    return clean.asNondeterministic()  # else Spark scans each text once for the filter and once more for the result


def _broadcast_automata(benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, words_per_automaton: int = WORDS_PER_AUTOMATON) -> list[Broadcast]:
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(a) for a in automata(benchmark, item_id, item_text, window, words_per_automaton)]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> Column:
    """A struct column for ``docs``: n_words, n_hit, items (sorted as text) and spans (bytes, end exclusive).

    A word is hit if it lies in any occurrence of an item's window.
    """
    return _scan_with(_broadcast_automata(benchmark, item_id, item_text, window, words_per_automaton))(F.col(text))


def contaminated(n_hit: Column, n_words: Column, per_cent: int = 5) -> Column:
    """Whether at least ``per_cent`` of a text's words are hit."""
    return (n_hit > 0) & (n_hit * 100 >= n_words * per_cent)


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", per_cent: int = 5, **options) -> DataFrame:
    """``docs`` without texts that consist of test items to ``per_cent`` or more, and without shorter passages.

    Columns stay as they are; texts without a hit are returned unchanged.
    """
    clean = _clean_with(_broadcast_automata(benchmark, **options))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), clean(F.col(text)).alias("_found"))
    kept = found.where(~contaminated(F.col("_found.n_hit"), F.col("_found.n_words"), per_cent))
    return kept.select(*[(F.coalesce("_found.rest", F.col("_row")[c]) if c == text else F.col("_row")[c]).alias(c) for c in docs.columns])
