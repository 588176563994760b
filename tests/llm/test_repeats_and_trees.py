"""Repeated text, clusters and common beginnings against brute force, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercantile.llm import centroids, interleave, prefix_trie, repeated_spans


def test_interleaved_shards_find_all_copies():
    rnd = np.random.default_rng(1)
    for length in (8, 9, 13):
        text = rnd.integers(97, 99, 300).astype(np.uint8)
        ends = np.array([70, 71, 200, 300])
        starts = np.zeros(300, dtype=bool)
        for a, b in zip([0, *ends[:-1]], ends, strict=True):
            starts[a : max(a, b - length + 1)] = True
        windows = [text[i : i + length].tobytes() if starts[i] else None for i in range(300)]
        expected = [w is not None and w in windows[:i] for i, w in enumerate(windows)]
        assert interleave.earlier_copies(text, ends, starts, length).tolist() == expected


def _without_repeats(documents: list[tuple[int | None, str | None]], length: int) -> dict[tuple[int | None, str | None], bytes]:
    seen, out = set(), {}
    place = lambda d: (d[0] is not None, d[0] or 0, repeated_spans.text_mark((d[1] or "").encode()))
    for doc in sorted(set(documents), key=place):
        text = (doc[1] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if (window := text[i : i + length]) in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        out[doc] = bytes(x for x, g in zip(text, gone, strict=True) if not g)
    return out


@pytest.fixture(scope="module")
def patchwork():
    """Documents pieced together from the same few texts, with missing and repeated ids, texts and rows."""
    rnd = random.Random(3)
    base = ["".join(rnd.choices("ab cé", k=400)) for _ in range(4)]
    rows = []
    for i in range(200):
        cuts = [(rnd.choice(base), rnd.randint(0, 350), rnd.randint(5, 60)) for _ in range(rnd.randint(0, 8))]
        rows.append((rnd.choice([i, i, i, 7, None]), " ".join(t[a : a + n] for t, a, n in cuts) if i % 17 else None))
    return [*rows, *rows[:20], (900, "x" * 500), (901, "ab" * 300)]


@pytest.mark.parametrize(("length", "rivals"), [(20, 4096), (20, 3), (9, 1)])
def test_repeated_text_goes(spark, patchwork, monkeypatch, length, rivals):
    monkeypatch.setattr(repeated_spans, "MERGE_BYTES", 3000)
    docs = spark.createDataFrame([(*r, "x", 1) for r in patchwork], "doc_id long, text string, found string, mark int").repartition(3)
    rest = _without_repeats(patchwork, length)
    got = repeated_spans.remove_repeats(docs, length=length, rivals=rivals).collect()
    assert Counter((r["id"], bytes(r["kept"])) for r in got) == Counter((d[0], rest[d]) for d in patchwork)
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"]) for r in got)
    assert repeated_spans.remove_repeats(docs.limit(0), length=length).collect() == []


def test_parts_of_long_texts_lose_no_window(monkeypatch):
    monkeypatch.setattr(repeated_spans, "READ_BYTES", 50)
    text = bytes(random.Random(2).choices(b"abc", k=333))
    windows = []
    for some in repeated_spans._parts([b"short", text, b""], 20):
        _, _, part, start, n = repeated_spans.find_pieces([p for _, _, p in some], 20, 8)
        windows += [(some[p][0], some[p][1] + a + k) for p, a, m in zip(part, start, n, strict=True) for k in range(m)]
    assert sorted(windows) == [(1, i) for i in range(333 - 19)]


def _cluster(rows: list[tuple[int | None, list]], k: int, rounds: int, dim: int) -> list[tuple[int | None, int, int]]:
    rows = [(i, v) for i, v in rows if v is not None and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    points = [[math.floor(256 * x) for x in v] for _, v in rows]
    name = lambda j: (rows[j][0] is None, hashlib.sha256(f"0:{rows[j][0]}".encode()).hexdigest(), rows[j][1])
    centres = [points[j] for j in sorted(range(len(rows)), key=name)[:k]]
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c, strict=True))
    own = lambda: [min(range(len(centres)), key=lambda c: (away(p, centres[c]), c)) for p in points]
    for _ in range(rounds):
        groups = defaultdict(list)
        for p, c in zip(points, own(), strict=True):
            groups[c].append(p)
        centres = [[sum(x) // len(groups[c]) for x in zip(*groups[c], strict=True)] if c in groups else old for c, old in enumerate(centres)]
    return [(rows[j][0], c, away(points[j], centres[c])) for j, c in enumerate(own())]


@pytest.mark.parametrize("scale", [0.02, 1.0, 9000.0])
def test_clusters_are_exact(spark, monkeypatch, scale):
    """Few distinct values, so that many distances are equal; the largest scale leaves the range of exact doubles."""
    monkeypatch.setattr(centroids, "BLOCK", 40)
    rnd = random.Random(4)
    rows = [(i % 280, [scale * rnd.randint(-3, 3) for _ in range(3)]) for i in range(300)]
    rows += [rows[5], (None, [1.0, 2.0, 3.0]), (1, None), (2, [1.0]), (3, [None, 1.0, 1.0]), (4, [math.nan] * 3), (5, [math.inf] * 3)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(2)
    got, centres = centroids.cluster_vectors(vectors, k=7, rounds=4, dim=3)
    assert Counter(map(tuple, got.collect())) == Counter(_cluster(rows, 7, 4, 3))
    assert len(centres) == 7
    assert centroids.cluster_report(vectors.limit(0), dim=3).collect() == []
    assert {r["distance"] for r in centroids.cluster_report(vectors.where("vec_id = 279"), dim=3).collect()} == {0}


def _tree(conversations: list[tuple[int | None, list | None]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
            if d:
                children[path[: d - 1]].add(path[:d])
    below = lambda p: [q for q in members if q[: len(p)] == p]
    least = lambda p: min((i for i in members[p] if i is not None), default=None)
    saved = lambda p: sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q)
    ended = lambda p: sorted(i for i, turns in conversations if i is not None and tuple((r or "", t or "") for r, t in turns or []) == p)
    return {
        (least(p), len(p), least(p[:-1]) if p else None, len(members[p]), len(children[p]), sum(q not in children or not children[q] for q in below(p)),
         saved(p), hashlib.sha256(",".join(map(str, ended(p))).encode()).hexdigest())
        for p in list(members)
    }


def test_tree_of_common_beginnings(spark):
    rnd = random.Random(6)
    said = [("user", "hé"), ("user", ""), (None, "hi"), ("bot", None), ("bot", "well, " * 3)]
    talks = [(i, [rnd.choice(said) for _ in range(rnd.randint(0, 5))]) for i in range(80)]
    talks += [*talks[:5], (None, [said[0]]), (200, None), *[(i, [said[0], said[4]]) for i in range(300, 360)]]
    table = spark.createDataFrame([(*t, 1) for t in talks], "conv_id long, turns array<struct<role:string,text:string>>, depth int")
    rows = [tuple(r) for r in prefix_trie.trie_report(table).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _tree(talks)
    assert prefix_trie.trie_report(table.limit(0)).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 2, "a", "y"), (1, 2, "a", "y"), (None, 1, "a", None)]
    got = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {1: [("", "first"), ("a", "y"), ("a", "y"), ("b", "x")], None: [("a", "")]}
