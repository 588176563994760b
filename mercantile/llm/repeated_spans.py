"""Removing long strings that documents repeat, byte for byte.

A byte is removed if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further ahead in the same one.

1. Every window of ``length`` bytes is named after the run of ``ANCHOR`` bytes in
   it with the smallest hash. Equal windows have equal anchors, and neighbouring
   windows mostly share theirs, so a document becomes a short list of pieces:
   consecutive windows with one anchor.
2. Pieces meet at their anchor. Of equal pieces the first stays. Only anchors with
   several different pieces need a closer look, for these may still have windows in
   common.
3. Their bytes are fetched, and windows are compared through merged
   Burrows-Wheeler transforms (:mod:`mercantile.llm.interleave`), in blocks of
   whole anchors. Pieces of an anchor with more than ``RIVALS`` of them, such as a
   line that a third of all documents has, are dealt out window by window instead.

NULL texts count as empty, and texts shorter than ``length`` stay as they are.
Documents without an id come before all others. Rows that share an id are ordered
by a hash of their texts; if these are equal too, they are one document, which
does not repeat itself. Very long texts are read in parts that overlap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.llm.interleave import cut_shards, earlier_copies
from mercantile.llm.words import few_rows, mix, text_bytes

LENGTH = 100
ANCHOR = 24
#: Pieces of an anchor that one task compares.
RIVALS = 4096
#: Bytes hashed together, and bytes whose transforms are merged together.
READ_BYTES, MERGE_BYTES = 1 << 19, 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOW = np.uint64(0xFFFFFF)


def text_mark(text: bytes) -> int:
    """A hash that tells texts of one id apart."""
    return zlib.crc32(text) >> 1


class _Hashes:
    """Hashes of any substring of ``joined``."""

    def __init__(self, joined: np.ndarray):
        up, self.down = np.full(len(joined), _BASE), np.full(len(joined), _INVERSE)
        up[:1] = self.down[:1] = 1
        np.multiply.accumulate(self.down, out=self.down)
        self.sums = np.zeros(len(joined) + 1, dtype=np.uint64)
        np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(up), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def all(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    blocks = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def find_pieces(parts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, hash of the piece, part, first window and number of windows."""
    joined = np.frombuffer(b"".join(parts), dtype=np.uint8)
    if len(joined) < length:
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 3
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes) - sizes
    hashes = _Hashes(joined)
    anchors = hashes.all(anchor)
    least = _sliding_minimum((anchors & ~_LOW) | np.arange(len(anchors), dtype=np.uint64), length - anchor + 1)
    at = (least & _LOW).astype(np.int32)
    edge = np.append(True, at[1:] != at[:-1])
    edge[begins[(begins > 0) & (begins < len(at))]] = True
    first = np.flatnonzero(edge)
    part = np.searchsorted(begins, first, side="right") - 1
    end = np.minimum(np.append(first[1:], len(at)), begins[part] + sizes[part] - length + 1)
    whole = end > first
    first, end, part = first[whole], end[whole], part[whole]
    at = at[first]
    piece = mix(hashes.of(first, end + length - 1) + (at - first).astype(np.uint64))
    return anchors[at], piece, part, first - begins[part], end - first


def _parts(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Parts of texts (index of the text, offset in it, bytes) of about ``READ_BYTES`` together; no window is cut."""
    some, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), READ_BYTES):
            part = text[offset : offset + READ_BYTES + length - 1]
            some.append((i, offset, part))
            size += len(part)
            if size >= READ_BYTES:
                yield some
                some, size = [], 0
    if some:
        yield some


def _first_of_each(keys: list[np.ndarray], place: list[np.ndarray]) -> np.ndarray:
    """Whether a row has the smallest place among those with its keys."""
    order = np.lexsort([*place[::-1], *keys[::-1]])
    head = np.ones(len(order), dtype=bool)
    tied = np.ones(max(0, len(order) - 1), dtype=bool)
    for k in keys:
        tied &= k[order][1:] == k[order][:-1]
    head[1:] = ~tied
    first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    out = np.ones(len(order), dtype=bool)
    for p in place:
        out[order] &= p[order] == p[first]
    return out


def _spread(*numbers: np.ndarray) -> np.ndarray:
    value = np.zeros(len(numbers[0]), dtype=np.uint64)
    for n in numbers:
        value = mix(value + n.astype(np.uint64))
    return value.view(np.int64)


def _id_ranks(ids: pa.Array) -> np.ndarray:
    return pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)


def _read_pieces(length: int, anchor: int):
    """anchor, piece, id, mark, start, n and known (a repeat within the block read) of every piece."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = text_bytes(batch.column(1))
            marks = np.array([text_mark(t) for t in texts], dtype=np.int32)
            ranks = _id_ranks(batch.column(0))
            for some in _parts(texts, length):
                at, piece, part, start, n = find_pieces([p for _, _, p in some], length, anchor)
                owner = np.array([i for i, _, _ in some])[part]
                start = start + np.array([o for _, o, _ in some])[part]
                known = ~_first_of_each([at, piece], [ranks[owner], marks[owner], start])
                at = np.where(known, _spread(at, start, ranks[owner]), at.view(np.int64))  # needs no company
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at), pa.array(piece.view(np.int64)), batch.column(0).take(pa.array(owner)), pa.array(marks[owner]),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(known)],
                    names=["anchor", "piece", "id", "mark", "start", "n", "known"],
                )

    return read


def merge_runs(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending runs that cover the same places; runs that touch become one."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    head = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(start) else np.zeros(0, dtype=int)
    return start[head], end[np.append(head[1:], len(start)) - 1] if len(start) else end


def _runs(column: pa.ListArray, row: int) -> dict[str, np.ndarray]:
    values = column[row].values
    return {f.name: values.field(k).to_numpy(zero_copy_only=False) for k, f in enumerate(values.type)}


def _cut_pieces(length: int, rivals: int):
    """Bytes of pieces that need a closer look, and the repeats already known, of each document that has any.

    ``alone`` rows are single windows named by two hashes, from anchors with too many pieces for one task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts, marks = text_bytes(batch.column(2)), batch.column(1)
            rows: dict[str, list] = {c: [] for c in ("anchor", "alone", "row", "start", "n", "piece", "cut")}

            def add(row: int, anchor, alone: bool, start, n, piece, cuts) -> None:
                for name, value in zip(rows, (anchor, np.full(len(start), alone), np.full(len(start), row), start, n, piece, cuts), strict=True):
                    rows[name].append(value)

            for i in np.flatnonzero(batch.column(3).is_valid()):
                found, text = _runs(batch.column(3), i), texts[i]
                start, n, many = found["start"].astype(np.int64), found["n"].astype(np.int64), found["rivals"]
                known = many == 0
                a, b = merge_runs(start[known], start[known] + n[known])
                add(i, _spread(a, np.full(len(a), marks[i].as_py())), False, a, b - a, np.zeros(len(a), dtype=np.int64), [None] * len(a))
                few = (many > 0) & (many <= rivals)
                a, m = start[few], n[few]
                add(i, found["anchor"][few], False, a, m, np.zeros(len(a), dtype=np.int64), [text[x : x + k + length - 1] for x, k in zip(a, m, strict=True)])
                for x, k in zip(start[many > rivals], n[many > rivals], strict=True):
                    at = np.arange(k)
                    hashes = _Hashes(np.frombuffer(text[x : x + k + length - 1], dtype=np.uint8))
                    whole, half = hashes.of(at, at + length), hashes.of(at, at + length // 2)
                    add(i, whole.view(np.int64), True, x + at, np.ones(k, dtype=np.int64), half.view(np.int64), [None] * k)
            if not rows["row"]:
                continue
            flat = {c: np.concatenate(v) for c, v in rows.items() if c != "cut"}
            row = pa.array(flat["row"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat["anchor"]), pa.array(flat["alone"]), batch.column(0).take(row), marks.take(row), pa.array(flat["start"].astype(np.int32)),
                 pa.array(flat["n"].astype(np.int32)), pa.array(flat["piece"]), pa.array([c for cuts in rows["cut"] for c in cuts], type=pa.binary())],
                names=["anchor", "alone", "id", "mark", "start", "n", "piece", "cut"],
            )

    return cut


def _repeats_of_block(block: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window and number of windows of repeats among pieces of whole anchors, which are in order."""
    cuts = block.column("cut").to_pylist()
    sizes = np.array([len(c) for c in cuts])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(cuts), dtype=np.uint8)
    starts = np.zeros(len(text) + 1, dtype=np.int8)
    np.add.at(starts, ends - sizes, 1)
    np.add.at(starts, ends - length + 1, -1)
    copies = earlier_copies(text, cut_shards(ends), np.cumsum(starts[:-1]) > 0, length)
    copies = np.concatenate([[False], copies, [False]])
    edges = np.flatnonzero(copies[1:] != copies[:-1])
    first, end = edges[::2], edges[1::2]
    row = np.searchsorted(ends, first, side="right")
    return row, first - (ends - sizes)[row], end - first


def _compare(length: int):
    """id, mark, start and n of repeated windows; rows come ordered by alone, anchor, piece, id, mark and start."""

    def groups(table: pa.Table) -> np.ndarray:
        anchor = table.column("anchor").to_numpy()
        return np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))

    def distinct(table: pa.Table) -> pa.Table:
        """Without rows that are the same piece of the same document as the one before."""
        same = np.ones(max(0, len(table) - 1), dtype=bool)
        for column in (table.column("anchor").to_numpy(), table.column("mark").to_numpy(), table.column("start").to_numpy(), _id_ranks(table.column("id").combine_chunks())):
            same &= column[1:] == column[:-1]
        return table.filter(pa.array(np.append(True, ~same)))

    def output(table: pa.Table, row: np.ndarray, start: np.ndarray, n: np.ndarray) -> list[pa.RecordBatch]:
        rows = pa.array(row)
        columns = [table.column("id").take(rows), table.column("mark").take(rows), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
        return pa.Table.from_arrays(columns, names=["id", "mark", "start", "n"]).combine_chunks().to_batches()

    def pieces(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known = pc.is_null(table.column("cut"))
        sure = table.filter(known)
        yield from output(sure, np.arange(len(sure)), sure.column("start").to_numpy(), sure.column("n").to_numpy())
        table = table.filter(pc.invert(known))
        if not len(table):
            return
        table = distinct(table)
        ends = np.append(groups(table)[1:], len(table))
        total = np.cumsum(pc.binary_length(table.column("cut")).to_numpy())
        a = 0
        while a < len(table):
            fitting = np.searchsorted(total[ends - 1], (total[a - 1] if a else 0) + MERGE_BYTES, side="right") - 1
            b = int(ends[max(fitting, np.searchsorted(ends, a, side="right"))])
            block = table.slice(a, b - a)
            row, start, n = _repeats_of_block(block, length)
            yield from output(block, row, block.column("start").to_numpy()[row] + start, n)
            a = b

    def windows(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = distinct(table)
        anchor, piece = table.column("anchor").to_numpy(), table.column("piece").to_numpy()
        row = 1 + np.flatnonzero((anchor[1:] == anchor[:-1]) & (piece[1:] == piece[:-1]))
        yield from output(table, row, table.column("start").to_numpy()[row], np.ones(len(row)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            alone = table.column("alone").to_numpy()
            if waiting is not None:
                table = pa.concat_tables([waiting, table])
                alone = table.column("alone").to_numpy()
            split = int(np.searchsorted(alone, True))
            if split < len(table):
                if split:
                    yield from pieces(table.slice(0, split))
                yield from windows(table.slice(split))
                waiting = table.slice(len(table) - 1)  # equal windows that follow are repeats of this one
            else:
                last = int(groups(table)[-1]) if len(table) else 0
                yield from pieces(table.slice(0, last))
                waiting = table.slice(last)
        if waiting is not None and len(waiting) and not waiting.column("alone")[0].as_py():
            yield from pieces(waiting)

    return compare


def _strip(length: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts, spans, kept = text_bytes(batch.column(2)), [], []
            for i, text in enumerate(texts):
                a = b = np.zeros(0, dtype=np.int64)
                if batch.column(3)[i].is_valid:
                    found = _runs(batch.column(3), i)
                    a, b = merge_runs(found["start"].astype(np.int64), found["start"].astype(np.int64) + found["n"] + length - 1)
                spans.append([{"start": int(x), "end": int(y)} for x, y in zip(a, b, strict=True)])
                kept.append(b"".join(text[x:y] for x, y in zip([0, *b], [*a, len(text)], strict=True)))
            sizes = pa.array([len(t) for t in texts], type=pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(spans, type=kind), pa.array(kept, type=pa.binary())], names=["id", "n_bytes", "removed", "kept"])

    return strip


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, rivals: int = RIVALS) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, ``removed`` (start and end of removed runs, in bytes) and ``kept``, the other bytes.

    ``length`` must be 8 at least.
    """
    anchor = max(min(ANCHOR, length // 2), 1)
    kind = docs.schema[doc_id].dataType.simpleString()
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    docs = docs.select(F.col(doc_id).alias("id"), F.shiftright(F.crc32(content), 1).cast("int").alias("mark"), F.col(text).alias("text"))

    pieces = docs.select("id", "text").mapInArrow(_read_pieces(length, anchor), f"anchor bigint, piece bigint, id {kind}, mark int, start int, n int, known boolean")
    same = Window.partitionBy("anchor", "piece").orderBy("id", "mark", "start")
    ranked = pieces.repartition("anchor").withColumn("first", (F.rank().over(same) == 1) & ~F.col("known"))
    ranked = ranked.withColumn("rivals", F.count_if("first").over(Window.partitionBy("anchor")))
    ranked = ranked.withColumn("rivals", F.when(F.col("first"), F.col("rivals")).otherwise(0)).where("rivals != 1")
    lists = ranked.groupBy("id", "mark").agg(F.collect_list(F.struct("anchor", "start", "n", "rivals")).alias("found"))

    def with_lists(lists: DataFrame) -> DataFrame:
        """Both uses of the documents have the same plan, so that Spark moves their texts once."""
        same = docs["id"].eqNullSafe(lists["id"]) & (docs["mark"] == lists["mark"])
        return docs.join(lists, same, "left").select(docs["id"], docs["mark"], docs["text"], "found")

    cut = with_lists(lists).mapInArrow(_cut_pieces(length, rivals), f"anchor bigint, alone boolean, id {kind}, mark int, start int, n int, piece bigint, cut binary")
    cut = cut.repartition("anchor").sortWithinPartitions("alone", "anchor", "piece", "id", "mark", "start")
    repeats = cut.mapInArrow(_compare(length), f"id {kind}, mark int, start int, n int")
    repeats = repeats.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "n")).alias("found"))
    return with_lists(repeats).mapInArrow(_strip(length), f"id {kind}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
