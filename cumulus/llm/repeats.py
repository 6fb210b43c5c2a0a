"""Removal of long strings that occur more than once, by parsing text at content-defined triggers.

A byte string of ``length`` bytes is repeated when it starts at two places of
the corpus.  The texts are parsed with a rolling hash: the trigger of a
position is the place of the smallest hash among the next ``WINDOW`` ones, so
equal strings have equal triggers wherever they stand, and about a hundred
neighbouring positions share one.  Such a run of positions is looked up as a
whole in a dictionary of all runs:

* its context (every byte its strings cover) occurs again: all are repeated;
* what follows its trigger occurs nowhere else: none is;
* otherwise it crosses the edge of a repeated passage, and only then are its
  strings looked up one by one.

The dictionary is dealt over tasks by hash.  Documents are grouped into chunks;
a chunk asks for each distinct key once and gets back the keys that occur more
than once, so a passage that a third of all documents share costs a dictionary
task no more than one entry a chunk.  Keys are 64-bit hashes (128 bits for
contexts, which are compared within their trigger's group).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

WINDOW = 200
GRAM = 16
#: About as much text goes to a task at once, however large the corpus is.
CHUNK_BYTES = 32 << 20
#: Positions parsed at a time; bounds the arrays a task holds.
SEGMENT = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_ASK = "bucket int, chunk int, trigger binary, key binary, many binary"
_ANSWER = "chunk int, whole binary, edge binary, repeated binary"


class _Chunk:
    """The texts of one chunk back to back, in an order that does not depend on how they arrived."""

    def __init__(self, table: pa.Table, text: str, length: int):
        order = pc.sort_indices(table, sort_keys=[(text, "ascending")])
        self.others = table.drop_columns(text).take(order)
        texts = [t or b"" for t in table[text].take(order).to_pylist()]
        self.length, self.data = length, b"".join(texts)
        self.ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first position, last position, trigger) of runs of positions that share a trigger."""
        codes = np.frombuffer(self.data, np.uint8)
        for begin in range(0, len(codes) - self.length + 1, SEGMENT):
            part = codes[begin:begin + SEGMENT + self.length - 1]
            grams = _BYTE_VALUES[part]
            for step in (1, 2, 4, 8):
                grams = grams[:-step] * np.uint64(pow(int(_MIX), step, 1 << 64)) + grams[step:]
            grams = (grams ^ (grams >> np.uint64(31))) * _MIX
            low = np.uint64((1 << 21) - 1)
            smallest, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
            while width < WINDOW:
                step = min(width, WINDOW - width)
                smallest = np.minimum(smallest[:-step], smallest[step:])
                width += step
            count = len(part) - self.length + 1
            trigger = (smallest[:count] & low).astype(np.int64) + begin
            at = np.arange(begin, begin + count)
            inside = at + self.length <= self.ends[np.searchsorted(self.ends, at, side="right")]
            starts = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (inside[1:] != inside[:-1])]))
            lasts = np.append(starts[1:], count) - 1
            kept = inside[starts]
            yield starts[kept] + begin, lasts[kept] + begin, trigger[starts[kept]]

    def contexts(self, first: np.ndarray, last: np.ndarray, trigger: np.ndarray) -> np.ndarray:
        data, digest, length = self.data, xxhash.xxh64_intdigest, self.length
        return np.array([digest(data[a:b + length], t - a) for a, b, t in
                         zip(first.tolist(), last.tolist(), trigger.tolist())], np.uint64)

    def after_triggers(self, trigger: np.ndarray) -> np.ndarray:
        data, digest, size = self.data, xxhash.xxh64_intdigest, self.length - WINDOW
        return np.array([digest(data[t:t + size]) for t in trigger.tolist()], np.uint64)

    def strings(self, at: np.ndarray) -> np.ndarray:
        data, digest, length = self.data, xxhash.xxh64_intdigest, self.length
        return np.array([digest(data[p:p + length]) for p in at.tolist()], np.uint64)

    def edge_positions(self, first, last, keys, edge) -> np.ndarray:
        """Positions of the runs whose context is among ``edge``."""
        found = np.isin(keys, edge)
        sizes = (last - first + 1)[found]
        return np.repeat(first[found], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _ask(chunk: int, buckets: int, trigger: np.ndarray, key: np.ndarray) -> pa.Table:
    """One row for each bucket with the distinct keys of this chunk that belong there."""
    order = np.lexsort((key, trigger))
    trigger, key = trigger[order], key[order]
    new = np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (key[1:] != key[:-1])]) if len(key) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    many = np.diff(np.append(at, len(key))) > 1
    trigger, key = trigger[at], key[at]
    bucket = (trigger % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(b, order[i:j]) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
    return pa.table({"bucket": pa.array([b for b, _ in rows], pa.int32()), "chunk": pa.array([chunk] * len(rows), pa.int32()),
                     "trigger": pa.array([trigger[i].tobytes() for _, i in rows], pa.binary()),
                     "key": pa.array([key[i].tobytes() for _, i in rows], pa.binary()),
                     "many": pa.array([many[i].tobytes() for _, i in rows], pa.binary())})


def _numbers(column, kind=np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(b for b in column.to_pylist() if b), kind)


def _asked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """chunk, trigger, key, whether the key occurs more than once; in the order of trigger, key and chunk."""
    trigger, key, many = _numbers(table["trigger"]), _numbers(table["key"]), _numbers(table["many"], bool)
    chunk = np.repeat(table["chunk"].to_numpy(), [len(b) // 8 for b in table["key"].to_pylist()])
    order = np.lexsort((chunk, key, trigger))
    chunk, trigger, key, many = chunk[order], trigger[order], key[order], many[order]
    same = np.concatenate([[False], (trigger[1:] == trigger[:-1]) & (key[1:] == key[:-1])])
    repeated = many | same | np.append(same[1:], False)
    return chunk, trigger, key, repeated, same


def _answers(chunk: np.ndarray, **keys: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """For each chunk, the keys of every kind that its mask selects."""
    names = ("whole", "edge", "repeated")
    order = np.argsort(chunk, kind="stable")
    chunks, starts = np.unique(chunk[order], return_index=True)
    parts = np.split(order, starts[1:])
    return pa.table({"chunk": pa.array(chunks, pa.int32())} | {
        n: pa.array([keys[n][0][i][keys[n][1][i]].tobytes() if n in keys else None for i in parts[:len(chunks)]], pa.binary()) for n in names})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", spans: str = "removed_spans",
                   length: int = 400, whole_characters: bool = False) -> DataFrame:
    """The rows of ``docs`` without the bytes of any string of ``length`` bytes that starts elsewhere too.

    The text column becomes binary: what is left of its UTF-8 bytes, in order.
    ``spans`` (start, end) lists the maximal removed runs as byte offsets of
    the original text.  Every occurrence is removed, the first included, and
    strings are judged on the texts as given.  A null text counts as empty.
    With ``whole_characters`` the parts of characters that a removal cuts
    through go too, so the rest is valid text.  ``id_col`` only deals the rows
    over tasks; other columns pass through.
    """
    if length < WINDOW + GRAM:
        raise ValueError(f"length must be at least {WINDOW + GRAM}")
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    chunks, buckets = max(2 * tasks, total // CHUNK_BYTES), tasks
    others = [c for c in docs.columns if c not in (text, spans)]
    chunk_col = "_chunk"
    while chunk_col in docs.columns:
        chunk_col = "_" + chunk_col
    rows = docs.select(*others, F.col(text).cast("binary").alias(text),
                       F.pmod(F.xxhash64(id_col, text), F.lit(chunks)).cast("int").alias(chunk_col))
    kept_schema = StructType([*rows.select(*others).schema.fields, StructField(text, BinaryType()),
                              StructField(spans, ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])))])

    def ask_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, text, length)
        found = [(chunk.after_triggers(t), chunk.contexts(a, b, t)) for a, b, t in chunk.runs()]
        triggers, contexts = (np.concatenate([np.empty(0, np.uint64), *part]) for part in (zip(*found) if found else ((), ())))
        return _ask(key[0].as_py(), buckets, triggers, contexts)

    def answer_runs(table: pa.Table) -> pa.Table:
        chunk, trigger, key, repeated, same = _asked(table)
        starts = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        contexts = np.add.reduceat((~same).astype(np.int64), starts)
        mixed = np.repeat(contexts > 1, np.diff(np.append(starts, len(trigger))))
        # Of a repeated context, one occurrence stands for all when its strings are compared with others.
        edge = mixed & ~same
        told = repeated | edge
        return _answers(chunk[told], whole=(key[told], repeated[told]), edge=(key[told], edge[told]))

    def ask_strings(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        edge, found = _numbers(answers["edge"]), [np.empty(0, np.uint64)]
        if table.num_rows and len(edge):
            chunk = _Chunk(table, text, length)
            for a, b, t in chunk.runs():
                found.append(chunk.strings(chunk.edge_positions(a, b, chunk.contexts(a, b, t), edge)))
        strings = np.concatenate(found)
        return _ask(key[0].as_py(), buckets, strings, strings)

    def answer_strings(table: pa.Table) -> pa.Table:
        chunk, _, key, repeated, _ = _asked(table)
        return _answers(chunk[repeated], repeated=(key[repeated], np.ones(int(repeated.sum()), bool)))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, text, length)
        whole, edge, strings = (_numbers(answers[n]) for n in ("whole", "edge", "repeated"))
        cover = np.zeros(len(chunk.data) + 1, np.int32)
        if len(whole) or len(strings):
            for a, b, t in chunk.runs():
                keys = chunk.contexts(a, b, t)
                every = np.isin(keys, whole)
                np.add.at(cover, a[every], 1)
                np.add.at(cover, b[every] + length, -1)
                at = chunk.edge_positions(a, b, keys, edge)
                at = at[np.isin(chunk.strings(at), strings)]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + length, -1)
        removed = np.cumsum(cover, out=cover)[:-1] > 0
        kept, cuts, begin = [], [], 0
        codes = np.frombuffer(chunk.data, np.uint8)
        for end in chunk.ends.tolist():
            gone = removed[begin:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            left = codes[begin:end][~gone].tobytes() if len(edges) else chunk.data[begin:end]
            kept.append(left.decode("utf-8", "ignore").encode() if whole_characters else left)
            cuts.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
            begin = end
        out = chunk.others.select(others)
        return (out.append_column(text, pa.array(kept, pa.binary()))
                .append_column(spans, pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))))

    by_chunk = rows.groupBy(chunk_col)
    about_runs = by_chunk.applyInArrow(ask_runs, _ASK).groupBy("bucket").applyInArrow(answer_runs, _ANSWER)
    about_strings = (by_chunk.cogroup(about_runs.groupBy("chunk")).applyInArrow(ask_strings, _ASK)
                     .groupBy("bucket").applyInArrow(answer_strings, _ANSWER))
    answers = about_runs.unionByName(about_strings)
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(cut, kept_schema)
