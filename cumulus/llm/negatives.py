"""Hard negatives for contrastive training, mined with an inverted multi-index.

For an anchor, a positive is one of its best-scoring rows of the same label, and a
hard negative is a row of another label that scores almost as well as that
positive.  Scores are inner products.

The index has two codebooks, one for each half of a vector; a pair of codes is a
cell.  A half-code's members lie within a radius of its centre, so the score of
an anchor with any row of a cell is at most

    first.centre1 + |first| * radius1 + second.centre2 + |second| * radius2

A heap visits cells from the highest such bound down (the multi-sequence
algorithm).  A search ends once its window is certified: no cell left can hold
a row that scores above the lowest one still needed.  Results are therefore
exact; the codebooks, fitted on a bounded sample, decide only how soon a search ends.

Rows are stored in cell order and stay where they are.  Anchors come to them in
blocks of a fixed size, so what is broadcast never grows with the table, and a
task sends on no more than the wanted number of rows for each anchor.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.session import new_run_dir

#: Rows a task indexes at a time.
ROWS_INDEXED = 32_768
#: Cells scored between two looks at the stopping rule.
CELLS_A_STEP = 8
_FOUND = "anchor long, wanted int, id long, score long"


class Codebooks:
    """Centres of the first and the second half of the vectors, by k-means on a sample."""

    def __init__(self, sample: np.ndarray, codes: int = 16, rounds: int = 8, seed: int = 5):
        self.cut = sample.shape[1] // 2
        random = np.random.default_rng(seed)
        self.centres = [self._fit(half, codes, rounds, random) for half in (sample[:, :self.cut], sample[:, self.cut:])]

    @staticmethod
    def _fit(points: np.ndarray, codes: int, rounds: int, random: np.random.Generator) -> np.ndarray:
        points = np.unique(points, axis=0)
        centres = points[random.permutation(len(points))[:codes]]
        for _ in range(rounds):
            nearest = _nearest(points, centres)
            centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        return centres

    def codes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _nearest(vectors[:, :self.cut], self.centres[0]), _nearest(vectors[:, self.cut:], self.centres[1])


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


class _Postings:
    """Some rows in cell order, with the bounds that let a search skip cells."""

    def __init__(self, books: Codebooks, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        first, second = books.codes(vectors)
        order = np.lexsort((second, first))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        first, second = first[order], second[order]
        edges = np.flatnonzero(np.r_[True, (np.diff(first) != 0) | (np.diff(second) != 0), True])
        self.halves = []
        for codes, centres, part in ((first, books.centres[0], self.vectors[:, :books.cut]), (second, books.centres[1], self.vectors[:, books.cut:])):
            used, member = np.unique(codes, return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, member, np.linalg.norm(part - centres[codes], axis=1))
            self.halves.append((centres[used], radius, member))
        starts = edges[:-1]
        self.cells = dict(zip(zip(self.halves[0][2][starts].tolist(), self.halves[1][2][starts].tolist()), zip(starts.tolist(), edges[1:].tolist())))

    def half_bounds(self, anchors: np.ndarray, cut: int) -> list[np.ndarray]:
        """Per half an array (anchor, code) of the highest possible half-score; the slack covers rounding."""
        out = []
        for part, (centres, radius, _) in zip((anchors[:, :cut], anchors[:, cut:]), self.halves):
            bound = part @ centres.T + np.linalg.norm(part, axis=1)[:, None] * radius
            out.append(bound + 1e-9 * np.abs(bound) + 0.25)
        return out

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, start, end) of every cell, highest summed bound first."""
        rows, columns = np.argsort(-first), np.argsort(-second)
        a, b = first[rows].tolist(), second[columns].tolist()
        rows, columns = rows.tolist(), columns.tolist()
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if cell := self.cells.get((rows[i], columns[j])):
                yield -bound, *cell
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


class _Best:
    """The ``size`` best (score, smallest id first) rows seen with a score between ``low`` and ``high``."""

    def __init__(self, size: int, low: float, high: float):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    @property
    def needs(self) -> float:
        """A row below this score can't be among the best any more."""
        return self.scores[-1] if len(self.scores) == self.size else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needs) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            best = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[best], ids[best]


def _search(rows: DataFrame, books: Codebooks, anchors: pd.DataFrame, windows: list[list[tuple[float, float]]], same_label: bool, size: int) -> DataFrame:
    """The best ``size`` rows for every window of every anchor, from all ``rows``; columns ``_FOUND``.

    ``anchors`` is one block of bounded size and is broadcast with its windows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(
        (books, anchors["id"].to_numpy(np.int64), anchors["label"].to_numpy(), np.array(anchors["vector"].tolist(), dtype=np.float64), windows))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books, anchor_ids, anchor_labels, anchor_vectors, windows = shared.value
        best = [[_Best(size, *w) for w in ws] for ws in windows]
        for part in _gather(batches, ROWS_INDEXED):
            postings = _Postings(books, part["id"].to_numpy(np.int64), part["label"].to_numpy(), np.array(part["vector"].tolist(), dtype=np.float64))
            first, second = postings.half_bounds(anchor_vectors, books.cut)
            highest = first.max(axis=1) + second.max(axis=1)
            for at, wanted in enumerate(best):
                if not wanted or highest[at] < min(w.needs for w in wanted):
                    continue
                pending: list[tuple[int, int]] = []

                def score_pending() -> None:
                    picked = np.concatenate([np.arange(*cell) for cell in pending])
                    labels = postings.labels[picked] == anchor_labels[at]
                    picked = picked[(labels == same_label) & (postings.ids[picked] != anchor_ids[at])]
                    scores = postings.vectors[picked] @ anchor_vectors[at]
                    for w in wanted:
                        w.add(scores, postings.ids[picked])
                    pending.clear()

                for bound, start, end in postings.visit(first[at], second[at]):
                    if bound < min(w.needs for w in wanted):
                        break
                    pending.append((start, end))
                    if len(pending) == CELLS_A_STEP:
                        score_pending()
                if pending:
                    score_pending()
        found = [(anchor_ids[at], number, i, s) for at, wanted in enumerate(best) for number, w in enumerate(wanted)
                 for i, s in zip(w.ids.tolist(), w.scores.tolist())]
        yield pd.DataFrame(found, columns=["anchor", "wanted", "id", "score"]).astype({"score": "int64"})

    order = Window.partitionBy("anchor", "wanted").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "vector").mapInPandas(scan, _FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))


def _gather(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    held, n = [], 0
    for part in batches:
        held.append(part)
        n += len(part)
        if n >= rows:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if n:
        yield pd.concat(held, ignore_index=True)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, positives: int = 5,
                        negatives: int = 5, least_share: tuple[int, int] = (4, 5), steps: int = 256,
                        block_size: int = 4_096, sample_size: int = 16_384) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows for which ``is_anchor`` holds are the anchors.  Each has up to
    ``positives`` positives; each of these gets the ``negatives`` best rows of
    another label that score at most as much as the positive and at least
    ``least_share`` (a fraction) of it.  Equal scores are ordered by id.

    Components are rounded down to steps of 1 / ``steps``, so scores are whole
    numbers, exact below 2**53 in whatever order they are summed.  Rows with a
    null id, label or vector or a null or non-finite component take no part, nor
    do vectors that differ in length from most of the sample.  A row never pairs with its own id.  Rows that repeat an id count once.  Without
    anchors or rows the result is empty.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard_negatives")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    row = F.struct(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                   F.transform(vector_col, lambda x: F.floor(x.cast("double") * steps).cast("double")).alias("vector"),
                   F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = (vectors.where(finite).select(row.alias("r")).select("r.*")
              .where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").dropDuplicates(["id"]))
    usable.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(sample_size).toPandas()["vector"].tolist()
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not sample:
        return empty
    length = Counter(map(len, sample)).most_common(1)[0][0]
    books = Codebooks(np.array([v for v in sample if len(v) == length], dtype=np.float64))

    @F.pandas_udf("int")
    def cell(parts: pd.Series) -> pd.Series:
        first, second = books.codes(np.array(parts.tolist(), dtype=np.float64))
        return pd.Series(first * len(books.centres[1]) + second)

    # By cell, so that a task holds few cells and most anchors can skip it; the id splits a crowded cell.
    rows.where(F.size("vector") == length).withColumn("cell", cell("vector")).repartitionByRange("cell", "id").sortWithinPartitions("cell").write.parquet(f"{folder}/cells")
    rows = spark.read.parquet(f"{folder}/cells")

    after, blocks = None, 0
    while True:
        waiting = rows.where("is_anchor") if after is None else rows.where(F.col("is_anchor") & (F.col("id") > after))
        block = waiting.select("id", "label", "vector").orderBy("id").limit(block_size).toPandas()
        if not len(block):
            break
        after = int(block["id"].iloc[-1])
        everything = [[(-np.inf, np.inf)]] * len(block)
        near = _search(rows, books, block, everything, True, positives).toPandas()  # at most block_size * positives rows
        by_anchor = {a: g.sort_values("rank") for a, g in near.groupby("anchor")}
        chosen = [by_anchor.get(a, near[:0]) for a in block["id"]]
        share, whole = least_share
        windows = [[(-(-share * int(s) // whole), int(s)) for s in g["score"]] for g in chosen]
        pairs = [(int(a), number, int(p), int(s)) for a, g in zip(block["id"], chosen) for number, (p, s) in enumerate(zip(g["id"], g["score"]))]
        if pairs:
            positive = spark.createDataFrame(pairs, "anchor long, wanted int, positive_id long, positive_score long")
            (_search(rows, books, block, windows, False, negatives).join(positive, ["anchor", "wanted"])
             .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/block={blocks}"))
            blocks += 1
    return spark.read.schema(empty.schema).parquet(f"{folder}/found").select(empty.columns) if blocks else empty
