"""Near-duplicate documents by fingerprint distance, searched with vantage-point trees.

A fingerprint has one bit for each bit position of the shingle hashes, set
where more than half of the hashes have it.  Equal fingerprints are merged
first.  The others are dealt to shards by vantage-point trees: each inner node
splits its fingerprints by their Hamming distance to a chosen one.  By the
triangle inequality two fingerprints within ``max_bits`` of each other differ by
at most ``max_bits`` in that distance, so a shard is complete once it also gets the
fingerprints that lie just outside its boundary.  Within a shard the same bound
leaves a narrow window of candidates to compare.

The wider the boundary, the more fingerprints go both ways.  Close fingerprints
have a half in which they differ by ``max_bits // 2`` at most, so there are two trees,
each on the distances in one half, with boundaries that narrow.  A node whose
fingerprints hardly differ in its tree's half splits them by the other one, at
the full width.

The trees are built on a bounded sample, which only sets where the boundaries
run; every fingerprint is searched.  A shard that the trees could not make small
(a dense group of near copies) is cut into blocks, and each pair of blocks is
searched by its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components, find_roots, merge_links

HASH_SEED = 42


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """64-bit fingerprint (long) of each whole text.

    A text with fewer words than a shingle is one shingle; a null text or one
    without words gets zero.
    """
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return compute(text)


def _fingerprint(text: str | None, size: int) -> int:
    # On UTF-8 bytes, lower() and split() know ASCII letters and white space only.
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:last].tolist(), ends[min(size, len(words)) - 1:].tolist())], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


class VantageTree:
    """Inner nodes as (half, vantage point, radius, width, inner child, outer child); children below zero are shards."""

    HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32))

    def __init__(self, sample: np.ndarray, total: int, shard_size: int, max_bits: int, seed: int = 7):
        self.max_bits, self.nodes, self.shards = max_bits, [], 0
        self._random = np.random.default_rng(seed)
        self._scale = max(1.0, total / max(1, len(sample)))
        self.roots = [self._split(sample, shard_size, own) for own in (0, 1)]

    def _split(self, points: np.ndarray, shard_size: int, own: int) -> int:
        best = None
        if len(points) * self._scale > shard_size and len(points) >= 16:
            for vantage in self._random.choice(points, 8):
                for half, width in ((self.HALVES[own], self.max_bits // 2), (self.HALVES[1 - own], self.max_bits)):
                    distance = np.bitwise_count((points ^ vantage) & half)
                    radius = int(np.median(distance)) - (width + 1) // 2
                    inner, outer = distance <= radius + width, distance > radius
                    cost = int(inner.sum()) ** 2 + int(outer.sum()) ** 2
                    if best is None or cost < best[0]:
                        best = cost, half, vantage, radius, width, points[inner], points[outer]
        if best is None or best[0] > 0.95 * len(points) ** 2:
            self.shards += 1
            return -self.shards
        _, half, vantage, radius, width, inner, outer = best
        at = len(self.nodes)
        self.nodes.append(None)
        self.nodes[at] = (half, vantage, radius, width, self._split(inner, shard_size, own), self._split(outer, shard_size, own))
        return at

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(shard, positions in ``points``) of every shard that must see them."""
        waiting = [(root, np.arange(len(points))) for root in self.roots]
        while waiting:
            node, at = waiting.pop()
            if node < 0:
                yield -node - 1, at
            elif len(at):
                half, vantage, radius, width, inner, outer = self.nodes[node]
                distance = np.bitwise_count((points[at] ^ vantage) & half)
                waiting += [(inner, at[distance <= radius + width]), (outer, at[distance > radius])]


def _linked_roots(points: np.ndarray, ids: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the smallest id it is tied to by links among ``points``."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    distance = np.bitwise_count(points ^ points[0]).astype(np.int64)
    near = np.argsort(distance, kind="stable")
    points, distance, rank = points[near], distance[near], rank[near]
    roots = np.arange(len(points))
    for start in range(0, len(points), 64):
        block = points[start:start + 64]
        # Only later rows, and by the triangle inequality only those about as far from the vantage point.
        stop = int(np.searchsorted(distance, distance[start + len(block) - 1] + max_bits, side="right"))
        a, b = np.nonzero(np.bitwise_count(block[:, None] ^ points[None, start:stop]) <= max_bits)
        later = b > a
        merge_links(roots, rank[a[later] + start], rank[b[later] + start])
    out = np.empty(len(ids), ids.dtype)
    out[near] = ids[order][find_roots(roots, rank)]
    return out


def near_duplicates(fingerprints: DataFrame, id_col: str, fingerprint_col: str, max_bits: int = 3,
                    shard_size: int = 16_384, sample_size: int = 65_536) -> DataFrame:
    """(fingerprint, component_id): per distinct fingerprint the smallest id in its group.

    Fingerprints at ``max_bits`` or fewer differing bits are linked, and groups
    follow chains of links.  Ids are integers and must not be null.
    """
    spark = fingerprints.sparkSession
    distinct = (fingerprints.groupBy(F.col(fingerprint_col).alias("fingerprint"))
                .agg(F.min(id_col).cast("long").alias("id")).checkpoint())
    sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample_size).toPandas()["fingerprint"]
    tree = VantageTree(sample.to_numpy(np.int64).view(np.uint64), distinct.count(), shard_size, max_bits)
    shared = spark.sparkContext.broadcast(tree)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [(s, len(at)) for s, at in shared.value.route(part["fingerprint"].to_numpy(np.int64).view(np.uint64))]
            yield pd.DataFrame(found, columns=["shard", "members"])

    members = distinct.select("fingerprint").mapInPandas(count, "shard long, members long").groupBy("shard").agg(F.sum("members").alias("members"))
    # One number for each shard of the bounded tree.
    blocks = np.ones(tree.shards, np.int64)
    for row in members.collect():
        blocks[row["shard"]] = max(1, -(-row["members"] // (2 * shard_size)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            points, ids = part["fingerprint"].to_numpy(np.int64), part["id"].to_numpy(np.int64)
            for shard, at in shared.value.route(points.view(np.uint64)):
                own = pd.util.hash_array(points[at]) % np.uint64(blocks[shard])
                for other in range(blocks[shard]):
                    yield pd.DataFrame({"shard": shard, "low": np.minimum(own, other).astype(np.int64),
                                        "high": np.maximum(own, other).astype(np.int64), "fingerprint": points[at], "id": ids[at]})

    def search(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["id"].to_numpy(np.int64)
        roots = _linked_roots(part["fingerprint"].to_numpy(np.int64).view(np.uint64), ids, max_bits)
        return pd.DataFrame({"id": ids, "root": roots})[roots != ids]

    links = (distinct.mapInPandas(deal, "shard long, low long, high long, fingerprint long, id long")
             .groupBy("shard", "low", "high").applyInPandas(search, "id long, root long"))
    components = connected_components(links, "id", "root")
    return (distinct.join(components, distinct["id"] == components["node"], "left")
            .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
