"""Near-duplicate vectors by sign hashing, exact cosines and connected components.

Each of ``tables`` hash tables cuts space with ``bits`` random hyperplanes
through the origin; vectors on the same side of all of them share a bucket and
are compared by their exact cosine.  A pair at cosine 0.93 lies on the same
side of one plane with probability 0.88, so ten planes and 20 tables miss about
one such pair in 600, and fewer of the closer ones.

Equal vectors are merged before hashing.  Buckets are counted and dealt to tasks
without the vectors, which join last and are shuffled to the tasks once.  A bucket over ``block`` vectors is cut
into blocks, and each pair of blocks is compared by its own task.  Tasks return
the number of links of each vector and one link to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components, find_roots, merge_links


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                 min_cosine: float = 0.93, tables: int = 20, bits: int = 10, block: int = 4096, seed: int = 17) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    Only vectors of the same label (and length) are compared.  A vector that
    is null, empty, zero or holds null or non-finite parts, or whose label is
    null, links with nothing and is its own component.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    if rows.schema["vector"].dataType.simpleString() != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    usable = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    classes = (rows.where(usable).groupBy("label", "vector")
               .agg(F.min("id").cast("long").alias("id"), F.count("*").alias("copies")).checkpoint())

    def hash_signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for size, same in part.groupby(part["vector"].map(len)):
                planes = np.random.default_rng(seed).standard_normal((size, tables * bits))
                signs = (np.stack(same["vector"].to_numpy()).astype(float) @ planes > 0).reshape(len(same), tables, bits)
                yield pd.DataFrame({"label": same["label"], "size": size, "id": same["id"], "buckets": list((signs @ (1 << np.arange(bits))).astype(np.int32))})

    kind = classes.schema["label"].dataType.simpleString()
    signed = classes.select("label", "id", "vector").mapInPandas(hash_signs, f"label {kind}, size int, id long, buckets array<int>").checkpoint()
    key = ["label", "size", "hash_table", "bucket"]
    hashed = signed.select("label", "size", "id", F.posexplode("buckets").alias("hash_table", "bucket"))
    counted = hashed.groupBy(*key).count().where("count > 1")  # nothing to compare in the others
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (hashed.join(counted.select(*key, F.ceil(F.col("count") / block).cast("int").alias("blocks")), key).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "hash_table", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")).alias("pair")))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["pair", "id"], ignore_index=True)
        ids, copies, own = (part[c].to_numpy(np.int64) for c in ("id", "copies", "own"))
        roots, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        bounds = np.flatnonzero(np.diff(part["pair"].to_numpy(), prepend=part["pair"].iloc[0] - 1, append=part["pair"].iloc[-1] + 1))
        for first, end in zip(bounds.tolist(), bounds[1:].tolist()):
            if end - first < 2:
                continue
            same = part.iloc[first:end]
            table, crossed = same["hash_table"].iat[0], same["low"].iat[0] != same["high"].iat[0]
            unit = np.stack(same["vector"].to_numpy()).astype(float)
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
            earlier = np.stack(same["buckets"].to_numpy())[:, :table]
            for start in range(0, end - first, 64):
                a, b = np.nonzero(unit[start:start + 64] @ unit[start:].T >= min_cosine)
                a, b = a[b > a] + start, b[b > a] + start
                # A pair counts in the first table it shares a bucket of, and in one pair of blocks.
                new = ~(earlier[a] == earlier[b]).any(axis=1)
                a, b = a[new] + first, b[new] + first
                if crossed:
                    a, b = a[own[a] != own[b]], b[own[a] != own[b]]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                merge_links(roots, a, b)
        return pd.DataFrame({"id": ids, "links": links, "root": ids[find_roots(roots, np.arange(len(ids)))]})[links > 0]

    # Many small buckets share a call; ``pair`` tells them apart.
    tasks = 8 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (dealt.withColumn("task", F.pmod("pair", F.lit(tasks)))
             .join(classes.select("id", "copies", "vector"), "id").join(signed.select("id", "buckets"), "id").groupBy("task").applyInPandas(compare, "id long, links long, root long").checkpoint())
    components = connected_components(found, "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", F.col("id").cast("long")).alias("component_id")))
