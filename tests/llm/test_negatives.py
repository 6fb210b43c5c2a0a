import numpy as np
from pyspark.sql import functions as F

from cumulus.llm.negatives import mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string"


def mine(df, **options):
    got = mine_hard_negatives(df, F.col("id") % 10 == 0, "id", "vector", "label", **options)
    return sorted(tuple(r) for r in got.collect())


def by_hand(rows, positives, negatives):
    rows = [(i, label, np.floor(np.array(v, dtype=float) * 256).astype(int)) for i, label, v in rows]
    out = []
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out += [(i, j, rank, k, -p, -s) for rank, (s, k, _) in enumerate(fits, 1)]
    return sorted(out)


def test_equals_every_pair_scored(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    rows = [(i, int(random.integers(3)), (centres[i % 6] + random.normal(size=8) / 4).round(2).tolist()) for i in range(400)]
    rows += [(i, i % 3, [0.5] * 8) for i in range(400, 460)]  # equal vectors tie
    unusable = [(500, None, [1.0] * 8), (510, 1, None), (520, 1, [None] * 8), (530, 1, [float("nan")] * 8), (540, 1, []), (None, 1, [1.0] * 8), (550, 1, [1.0])]
    df = spark.createDataFrame([(*r, "clash") for r in rows + unusable + rows[:5]], SCHEMA).repartition(5)
    expected = by_hand([(i, label, np.float32(v)) for i, label, v in rows], 3, 4)
    assert expected
    assert mine(df, positives=3, negatives=4) == expected
    assert mine(df, positives=3, negatives=4, block_size=7) == expected


def test_tables_without_rows_or_partners(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine(empty) == []
    assert mine(spark.createDataFrame([(10, 1, [1.0, 2.0], "x")], SCHEMA)) == []
    assert mine(spark.createDataFrame([(1, 1, [1.0, 2.0], "x")], SCHEMA)) == []
