"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Documents are hashed into ``blocks`` blocks a source.  A source whose target
is 1.3 times its size gives all its blocks once and a permuted three tenths of
them again; of the last block it gives whole documents in the order of a hash
until the target is reached.  The document at the target is taken whole or left
out if that misses the target by ``max_miss`` of it at most.  Otherwise it gives
only its first words, so at most one document of a source is ever cut.

The draws are then dealt to output shards.  The root of a binary tree holds
how many blocks each source gives; every node hands half of them to its left
child, taking from each source as many as drawing blindly from the urn of all
would (a multivariate hypergeometric draw), until each leaf is one shard with
an exact quota of every source.  A shard takes the next blocks in the source's
permuted order, so no draw is used twice, and orders its documents by a hash.

All randomness comes from hashes of the seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target) in words, from rows of (source, size).

    Weights repeat over the sources in code point order, null last.  The
    sources share ``budget`` times all words by weight; none gets more than
    ``max_repeats`` times its size, and what it leaves is shared again.
    """
    every = Window.partitionBy(F.lit(0))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last()))
    weighed = (totals.withColumn("weight", F.element_at(cycle, (place - 1) % len(weights) + 1))
               .withColumn("cap", F.col("source_size") * max_repeats))
    # In order of cap per weight the capped sources come first; the water level peaks where they end.
    before = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (weighed.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _uniform(*parts) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` blind draws from ``total`` blocks hit the ``marked`` ones (inverse distribution).

    Probabilities are taken relative to the mode, first upwards from it and
    then downwards, so no factorials are needed.
    """
    least, most = F.greatest(F.lit(0), drawn + marked - total), F.least(drawn, marked)
    mode = F.least(most, F.greatest(least, F.floor((drawn + 1) * (marked + 1) / (total + 2))))
    none = F.array().cast("array<bigint>")
    counts = F.concat(F.when(most > mode, F.sequence(mode + 1, most)).otherwise(none),
                      F.when(least < mode, F.sequence(mode - 1, least)).otherwise(none))

    def ratio(k):
        """Probability of k + 1 hits over that of k."""
        return (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1)).cast("double")

    def walk(aim):
        # The state holds what every step needs, so nothing is worked out again for each.
        start = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), mode.alias("found"), mode.alias("mode"), aim.alias("aim"))

        def step(a, k):
            p = F.when(k > a["mode"], a["p"] * ratio(k - 1)).otherwise(F.when(k == a["mode"] - 1, F.lit(1.0)).otherwise(a["p"]) / ratio(k))
            return F.element_at(F.transform(F.array(p), lambda p: F.struct(
                p.alias("p"), (a["sum"] + p).alias("sum"), F.when(a["sum"] < a["aim"], k).otherwise(a["found"]).alias("found"),
                a["mode"].alias("mode"), a["aim"].alias("aim"))), 1)

        return F.aggregate(counts, start, step)

    return walk(uniform * walk(F.lit(0.0))["sum"])["found"]


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """(shard, source, blocks) for 2 ** levels shards, from one row a source with its number of blocks."""
    kind = "array<struct<source:string,blocks:bigint>>"
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("quota")).select(F.lit(0).cast("long").alias("shard"), "quota")
    for level in range(levels):
        total = F.aggregate("quota", F.lit(0).cast("long"), lambda a, q: a + q["blocks"])
        start = F.struct(F.col("total").alias("total"), F.floor((F.col("total") + F.col("shard") % 2) / 2).alias("drawn"), F.array().cast(kind).alias("out"))

        def take(a, q):
            hits = _hypergeometric(a["total"], q["blocks"], a["drawn"], _uniform(F.lit(seed), F.lit(level), F.col("shard"), q["source"]))
            # An array of one gives the draw a name, so it is made once.
            return F.element_at(F.transform(F.array(hits), lambda x: F.struct(
                (a["total"] - q["blocks"]).alias("total"), (a["drawn"] - x).alias("drawn"),
                F.concat(a["out"], F.array(F.struct(q["source"].alias("source"), x.alias("blocks")))).alias("out"))), 1)

        nodes = nodes.withColumn("total", total).withColumn("left", F.aggregate("quota", start, take)["out"])
        right = F.zip_with("quota", "left", lambda q, x: F.struct(q["source"].alias("source"), (q["blocks"] - x["blocks"]).alias("blocks")))
        nodes = nodes.select(F.inline(F.array(F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quota")),
                                              F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("quota")))))
    return nodes.select("shard", F.inline("quota"))


def _last_documents(counted: DataFrame, partial: DataFrame, max_miss: float) -> DataFrame:
    """(source_key, block, pass, last, share): the document at the target of each partial draw, and how much of it is taken."""
    drawn = ["source_key", "block", "pass"]
    sizes = (counted.where("size > 0").join(partial.select(*drawn, "target", "wanted"), ["source_key", "block"])
             .groupBy(*drawn, "target", "wanted", "order").agg(F.sum("size").alias("size")))
    left = F.col("wanted") - F.sum("size").over(Window.partitionBy(*drawn).orderBy("order")) + F.col("size")
    near = F.least("left", F.col("size") - F.col("left")) <= max_miss * F.col("target")
    share = F.col("left") / F.col("size")
    return (sizes.withColumn("left", left).where("left > 0 AND left <= size")
            .select(*drawn, F.col("order").alias("last"), F.when(near, F.round(share)).otherwise(share).alias("share")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, max_repeats: float = 2.0,
                blocks: int = 512, levels: int = 6, seed: int = 23, max_miss: float = 0.0002) -> DataFrame:
    """The rows of ``docs`` with a struct column ``mix``.

    ``mix.size`` is the document's words, ``mix.source_size`` and ``mix.target``
    are its source's, and ``mix.draws`` lists (shard, place, words): each time
    the mix takes the document, where, and how many of its first words.  A
    document the mix does not take has no draws.  A null text has no words.
    Rows that agree in id and text count as one document.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != "mix"}
    key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    rows = docs.select(*[F.col(c).alias(n) for c, n in names.items()], F.col(source).alias("source"), key.alias("source_key"), count_words(F.col(text)).alias("size"),
                       F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(blocks)).alias("block"),
                       F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_col), F.col(text)).alias("order"))
    # Numbers only, so that the texts are not counted again for the last blocks.
    counted = rows.select("source", "source_key", "block", "order", "size").checkpoint()
    sizes = counted.groupBy("source", "source_key", "block").agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, budget, max_repeats).withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")

    # Passes over a source: whole ones first, then the part that is left of its target.
    pass_words = F.least(F.col("source_size").cast("double"), F.greatest(F.lit(0.0), F.col("target") - F.col("pass") * F.col("source_size")))
    permuted = Window.partitionBy("source_key", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "source_key", "block"), "block")
    draws = (sizes.where("size > 0").join(targets, "source_key")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(-(-max_repeats // 1)) - 1)))).withColumn("pass_words", pass_words)
             .withColumn("before", F.sum("size").over(permuted) - F.col("size"))
             .withColumn("wanted", F.round(F.col("pass_words") - F.col("before")).cast("long")).where("wanted > 0")
             .withColumn("draw", F.row_number().over(Window.partitionBy("source_key").orderBy("pass", "before", "block")))
             .select("source_key", "block", "pass", "draw", "target", F.when(F.col("wanted") < F.col("size"), F.col("wanted")).alias("wanted")).checkpoint())
    draws = draws.join(_last_documents(counted, draws.where("wanted IS NOT NULL"), max_miss), ["source_key", "block", "pass"], "left")
    quotas = split_quotas(draws.groupBy(F.col("source_key").alias("source")).agg(F.count("*").alias("blocks")), levels, seed)
    last = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    places = (quotas.withColumn("last", last).where("blocks > 0")
              .select(F.col("source").alias("source_key"), "shard", F.explode(F.sequence(F.col("last") - F.col("blocks") + 1, F.col("last"))).alias("draw")))
    plan = (draws.join(places, ["source_key", "draw"]).groupBy("source_key", "block")
            .agg(F.sort_array(F.collect_list(F.struct("pass", "shard", "last", "share"))).alias("block_draws")))
    plan = (sizes.select("source_key", "block").distinct().join(targets, "source_key").join(plan, ["source_key", "block"], "left"))

    taken = F.transform(F.coalesce("block_draws", F.array().cast("array<struct<pass:int,shard:bigint,last:bigint,share:double>>")), lambda d: F.struct(
        d["shard"].alias("shard"), F.xxhash64(F.lit(seed), d["shard"], d["pass"], F.col(names[id_col])).alias("place"),
        F.when(d["last"].isNull() | (F.col("order") < d["last"]), F.col("size"))
        .when(F.col("order") == d["last"], F.round(d["share"] * F.col("size")).cast("long")).otherwise(F.lit(0)).cast("long").alias("words")))
    return (rows.join(plan, ["source_key", "block"])
            .select(*names.values(), F.struct("size", "source_size", "target", F.filter(taken, lambda d: d["words"] > 0).alias("draws")).alias("mix"))
            .select(*[F.col(n).alias(c) for c, n in names.items()], "mix"))


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each draw, dealt to shards and shuffled within them.

    A document drawn twice comes twice; one drawn in part comes with its first words only.
    """
    options = {"text": text} | options
    drawn = mix_sources(docs, **options)
    columns = [c for c in drawn.columns if c != "mix"]
    rows = drawn.select(*columns, F.col("mix.size").alias("mix"), F.explode("mix.draws").alias("_draw"))
    pieces = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.when(F.col("_draw.words") < F.col("mix"), F.array_join(F.slice(pieces, 1, F.col("_draw.words").cast("int")), "")).otherwise(F.col(text))
    return (rows.withColumn(text, cut).repartition("_draw.shard").sortWithinPartitions("_draw.shard", "_draw.place").select(*columns))
