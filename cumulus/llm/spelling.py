"""Spelling variants: words one edit apart, found by walking a distributed trie.

The vocabulary is a trie stored as a table with one row for each inner node: its
outgoing edges, each a character and what lies behind it.  Behind an edge is
either the next node where words part or, where a single word is left, that word.

A search is a table of states (word, position, node, edits).  One join with the
trie moves every state a level down: along the word's next character, or along
another one as its single edit.  A state that reaches the end of a word with one
edit has found a neighbour.  The walk takes as many joins as there are nodes on the
longest path, about as many as a long word has letters and fewer for rare words.
Edits are tried only where words part: elsewhere a word that leaves the only path
leaves the vocabulary.

An edit leaves one half of a word as it is.  Words are therefore walked twice,
forwards with the edit in the second half and backwards with the edit in the
first, each time starting at the node of the untouched half.  That spares the
crowded nodes near the root, where every word would try every letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.session import new_run_dir
from cumulus.sources.sinks import write_bucketed

LETTERS = r"[A-Za-z\u00C0-\u00FF]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(docs: DataFrame, id_col: str, text_col: str, shortest: int = 1) -> DataFrame:
    """(id, word) for every whole run of ``shortest`` or more letters in the texts, A-Z in lower case; null texts have none."""
    words = F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return (docs.select(F.col(id_col).alias("id"), F.explode(words).alias("word"))
            .withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower())))


def _char(word: str, at: Column) -> Column:
    """The character at a position counted from 0; empty beyond the end."""
    return F.substring(word, at + 1, F.lit(1))


def _build_trie(words: DataFrame, top: int, path: str, table: str) -> DataFrame:
    """(node, edges) for every node from depth ``top`` down with two or more words behind it.

    An edge has its character (empty where a word ends), the word behind it with
    its count if it is the only one, and else the next node where words part with
    the ``label`` that leads there.
    """
    depth = F.col("depth")
    edges = (words.withColumn("depth", F.explode(F.sequence(F.lit(top), F.length("word"))))
             .groupBy(_node(depth).alias("node"), _char("word", depth).alias("char"))
             .agg(F.count("*").alias("words"), F.first("way").alias("way"), F.first(depth).alias("depth"),
                  F.min(F.struct("word", "n")).alias("low"), F.max("word").alias("high")))
    # What the first and the last of some words in order share, all of them share.
    same = F.zip_with(F.split("low.word", ""), F.split("high", ""), lambda x, y: x.eqNullSafe(y))
    inner = edges.withColumn("only", F.when(F.col("words") == 1, F.col("low"))).withColumn(
        "shared", F.when(F.col("words") > 1, F.array_position(same, F.lit(False)).cast("int") - 1))
    common = F.substring("low.word", F.lit(1), F.col("shared"))
    edge = F.struct("char", "only", F.substring(common, depth + 2, F.col("shared")).alias("label"), F.xxhash64("way", common).alias("behind"))
    nodes = (inner.groupBy("node").agg(F.sum("words").alias("words"), F.collect_list(edge).alias("edges"))
             .where("words > 1").select("node", "edges"))
    buckets = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_bucketed(nodes, table, path, "node", buckets, sort=False)
    return words.sparkSession.table(table)


def _node(depth: Column) -> Column:
    """Name of the node that the first ``depth`` characters of ``word`` lead to; each way has its own nodes."""
    return F.xxhash64("way", F.substring("word", F.lit(1), depth))


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """(word, near, near_n): all pairs of words one inserted, deleted or replaced character apart, both ways round.

    ``words`` has distinct words of at least ``shortest`` (2 or more) characters
    and their counts ``n``.
    """
    spark, folder = words.sparkSession, new_run_dir(words.sparkSession, "near_words")
    both = words.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("way"), "word", "n")
    both.select("way", F.when(F.col("way") == 1, F.reverse("word")).otherwise(F.col("word")).alias("word"), "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    table = f"trie_{folder.rsplit('-', 1)[1]}"
    trie = _build_trie(words, shortest // 2, f"{folder}/trie", table)

    # ``at`` counts characters of the word, ``lost`` is 1 if one of them has no counterpart in the trie.
    half = F.floor((F.length("word") + F.col("way")) / 2).cast("int")
    states = words.withColumn("at", half).withColumn("lost", F.lit(0)).withColumn("edits", F.lit(0)).withColumn("node", _node(F.col("at")))
    here, char, only = _char("word", F.col("at")), F.col("edge.char"), F.col("edge.only")
    levels: list[str] = []
    while not levels or not states.isEmpty():
        # A word may drop the character it stands at and wait at the same node.  In a run of
        # equal characters only the last is dropped, as all of them leave the same word.
        dropping = (states.where((F.col("edits") == 0) & (here != "") & (here != _char("word", F.col("at") + 1)))
                    .withColumn("at", F.col("at") + 1).withColumn("lost", F.lit(1)).withColumn("edits", F.lit(1)))
        met = states.unionByName(dropping).join(trie, "node").withColumn("edge", F.explode("edges"))
        # Of two words that differ in one character, the one with the smaller character finds the other.
        moved = (met.where((char == here) | ((F.col("edits") == 0) & (here != "") & (char > here)))
                 .withColumn("edits", F.when(char == here, F.col("edits")).otherwise(1)))
        # A single word behind an edge is compared at once; the end of a word always is one.
        rest, other = F.expr("substring(word, at + 2)"), F.expr("substring(edge.only.word, at - lost + 2)")
        label = F.col("edge.label")
        goes_on = only.isNull() & rest.startswith(label)
        levels.append(f"{folder}/level-{len(levels)}")
        (moved.where(goes_on | ((F.col("edits") == 1) & (rest == other)))
         .select("way", "word", "n", (F.col("at") + 1 + F.coalesce(F.length(label), F.lit(0))).alias("at"), "lost", "edits", F.col("edge.behind").alias("node"), only.alias("found"))
         .write.parquet(levels[-1]))
        states = spark.read.parquet(levels[-1]).where("found IS NULL").drop("found")
    spark.sql(f"DROP TABLE {table}")

    def forwards(name: str) -> Column:
        return F.when(F.col("way") == 1, F.reverse(name)).otherwise(F.col(name))

    ends = spark.read.parquet(*levels).where("found IS NOT NULL")
    one, two = F.struct(forwards("word").alias("word"), "n"), F.struct(forwards("found.word").alias("word"), F.col("found.n").alias("n"))
    pairs = ends.select(F.explode(F.array(F.struct(one.alias("a"), two.alias("b")), F.struct(two.alias("a"), one.alias("b")))).alias("p"))
    # A character dropped from a run across the middle is found both ways.
    return pairs.select(F.col("p.a.word").alias("word"), F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n")).distinct()


def group_variants(occurrences: DataFrame, word_col: str = "word", shortest: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``shortest`` characters that occurs ``least_count`` times.

    ``occurrences`` has one row for each time a word is used; null words count
    nowhere.  A word's ``form`` is the most frequent of the ``n_near`` words one
    edit away (equal counts: the first in code-point order), if it is at least
    ``times`` as frequent as the word itself, else null.  ``root`` is where forms
    lead in the end, the word itself if it has no form.  An empty table gives an
    empty result.
    """
    spark, folder = occurrences.sparkSession, new_run_dir(occurrences.sparkSession, "spelling")
    (occurrences.where(F.length(word_col) >= shortest).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
     .where(F.col("n") >= least_count).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    near = (near_words(words, shortest).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")))
    is_form = -F.col("best.less") >= times * F.col("n")
    (words.join(near, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
             F.when(is_form, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/forms"))
    found = spark.read.parquet(f"{folder}/forms")

    # Every step doubles how far a root lies from its word; a form is ``times`` as frequent, so chains are short.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        further = roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")).checkpoint()
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
