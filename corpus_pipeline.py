"""Corpus preparation from raw documents to token ids.

``STAGES`` run in order, each on everything its predecessor kept.  A stage
takes (spark, docs, base_dir) and returns the columns of ``docs``; the last
one returns token ids.  Between stages the rows are written as Parquet under
the folder named in ``spark.checkpoint.dir`` and read again, so a lost executor
never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.mixing import mixed_documents
from cumulus.llm.queries import TOXIC_SCORE, default_tokenizer, toxicity_model
from cumulus.llm.repeats import remove_repeats
from cumulus.llm.simhash import fingerprint, near_duplicates
from cumulus.session import new_run_dir


#: Whole texts that Spark hands to a Python worker at once; both hold such a batch several times over.
TEXTS_PER_BATCH = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to ``TEXTS_PER_BATCH``; it has to stay so until the stage's rows are read."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(_BATCH_SETTING, TEXTS_PER_BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; all of them if there is no label to learn from."""
    bound_batches(spark)
    model = toxicity_model(spark, base_dir)
    return docs.where(model.score(F.col("text")) < TOXIC_SCORE) if model.is_fitted else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates one row: the one with the smallest id, or any if no row has an id.

    Ids can be null or occur twice, so every row gets a key of its own.  The
    keyed rows are written first, as a second reading could number them anew.
    """
    bound_batches(spark)
    key, print_col = "_row", "_fingerprint"
    while {key, print_col} & set(docs.columns):
        key, print_col = "_" + key, "_" + print_col
    path = f"{new_run_dir(spark, 'near_duplicates')}/keyed"
    (docs.withColumn(key, F.monotonically_increasing_id()).withColumn(print_col, fingerprint(F.col("text")))
     .write.parquet(path))
    keyed = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(key).alias("row"))).alias("first")
    kept = (keyed.groupBy(F.col(print_col).alias("fingerprint")).agg(first)
            .join(near_duplicates(keyed, key, print_col), "fingerprint")
            .groupBy("component_id").agg(F.min("first").alias("first")).select(F.col("first.row").alias(key)))
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


#: Passages of some fifty words and more are cut where they repeat.
PASSAGE_BYTES = 240


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document, without the passages that occur elsewhere too."""
    bound_batches(spark)
    kept = remove_repeats(docs, length=PASSAGE_BYTES, whole_characters=True).withColumn("text", F.col("text").cast("string"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out so that each source meets its target."""
    return mixed_documents(docs).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every row of the mix."""
    bound_batches(spark)
    return (docs.select("doc_id", "source", default_tokenizer().encode(F.col("text")).alias("token_ids"))
            .withColumn("n_tokens", F.size("token_ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_by_weight),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the token ids."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
