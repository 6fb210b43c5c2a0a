"""The corpus operators applied to whole tables, one function of (spark, base_dir) each.

``held_out`` rows are those that a model never learns from, so its accuracy can
be measured on them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.bpe import Tokenizer
from cumulus.llm.embeddings import link_vectors
from cumulus.llm.html_text import extract_text
from cumulus.llm.language import fit_language_model, identify_language
from cumulus.llm.mixing import mix_sources
from cumulus.llm.repeats import remove_repeats
from cumulus.llm.secrets import find_secrets
from cumulus.llm.simhash import fingerprint, near_duplicates
from cumulus.llm.toxicity import ToxicityModel, fit_toxicity_model
from cumulus.llm.url_rules import judge_urls

TOXIC_SCORE = 0.3
ALLOWED_SITES = ("org/", "com/fr/")
BLOCKED_SITES = ("example.org/es/", "example.org/en/1", "com/de/")


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % folds


def default_tokenizer() -> Tokenizer:
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def toxicity_model(spark: SparkSession, base_dir: str) -> ToxicityModel:
    """Fitted on the labelled documents outside the held-out fold."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    labels = _table(spark, base_dir, "labels").select("doc_id", "toxic")
    return fit_toxicity_model(docs.join(labels, "doc_id").where(_fold("doc_id", 4) != 2), text_key="text_key")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, base_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify_language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest doc_id among its near duplicates."""
    docs = _table(spark, base_dir, "documents").select("doc_id", fingerprint(F.col("text")).alias("fingerprint")).checkpoint()
    return (docs.join(near_duplicates(docs, "doc_id", "fingerprint"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses and keeps when repeated passages are removed from the corpus."""
    kept = remove_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return kept.select("doc_id", (F.length("text") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return (_table(spark, base_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    score = toxicity_model(spark, base_dir).score(F.col("text"))
    return (_table(spark, base_dir, "documents").select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of its source's weight takes."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", "text")
    taken = F.aggregate("mix.draws", F.lit(0).cast("long"), lambda a, d: a + d["words"])
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every vector; the smallest id of a group is kept."""
    found = link_vectors(_table(spark, base_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokenizer = tokenizer or default_tokenizer()
    return (_table(spark, base_dir, "documents").select("doc_id", tokenizer.round_trip(F.col("text")).alias("tokens"))
            .select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"), F.sha2("tokens.ids", 256).alias("ids_sha256"),
                    F.sha2("tokens.text", 256).alias("decoded_sha256")))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block verdict of every page's url."""
    judged = judge_urls(_table(spark, base_dir, "pages"), allow=ALLOWED_SITES, block=BLOCKED_SITES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials of every document: counts, positions and a digest of those found by their form."""
    found = _table(spark, base_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("found", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
