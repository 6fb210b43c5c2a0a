"""Language identification by known words with a back-off to character n-grams.

A text's score for a language is the sum, over its words, of the log relative
frequency of the word in that language.  A word the model has not seen is
scored by its longest known character n-grams instead: the mean over all
n-grams of the greatest length of which the model knows any.

Fitting counts words with Spark on about ``docs_per_language`` different texts
a language (picked by a hash of the text) and keeps the
``max_words`` and ``max_grams`` most frequent entries, so the model that is
sent to the executors has a fixed bound whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 5
#: An entry that a language lacks counts as so many in the language with the most text, whatever the size of
#: its own: a language with little text must not score well on words it has never seen.
ABSENT_COUNT = 0.1
WORDS_CACHED = 500_000

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


class LanguageModel:
    """Log frequencies of words and padded character n-grams, one column a language."""

    def __init__(self, languages: list[str], words: dict[str, int], word_logs: np.ndarray,
                 grams: dict[str, int], gram_logs: np.ndarray):
        self.languages = languages
        self.words, self.word_logs = words, word_logs
        self.grams, self.gram_logs = grams, gram_logs

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency of a lower-case word in every language."""
        row = self.words.get(word)
        if row is not None:
            return self.word_logs[row]
        padded = f" {word} "
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in self.grams]
            if known:
                return self.gram_logs[known].mean(axis=0)
        return np.zeros(len(self.languages))


class _WordRows(dict):
    """Row of each word's scores in a growing matrix, scored once per task."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.word_scores(word)
        self[word] = row
        return row


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       docs_per_language: int = 4000, max_words: int = 50_000,
                       max_grams: int = 100_000) -> LanguageModel:
    """Fit on rows whose text and language are both set."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))

    buckets = 1_000_000
    shares = labelled.sparkSession.createDataFrame(
        [(name, min(buckets, docs_per_language * buckets // max(1, sizes[name]))) for name in languages],
        f"lang {rows.schema['lang'].dataType.simpleString()}, share long")
    # Copies of a text share its hash; taken once, they cannot outgrow the bound.
    sample = rows.join(shares, "lang").where(F.pmod(F.xxhash64("text"), F.lit(buckets)) < F.col("share")).select("text", "lang").distinct()

    counts = (sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}[\\p{L}\\p{M}]*', 0)")).alias("entry"))
              .groupBy("lang", "entry").count().checkpoint())
    grams = counts.select("lang", "count", F.concat(F.lit(" "), "entry", F.lit(" ")).alias("padded"))
    grams = grams.select("lang", "count", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_GRAM)),
        lambda n: F.transform(F.filter(F.sequence(F.lit(1), F.length("padded")), lambda i: i + n - 1 <= F.length("padded")),
                              lambda i: F.substring("padded", i, n))))).alias("entry"))
    words, word_logs = _most_frequent(counts, languages, max_words)
    known_grams, gram_logs = _most_frequent(grams, languages, max_grams)
    return LanguageModel(languages, words, word_logs, known_grams, gram_logs)


def _most_frequent(counts: DataFrame, languages: list[str], limit: int) -> tuple[dict[str, int], np.ndarray]:
    per_language = counts.groupBy("entry", "lang").agg(F.sum("count").alias("n"))
    found = {r["lang"]: r["n"] for r in per_language.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    totals = np.array([max(found.get(name, 0), 1) for name in languages], dtype=float)
    top = (per_language.groupBy("entry").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("parts"))
           .where("total > 1").orderBy(F.desc("total"), "entry").limit(limit).select("entry", F.inline("parts")).toPandas())
    rows, entries = pd.factorize(top["entry"])
    shares = np.zeros((len(entries), len(languages)))
    shares[rows, pd.Index(languages).get_indexer(top["lang"])] = top["n"]
    return {e: i for i, e in enumerate(entries)}, np.log(np.maximum(shares / totals, ABSENT_COUNT / totals.max()))


def identify_language(model: LanguageModel, text: Column) -> Column:
    """struct(lang, score) of each whole text.

    ``score`` is the posterior of the best language under equal priors.  A
    null text, a text without letters and any text under a model that saw no
    language give ``und`` with score 0; equal scores give the first language
    in alphabetical order.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = _WordRows(model)
        for texts in batches:
            found = [_best(rows, t) for t in texts]
            yield pd.DataFrame(found, columns=["lang", "score"])
            if len(rows) > WORDS_CACHED:
                rows = _WordRows(model)

    return predict(text)


def _best(rows: _WordRows, text: str | None) -> tuple[str, float]:
    words = _WORD.findall(text.lower()) if text else []
    if not words or not rows.model.languages:
        return UNKNOWN, 0.0
    where = np.fromiter(map(rows.__getitem__, words), dtype=np.int64, count=len(words))
    logs = rows.scores[where].sum(axis=0)
    best = int(logs.argmax())
    return rows.model.languages[best], float(1.0 / np.exp(np.maximum(logs - logs[best], -700)).sum())
