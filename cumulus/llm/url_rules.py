"""Allow and block lists for urls, looked up by each rule's rarest literal token.

Every rule is a regular expression over host and path with literal tokens that
any matching url must hold.  The rule is filed under the one that fewest urls
of the table hold; a url's own tokens then fetch the few rules that could
match, and only those expressions run.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that, standing alone in a host name, mark sites nobody wants in a corpus.
UNWANTED_HOST_WORDS = ("casino", "escort", "gambling", "pills", "poker", "porn", "spam", "torrent", "viagra", "warez", "xxx")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty without ``://`` and for null."""
    found = F.instr(url, "://") > 0
    after = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.when(found, host).otherwise(""), F.when(found, path).otherwise("")


def site_rule(rule: str, verdict: str) -> tuple[str, str, str, int, list[str]]:
    """A rule like ``example.org/news/``: the host with its subdomains, and paths that begin so."""
    host, _, path = rule.partition("/")
    # The path's last token may go on in the url, so it is no token to search by.
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", f"{host}/{path}".lower())
    return rule, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape('/' + path)}", len(rule), whole


def host_word_rule(word: str) -> tuple[None, str, str, int, list[str]]:
    return None, "block", rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", 0, [word]


def judge_urls(pages: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (), id_col: str = "page_id", url: str = "url",
               unwanted_words: Sequence[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """(id, url, host, path, rule, verdict) for every row of ``pages``.

    The longest matching site rule decides.  Without one ``rule`` is null, and
    the url is blocked if its host holds an unwanted word, else allowed; so are
    null urls and those without ``://``.
    """
    rules = [site_rule(r, "allow") for r in allow] + [site_rule(r, "block") for r in block] + [host_word_rule(w) for w in unwanted_words]
    host, path = split_url(F.col(url))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    if not rules:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    table = pages.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("n"), F.lit(rule).cast("string").alias("rule"), F.lit(verdict).alias("verdict"), F.lit(pattern).alias("pattern"),
                 F.lit(rank).alias("rank"), F.array(*map(F.lit, tokens)).alias("tokens"))
        for i, (rule, verdict, pattern, rank, tokens) in enumerate(rules)])))
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    held = urls.where("host <> ''").select("id", "url", F.concat("host", "path").alias("place"), F.explode(tokens).alias("token"))

    wanted = table.select("n", F.explode("tokens").alias("token"))
    frequency = held.join(wanted.select("token").distinct(), "token").groupBy("token").count()
    rarest = (wanted.join(frequency, "token", "left").groupBy("n")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("first")).select("n", "first.token"))
    index = table.drop("tokens").join(rarest, "n")
    best = (held.join(index, "token").where(F.expr("place RLIKE pattern"))
            .groupBy(F.col("id").alias("judged_id"), F.col("url").alias("judged_url")).agg(F.max(F.struct("rank", "verdict", "rule")).alias("best")))
    same_page = F.col("id").eqNullSafe(F.col("judged_id")) & (F.col("url") == F.col("judged_url"))
    return (urls.join(best, same_page, "left")
            .select("id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
