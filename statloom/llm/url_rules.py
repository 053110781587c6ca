"""Url verdicts from an editor's rules and from association rules mined with them.

Urls are taken apart into tokens. Urls that an editor's rule blocks are labelled
as blocked; FP-growth finds token combinations that nearly only blocked urls
have, and those that are frequent enough judge the urls no rule covers. All of
it is DataFrame and Spark ML operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.staging import staged

BLOCKED = "verdict:block"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a url: labels of the host with their place from the end, words of the path.

    Words with digits are left out, since most name a single page.
    """
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    words = F.transform(F.filter(F.split(path, r"[/._-]+"), lambda x: (x != "") & ~x.rlike(r"\d")),
                        lambda x: F.concat(F.lit("path:"), F.lower(x)))
    return F.array_distinct(F.concat(labels, words))


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``verdict``; null if none does.

    A rule (host, path, verdict) fits its host and all subdomains where the path
    starts with the rule's.
    """
    table = F.array(*[F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"),
                               F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
                      for h, p, v in rules])
    fits = F.filter(table, lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"])))
                    & F.startswith(path, r["path"]))
    return F.array_max(fits)


def mine_rules(tokens: DataFrame, support: float, confidence: float) -> DataFrame:
    """Token combinations (``antecedent``) that go with blocked urls, with their ``confidence``.

    ``tokens`` has ``tokens`` and ``verdict`` of all urls. Those without a verdict
    count as not blocked, so that a host is not blocked for the few of its urls
    that are labelled.
    """
    baskets = tokens.select(F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(BLOCKED)))
                            .otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    return model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(
        "antecedent", "confidence")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], support: float = 0.005,
          confidence: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to pages with a ``url``.

    The longest fitting rule of ``rules`` decides. Other urls are blocked if they
    have all tokens of a combination that is found blocked in at least the share
    ``support`` of all urls and of whose urls at least ``confidence`` are blocked,
    else allowed; ``rule`` is then null. Null urls and urls without ``://`` have
    neither host nor path and are allowed. Columns of these names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("_best", best_rule(F.col("host"), F.col("path"), rules)).withColumns(
        {"rule": F.col("_best.rule"), "_given": F.col("_best.verdict"),
         "_tokens": F.array_sort(url_tokens(F.col("host"), F.col("path")))})

    tokens = ruled.select(F.col("_tokens").alias("tokens"), F.col("_given").alias("verdict"))
    mined = staged(mine_rules(tokens, support, confidence).withColumn("rule_id", F.monotonically_increasing_id()),
                   "url-rules")
    # Inverted index: each rule under its tokens; a url matches if it has as many as the rule.
    index = mined.select("rule_id", F.size("antecedent").alias("size"), F.explode("antecedent").alias("token"))
    open_urls = ruled.where("_given IS NULL").select("_tokens").distinct()
    matched = (open_urls.select("_tokens", F.explode("_tokens").alias("token")).join(index, "token")
               .groupBy("_tokens", "rule_id").agg((F.count(F.lit(1)) == F.first("size")).alias("all"))
               .where("all").select(F.col("_tokens").alias("_matched")).distinct())
    verdict = F.coalesce("_given", F.when(F.col("_matched").isNotNull(), "block").otherwise("allow"))
    return (ruled.join(matched, (ruled._tokens == matched._matched) & ruled._given.isNull(), "left")
            .select(*kept, "host", "path", "rule", verdict.alias("verdict")))
