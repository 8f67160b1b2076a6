"""URL verdicts: rules first, then two character language models, one per verdict.

Plain DataFrame operations throughout. The URLs that rules decide teach the
models; every other URL goes to the side under which its characters are
likelier for its length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored, table

ORDER = 4
SMOOTHING = 2.0
# Host, path prefix and verdict.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for a null or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase,
                       string.ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def matching_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, as text, and its verdict; else nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col(
            "path").startswith(path)
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _grams(column: str, size: int) -> Column:
    """Every run of ``size`` characters of a text padded at its start and closed at its end."""
    padded = F.concat(F.lit("\x02" * (size - 1)), F.col(column), F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.char_length(column) + 1),
                       lambda i: F.substring(padded, i, F.lit(size)))


def gram_ratios(sites: DataFrame, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """For each character and the ``order`` before it, the log-ratio of its two probabilities.

    ``sites`` has ``site`` and ``verdict`` (null: not learnt from). Each
    model is a variable-order Markov model: the estimate for a context is
    smoothed with that for the context one character shorter, down to equal
    chances for 256 characters.
    """
    grams = (sites.select("verdict", F.explode(_grams("site", order + 1)).alias("gram"))
             .groupBy("gram").agg(*(F.count(F.when(F.col("verdict") == v, 1)).alias(v)
                                    for v in ("allow", "block"))))
    grams = stored(grams, "url-grams")
    # A character with k before it, or the k alone, for every k up to the order.
    ends = F.explode(F.array(*(F.struct(
        F.lit(k).alias("k"), F.substring("gram", order + 1 - k, k + 1).alias("whole"))
        for k in range(order + 1))))
    tails = grams.select("gram", "allow", "block", ends.alias("end")).select(
        "gram", "allow", "block", "end.k", "end.whole",
        F.expr("substring(end.whole, 1, end.k)").alias("context"))

    def sums(key: str, name: str) -> DataFrame:
        return tails.groupBy("k", key).agg(F.sum("allow").alias(f"allow_{name}"),
                                           F.sum("block").alias(f"block_{name}"))

    counts = (sums("whole", "whole").withColumn("context", F.expr("substring(whole, 1, k)"))
              .join(sums("context", "context"), ["k", "context"]).drop("context"))
    levels = (tails.select("gram", "k", "whole").join(counts, ["k", "whole"]).groupBy("gram")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "k", "allow_whole", "allow_context", "block_whole", "block_context")))
                  .alias("levels")))

    def likelihood(side: str) -> Column:
        return F.aggregate("levels", F.lit(1 / 256), lambda p, level: (
            level[f"{side}_whole"] + smoothing * p) / (level[f"{side}_context"] + smoothing))

    return levels.select("gram", (F.log(likelihood("allow")) - F.log(likelihood("block")))
                         .alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], order: int = ORDER,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``margin``.

    ``rule`` is the longest that fits (null: none). Without one, ``verdict``
    comes from ``margin``, the mean log-ratio per character less the midpoint
    between the mean ratios of the URLs that rules allow and block. With no
    margin above zero, as for URLs that favour neither side, the URL is allowed
    at exactly zero and blocked below.
    """
    host, path = host_and_path(F.col(url_col))
    rule, verdict = matching_rule(rules)
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.select("*", F.concat("host", "path").alias("site"), rule.alias("rule"),
                         verdict.alias("verdict"))
    sites = parts.groupBy("site").agg(F.max("verdict").alias("verdict"))
    scored = (sites.select("site", "verdict", F.explode(_grams("site", order + 1)).alias("gram"))
              .join(gram_ratios(sites, order), "gram")
              .groupBy("site", "verdict").agg(F.avg("ratio").alias("ratio")))
    scored = stored(scored, "url-ratios")
    means = dict(scored.where(F.col("verdict").isNotNull()).groupBy("verdict")
                 .agg(F.avg("ratio")).collect())
    middle = (means.get("allow", 0.0) + means.get("block", 0.0)) / 2
    margin = F.col("ratio") - middle
    return (parts.join(scored.select("site", margin.alias("margin")), "site")
            .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(
                "verdict", F.when(F.col("margin") >= 0, "allow").otherwise("block"))
                .alias("verdict"), "margin"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, folder, "pages"), RULES)
