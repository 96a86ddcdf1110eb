"""URL filter: fixed rules first, then association rules mined from the URLs that they decide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import sent_whole_if_small

#: (verdict, host, path): holds for the host and its subdomains, if the path starts so.
Rule = tuple[str, str, str]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: Sequence[Rule], support: float = 0.001, confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row with a ``url``.

    The longest fitting rule decides, and its URLs are the labelled examples.  For
    the other URLs, frequent combinations of host parts, path segments and query keys
    that go with one verdict in at least ``confidence`` of their examples decide,
    the surest first, then the one with most examples; else ``default`` does.
    Null URLs, and URLs without ``://``, have empty host and path.  Columns of
    ``pages`` with the names of the new ones are replaced.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    # the row travels as one column, so that its names never meet those used here
    named = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"), F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1).alias("query"))
    fixed = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == rule_host) | F.endswith("host", F.lit("." + rule_host))) & F.startswith("path", F.lit(rule_path))
        fixed = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fixed)
    judged = named.withColumns({"_fixed": fixed, "_tokens": _tokens()})
    learned = match_rules(judged.where("_fixed IS NULL").select("_tokens").distinct(), mine_rules(judged, support, confidence))
    return (
        judged.join(sent_whole_if_small(learned.withColumnRenamed("_tokens", "_known")), F.col("_tokens") == F.col("_known"), "left")
        .withColumns({"rule": F.col("_fixed.rule"), "verdict": F.coalesce("_fixed.verdict", "_learned", F.lit(default))})
        .select("page.*", "host", "path", "rule", "verdict")
    )


def _tokens() -> Column:
    """Sorted distinct parts of the host, path segments with their digits masked, and query keys."""
    segments = F.split(F.regexp_replace(F.regexp_replace("path", "^/", ""), "[0-9]+", "#"), "/")
    keys = F.transform(F.filter(F.split("query", "&"), lambda part: part != ""), lambda part: F.substring_index(part, "=", 1))
    kinds = {"host:": F.split("host", r"\."), "path:": segments, "query:": keys}
    return F.array_sort(F.array_distinct(F.concat(*(F.transform(parts, lambda part, kind=kind: F.concat(F.lit(kind), part)) for kind, parts in kinds.items()))))


def mine_rules(judged: DataFrame, support: float, confidence: float) -> DataFrame:
    """``tokens`` -> ``verdict`` with ``sure`` (confidence) and ``share`` (support)."""
    examples = judged.where("_fixed IS NOT NULL").select(F.concat("_tokens", F.array(F.concat(F.lit("verdict:"), "_fixed.verdict"))).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(examples).associationRules
    return found.where(F.startswith(F.col("consequent")[0], F.lit("verdict:"))).select(
        F.col("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("_learned"),
        F.col("confidence").alias("sure"),
        F.col("support").alias("share"),
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The best rule of each distinct token set, by an index from a rule's rarest token to the rule."""
    posting = F.explode("tokens").alias("token")
    often = urls.select(F.explode("_tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    index = (
        rules.withColumn("token", posting)
        .join(often, "token")
        .groupBy("tokens", "_learned", "sure", "share")
        .agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    )
    return (
        urls.select("_tokens", F.explode("_tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("tokens", "_tokens")) == 0)
        .groupBy("_tokens")
        .agg(F.max_by("_learned", F.struct("sure", "share", "_learned")).alias("_learned"))
    )
