"""Document quality: text evidence combined with what is known of a document's site.

Hierarchical empirical Bayes: labelled documents give each site, and each path
under it, a rate of good documents.  Rates of sparse sites shrink toward the
global rate, those of sparse paths toward their site, as strongly as the spread
of each level around the one above warrants.  The rate is the prior of a document, its text the
evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.logistic import Logistic, fit_logistic
from tillbook.llm.tables import sent_whole_if_small

#: At most so many labelled documents train the text classifier; rates use all labels.
SAMPLE = 20_000
MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang", least: float = 0.5) -> DataFrame:
    """Add ``quality`` (0 to 1, the chance that a document is good) and ``good`` (``quality >= least``).

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``site`` and
    ``path``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Nulls in
    site or path are a site or path of their own; unseen ones get the rate of the
    level above.  Null and empty texts are judged like any other, by their
    features.  Without labels every document gets 0.5 and is good.

    One narrow pass over the texts; rates are grouped aggregates.
    """
    marks = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_good")).dropna().dropDuplicates(["_id"])
    # the row travels as one column, so that its names never meet those used here
    kept = [c for c in docs.columns if c not in ("quality", "good")]
    rows = docs.select(F.struct(*kept).alias("doc"), "doc_id", "text", F.col(site).alias("site"), F.col(path).alias("path"))
    model = fit_evidence(rows.select("doc_id", "text"), marks)
    sites, paths, overall = site_rates(rows.join(marks, F.col("doc_id") == F.col("_id")).select(F.col("site").alias("_site"), F.col("path").alias("_path"), "_good"))
    odds = F.coalesce("_path_odds", "_site_odds", F.lit(overall)) + _evidence(model)(F.col("text").cast("binary"))
    return (
        rows.join(sent_whole_if_small(paths), F.col("site").eqNullSafe(F.col("_site")) & F.col("path").eqNullSafe(F.col("_path")), "left")
        .drop("_site", "_path")
        .join(sent_whole_if_small(sites), F.col("site").eqNullSafe(F.col("_site")), "left")
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select("doc.*", "quality", (F.col("quality") >= least).alias("good"))
    )


def fit_evidence(docs: DataFrame, marks: DataFrame) -> Logistic:
    """Train on the ``SAMPLE`` labelled documents whose hashed ids come first."""
    some = marks.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)
    rows = (
        docs.join(F.broadcast(some), F.col("doc_id") == F.col("_id"))
        .select(F.pandas_udf(_features, "array<double>")(F.col("text").cast("binary")).alias("features"), "_good")
        .toPandas()
    )
    features = np.stack(rows["features"].to_numpy()) if len(rows) else np.zeros((0, len(text_features(b""))))
    return fit_logistic(features, rows["_good"].to_numpy(float))


def site_rates(labelled: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Log-odds of good documents per site, per path, and overall, each shrunk toward the level above."""
    paths = labelled.groupBy("_site", "_path").agg(F.count("*").alias("n"), F.sum("_good").alias("good"))
    sites = paths.groupBy("_site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = sites.agg(F.sum("n"), F.sum("good")).first()
    rate = ((good or 0) + 1) / ((n or 0) + 2)
    site_rate = _shrunk(F.lit(rate), _strength(sites, F.lit(rate)))
    sites = sites.select(F.col("_site").alias("_owner"), site_rate.alias("_rate"))
    joined = paths.join(sites, F.col("_site").eqNullSafe(F.col("_owner")))
    path_rate = _shrunk(F.col("_rate"), _strength(joined, F.col("_rate")))
    return (
        sites.select(F.col("_owner").alias("_site"), _odds(F.col("_rate")).alias("_site_odds")),
        joined.select("_site", "_path", _odds(path_rate).alias("_path_odds")),
        float(np.log(rate / (1 - rate))),
    )


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _shrunk(above: Column, strength: float) -> Column:
    return (F.col("good") + above * strength) / (F.col("n") + strength)


def _strength(groups: DataFrame, above: Column) -> float:
    """How many labels the rate ``above`` a group is worth, by the spread of groups around it beyond chance."""
    spread = F.sum(F.col("n") * (F.col("good") / F.col("n") - above) ** 2)
    count, n, squares, found, chance = groups.agg(F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")), spread, F.avg(above * (1 - above))).first()
    if not count or count == 1 or n == count:
        return 1000.0
    between = (found - (count - 1) * chance) / (n - squares / n)
    return float(np.clip(chance / between - 1, 1, 1000)) if between > 0 else 1000.0


def text_features(text: bytes) -> np.ndarray:
    """Shares of punctuation marks, capitals, digits, white space and repeated words or lines."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(text))
    shares = np.append(counts[MARKS], [counts[65:91].sum(), counts[48:58].sum(), counts[10], counts[32], counts[128:].sum()]) / n
    long_line = max(map(len, lines)) / n
    return np.concatenate(
        [np.sqrt(shares), [len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines), long_line, n / max(1, len(words)) / 100, np.log1p(len(words)) / 10]]
    )


def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: text_features(text or b""))


def _evidence(model: Logistic):
    """How much the text alone shifts the log-odds."""

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.stack([text_features(text or b"") for text in texts]) if len(texts) else np.zeros((0, len(model.mean)))
            yield pd.Series(model.log_odds(features) - model.base)

    return evidence
