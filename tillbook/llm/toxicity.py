"""Toxicity scores from a support vector machine on a gap-weighted subsequence kernel.

Two strings are alike if they share subsequences of letters, the more the fewer
letters stand between: ``i.d.i.o.t`` stays close to ``idiot``.  The kernel is
evaluated against a few landmark strings only (Nystroem), learned from text.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.logistic import Logistic, fit_logistic
from tillbook.llm.tables import saved

LABELLED = 40_000  # labelled documents to find landmarks in, at most
SAMPLE = 6_000  # of these, to learn weights from, at most
ORDER, DECAY = 4, 0.75
SEEN = 3  # toxic documents that a landmark occurs in, at least
LETTERS = 9  # of a landmark, with the mark of a word's start
PIECE = 24  # longer tokens are read as pieces that overlap by half
ALIKE = 0.35  # tokens less like every landmark do not count
CACHE = 400_000  # margins kept per task
PART_CHARS = 4_000_000
PART_VALUES = 1_000_000  # kernel values computed at once


def score_toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if ``score >= least``), ``worst`` (the most toxic token).

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean).  Sentences inherit
    the label of their document.  A document is described by how much its tokens
    resemble each landmark, at most and in sum, so one plain insult tells as much
    as several vague ones.  Letters spelled apart count as one token.  Null and
    empty texts get the score of a document without any toxic token.  With one
    class of labels only, all scores are alike.
    """
    model = fit_toxicity(docs, labels)

    @F.pandas_udf("score double, worst string")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Known()
        for texts in batches:
            found = [x for at in _parts(texts) for x in model.judge(texts.iloc[at].tolist(), known)]
            yield pd.DataFrame(found, columns=["score", "worst"])

    return docs.select(F.col("doc_id"), score("text").alias("_found")).select(
        "doc_id", "_found.score", (F.col("_found.score") >= least).cast("int").alias("predicted"), "_found.worst"
    )


@dataclass
class Known:
    """Tokens already compared with the landmarks, and the likeness of those that resemble any."""

    tokens: set[str] = field(default_factory=set)
    alike: dict[str, np.ndarray] = field(default_factory=dict)


@dataclass
class ToxicityModel:
    landmarks: list[str]
    plane: np.ndarray  # of the support vector machine
    bias: float
    chance: Logistic  # from the distance to the plane to log-odds

    def judge(self, texts: list[str | None], known: Known) -> list[tuple[float, str | None]]:
        """Chance and most suspicious token of each text; ``known`` keeps kernel values from one call to the next."""
        tokens = [text_tokens(text or "") for text in texts]
        if len(known.tokens) > CACHE:
            known.tokens.clear()
            known.alike.clear()
        pooled, worst = pooled_likeness(tokens, self.landmarks, known)
        odds = self.chance.log_odds((pooled @ self.plane + self.bias)[:, None])
        return list(zip((1 / (1 + np.exp(-odds))).tolist(), worst, strict=True))


def pooled_likeness(texts: list[set[str]], landmarks: list[str], known: Known) -> tuple[np.ndarray, list[str | None]]:
    """Per text, the greatest and the summed likeness of its tokens to each landmark, and the token most like any."""
    unseen = list(set().union(*texts) - known.tokens)
    known.tokens.update(unseen)
    own = np.maximum(np.diag(kernel_values(landmarks, landmarks)), 1e-9)
    step = max(1, PART_VALUES // len(landmarks))
    for first in range(0, len(unseen), step):
        part = unseen[first : first + step]
        alike: set[str] = set()
        for row, mark, most in zip(possibly_alike(part, landmarks), landmarks, own, strict=True):
            some = [part[i] for i in np.flatnonzero(row)]
            alike.update(some[i] for i in np.flatnonzero(kernel_values(some, [mark])[:, 0] > ALIKE * most))
        found = sorted(alike)
        for token, values in zip(found, np.minimum(kernel_values(found, landmarks) / own, 1), strict=True):
            known.alike[token] = values.copy()  # a view would keep the whole part
    pooled, worst = np.zeros((len(texts), 2 * len(landmarks))), [None] * len(texts)
    suspects = set(known.alike)
    for i, tokens in enumerate(texts):
        alike = sorted(tokens & suspects)
        if alike:
            likeness = np.stack([known.alike[token] for token in alike])
            pooled[i] = np.concatenate([likeness.max(axis=0), np.minimum((likeness**2).sum(axis=0), 3)])
            worst[i] = alike[int(likeness.max(axis=1).argmax())][1:]
    return pooled, worst


def _parts(texts: pd.Series) -> Iterator[np.ndarray]:
    """Places of texts with about ``PART_CHARS`` characters together."""
    sizes = texts.str.len().fillna(0).cumsum().to_numpy() // PART_CHARS
    for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
        if len(at):
            yield at


def text_tokens(text: str) -> set[str]:
    """Distinct lower-case tokens without their signs and digits.

    Four or more single characters in a row are joined; long tokens are cut into
    pieces that overlap by half.  ``^`` marks the start of each.
    """
    words = text.lower().split()
    tokens = {word if word.isalpha() else "".join(filter(str.isalpha, word)) for word in set(words)}
    if sum(len(token) == 1 for token in tokens) > 1:
        run: list[str] = []
        for word in [*words, "  "]:
            if len(word) == 1:
                run.append(word)
            elif run:
                if len(run) > 3:
                    tokens.add("".join(run))
                run = []
    for token in [t for t in tokens if len(t) > PIECE]:
        tokens.remove(token)
        tokens.update(token[i : i + PIECE] for i in range(0, len(token) - PIECE // 2, PIECE // 2))
    return {f"^{token}" for token in tokens if token}


def possibly_alike(tokens: list[str], landmarks: list[str]) -> np.ndarray:
    """For each landmark and token, whether its letters allow a likeness above ``ALIKE``; the others cannot reach it.

    Each subsequence of the landmark counts once for every way to pick its letters
    from the token, in any order, and as if they stood together there.
    """
    if not tokens:
        return np.zeros((len(landmarks), 0), bool)
    letters = sorted(set().union(*landmarks))
    text = np.array(tokens)
    text = np.ascontiguousarray(text.view(np.int32).reshape(len(tokens), -1).T)
    times = {c: (text == ord(c)).sum(axis=0, dtype=np.float32) for c in letters}
    possible = np.zeros((len(landmarks), len(tokens)), bool)
    for row, mark in zip(possible, landmarks, strict=True):
        most = np.zeros(len(tokens), np.float32)
        begun = np.zeros((ORDER - 1, len(tokens)), np.float32)  # subsequences of 1, 2 ... letters so far
        for c in mark:
            most += times[c] * begun[-1]
            begun[1:] += times[c] * begun[:-1]
            begun[0] += times[c]
            begun *= DECAY
        own = max(float(kernel_values([mark], [mark])[0, 0]), 1e-9)
        row[:] = most * DECAY ** (ORDER + 1) > 0.999 * ALIKE * own
    return possible


def kernel_values(tokens: list[str], landmarks: list[str]) -> np.ndarray:
    """Gap-weighted count of common subsequences of ``ORDER`` letters, for each token and landmark."""
    values = np.zeros((len(tokens), len(landmarks)), np.float32)
    width = max(map(len, landmarks), default=1)
    marks = np.array([[ord(c) for c in mark.ljust(width, "\1")] for mark in landmarks], np.int32).reshape(-1, width).T[:, :, None]
    lengths = np.array([len(token) for token in tokens])
    by_length = np.argsort(lengths, kind="stable")
    by_length = by_length[lengths[by_length] >= ORDER]
    for at in np.array_split(by_length, len(by_length) * len(landmarks) // 2_500 + 1):
        if len(at):  # shorter tokens are filled up with zeros, which match nothing
            letters = np.array([tokens[i] for i in at]).view(np.int32).reshape(len(at), -1)
            values[at] = _aligned(letters, marks).T
    return values


def _aligned(letters: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Dynamic programme over letter positions, for all tokens and landmarks at once.

    ``sums[q][j]`` weighs the common subsequences of q + 1 letters that end at or
    before this letter and the landmark's j-th, by the distance to both.
    """
    width, count, _ = marks.shape
    total = np.zeros((count, len(letters)), np.float32)
    sums = np.zeros((ORDER - 1, width + 1, count, len(letters)), np.float32)
    for i in range(letters.shape[1]):
        ends = (marks == letters[None, None, :, i]) * np.float32(DECAY**2)
        found = ends
        for q in range(ORDER - 1):
            old = sums[q].copy()
            fresh = found + DECAY * old[1:] - DECAY**2 * old[:-1]
            for j in range(width):
                np.multiply(sums[q, j], DECAY, out=sums[q, j + 1])
                sums[q, j + 1] += fresh[j]
            found = ends * old[:-1]
        total += found.sum(axis=0)
    return total


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Landmarks come from the ``LABELLED`` documents whose hashed ids come first, their weights from the first ``SAMPLE``.

    The sampled texts are read whole on the executors; only their kernel values
    come back, so their length has no limit.
    """
    marks = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).dropna().dropDuplicates(["_id"])
    marks = marks.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED)
    labelled = docs.join(F.broadcast(marks), F.col("doc_id") == F.col("_id")).select("_id", "text", "_toxic")
    single = saved(one_of_copies(labelled), "one_of_copies")
    landmarks, counts = telling_stems(labelled.join(F.broadcast(single), "_id", "left_semi"))
    if not landmarks:
        odds = [log(side + 1) for side in labelled.agg(F.count_if(F.col("_toxic") > 0), F.count_if(F.col("_toxic") <= 0)).first()]
        return ToxicityModel(["^"], np.zeros(2), 0.0, Logistic(np.zeros(1), np.ones(1), np.zeros(1), odds[0] - odds[1], odds[0] - odds[1]))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Known()
        for rows in batches:
            for at in _parts(rows["text"]):
                pooled, worst = pooled_likeness([text_tokens(text or "") for text in rows["text"].iloc[at]], landmarks, known)
                yield pd.DataFrame({"_id": rows["_id"].iloc[at], "_toxic": rows["_toxic"].iloc[at], "pooled": list(pooled), "worst": worst})

    some = marks.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)
    sampled = docs.select("doc_id", "text").join(F.broadcast(some), F.col("doc_id") == F.col("_id")).select("_id", "_toxic", "text")
    rows = sampled.mapInPandas(pool, "_id long, _toxic int, pooled array<double>, worst string").toPandas().sort_values(["_id", "worst"])
    toxic = rows["_toxic"].to_numpy(int) > 0
    # a word that only toxic documents use, and often, is toxic as a sentence of its own
    suspects = [f"^{word}" for word in sorted(set(rows["worst"][toxic].dropna()))]
    bad = labelled.where(F.col("_toxic") > 0).count()
    plain = counts.where((F.col("clean") == 0) & (F.col("bad") >= max(3, 0.05 * bad)) & F.col("token").isin(suspects))
    return train(np.stack(rows["pooled"]), toxic, sorted(row["token"] for row in plain.select("token").collect()), landmarks)


def train(pooled: np.ndarray, toxic: np.ndarray, words: list[str], landmarks: list[str]) -> ToxicityModel:
    """Fit the machine to pooled rows, and to toxic ``words`` as sentences of their own, also with a letter put in."""
    gapped = [word[: len(word) // 2 + 1] + "x" + word[len(word) // 2 + 1 :] for word in words[::4]]
    # so is a landmark that no clean document comes close to, however few of the sampled ones hold it
    near_clean = (pooled[~toxic, : len(landmarks)] > 0.9).any(axis=0)
    pure = [mark for mark, near in zip(landmarks, near_clean, strict=True) if not near]
    alone, _ = pooled_likeness([{word} for word in words + gapped + pure], landmarks, Known())
    root = landmark_root(landmarks)
    plane, bias = support_vectors(np.concatenate([pooled, alone]) @ root, np.append(toxic, np.ones(len(alone), bool)))
    plane = root @ plane  # so that scoring needs kernel values only
    return ToxicityModel(landmarks, plane, bias, fit_logistic((pooled @ plane + bias)[:, None], toxic.astype(float)))


def landmark_root(landmarks: list[str]) -> np.ndarray:
    """Inverse square root of the landmarks' own kernel matrix, for both halves of a pooled row.

    Multiplied by it, kernel values become coordinates whose inner products are
    those of the kernel (Nystroem), so landmarks that resemble each other do not
    count twice.
    """
    own = kernel_values(landmarks, landmarks).astype(float)
    size = np.sqrt(np.diag(own))
    values, axes = np.linalg.eigh(own / np.outer(size, size))
    return np.kron(np.eye(2), axes / np.sqrt(np.maximum(values, 0.01)) @ axes.T)


def telling_stems(labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """Landmarks and the counts they come from: strings of 4 to ``LETTERS`` letters that occur in toxic documents more often than chance explains.

    ``labelled`` has ``text`` and ``_toxic``.  Tokens and their parts are counted
    over all rows; only telling ones reach the driver.  The more words there are
    to choose from, the more evidence each needs; their number has no limit.
    """
    counts = saved(
        labelled.mapInPandas(_token_counts, "token string, bad long, clean long").groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean")),
        "token_counts",
    )
    bad, clean = labelled.agg(F.count_if(F.col("_toxic") > 0), F.count_if(F.col("_toxic") <= 0)).first()
    if not bad or not clean:
        return [], counts
    telling = F.col("bad") * clean > 2 * F.col("clean") * bad
    grams = (
        counts.select(F.explode(_grams(F.col("token"))).alias("gram"), F.when(telling, F.col("bad")).otherwise(0).alias("bad"), "clean")
        .groupBy("gram")
        .agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean"))
        .where((F.col("bad") >= SEEN) & (F.col("bad") * clean > F.col("clean") * bad))
    )
    n, m = F.col("bad"), F.col("clean")
    surprise = n * F.log(n / (n + m) * (bad + clean) / bad) + F.when(m > 0, m * F.log(m / (n + m) * (bad + clean) / clean)).otherwise(0)
    grams = saved(grams.withColumn("surprise", surprise), "parts")
    enough = max(5.0, log(max(1, counts.where(F.col("bad") >= SEEN).count())))
    grams = grams.where(F.col("surprise") >= enough)
    holders = counts.where(telling).select("token", "bad", F.explode(_grams(F.col("token"))).alias("gram")).join(grams.select("gram"), "gram")
    left = {row["token"]: row["bad"] for row in holders.select("token", "bad").distinct().toLocalIterator()}
    stems = covering_stems(left, {row["gram"]: row["clean"] for row in grams.toLocalIterator()}, bad / (bad + clean), enough)
    return stems, counts


def one_of_copies(labelled: DataFrame) -> DataFrame:
    """``_id`` of one document of each group with the same label and the same smallest hash of five words in a row.

    Copies and most near copies share it, unrelated texts hardly ever.  Counted
    one by one, a text copied a thousand times would make all its words look telling.
    """

    @F.pandas_udf("long")
    def smallest(texts: pd.Series) -> pd.Series:
        words = ((text or "").encode().lower().split() for text in texts)
        return pd.Series([min(crc32(b" ".join(w[i : i + 5])) for i in range(max(1, len(w) - 4))) for w in words])

    return labelled.groupBy(smallest("text"), F.col("_toxic") > 0).agg(F.min("_id").alias("_id")).select("_id")


def surprise_of(bad: int, clean: int, rate: float) -> float:
    """Log-likelihood by which toxic documents are more frequent here than everywhere, 0 if they are not."""
    if bad <= rate * (bad + clean):
        return 0.0
    return bad * log(bad / (bad + clean) / rate) + (clean * log(clean / (bad + clean) / (1 - rate)) if clean else 0)


def _token_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents that hold each token, one row per token and batch."""
    for rows in batches:
        sides: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(rows["text"], rows["_toxic"], strict=True):
            sides[toxic <= 0].update(text_tokens(text or ""))
        tokens = list(sides[0] | sides[1])
        yield pd.DataFrame({"token": tokens, "bad": [sides[0][t] for t in tokens], "clean": [sides[1][t] for t in tokens]})


def _grams(token: Column) -> Column:
    """Distinct parts of 4, 5 and 6 letters."""

    def parts(n: int) -> Column:
        every = F.transform(F.sequence(F.lit(1), F.length(token) - (n - 1)), lambda i: F.substring(token, i, F.lit(n)))
        return F.when(F.length(token) >= n, every).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(parts(4), parts(5), parts(6)))


def covering_stems(left: dict[str, int], seldom: dict[str, int], rate: float, enough: float) -> list[str]:
    """The most telling part first; a token that holds a chosen one no longer speaks for others."""

    def grams(token: str) -> set[str]:
        return {token[i : i + n] for n in (4, 5, 6) for i in range(len(token) - n + 1)} & seldom.keys()

    def rated(gram: str) -> tuple[float, int, str]:
        return -round(surprise_of(often[gram], seldom[gram], rate), 6), -len(gram), gram

    holders: dict[str, list[str]] = defaultdict(list)
    for token in left:
        for gram in grams(token):
            holders[gram].append(token)
    often = {gram: sum(left[token] for token in tokens) for gram, tokens in holders.items()}
    queue = [rated(gram) for gram in often]
    heapq.heapify(queue)
    stems: list[str] = []
    while queue:
        entry = heapq.heappop(queue)
        gram = entry[2]
        now = rated(gram)
        if often[gram] < SEEN or -now[0] < enough:
            continue
        if now != entry:  # ratings only fall
            heapq.heappush(queue, now)
            continue
        tokens = [token for token in holders[gram] if token in left]
        whole = max(tokens, key=lambda t: (left[t], t))
        stems.append(whole[:LETTERS] if 2 * left[whole] > often[gram] else gram)
        for token in tokens:
            for other in grams(token):
                often[other] -= left[token]
            del left[token]
    return list(dict.fromkeys(stems))


def support_vectors(x: np.ndarray, positive: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, by Newton's method on its support vectors; classes weigh alike."""
    y = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())) * cost * 100
    x = np.column_stack([x, np.ones(len(x))])
    plane = np.zeros(x.shape[1])
    penalty = np.append(np.ones(x.shape[1] - 1), 1e-3)
    for _ in range(30):
        inside = y * (x @ plane) < 1
        part = x[inside] * weight[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + np.diag(penalty), part.T @ y[inside])
        if np.abs(new - plane).max() < 1e-6:
            break
        plane = new
    return plane[:-1], float(plane[-1])
