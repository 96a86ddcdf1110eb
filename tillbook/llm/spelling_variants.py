"""Grouping of words with their rarer misspellings, found by pivotal grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import saved

LETTERS = "A-Za-zÀ-ÿ"
GRAMS = 3  # in the prefix of a word: one more than an edit can change


def count_words(docs: DataFrame, shortest: int = 6, thinned: int | None = None) -> DataFrame:
    """``word`` and ``n`` of every run of letters of at least ``shortest`` code points, A to Z in lower case.

    With ``thinned``, about one of that many words per document loses a letter,
    always the same: a test that misspellings are found.  Null texts have no words.
    Each task adds up its own words before they are shuffled.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = runs.findall((text.as_py() or "").encode().lower().decode())  # bytes: accented capitals stay
                if thinned is None:
                    found.update(words)
                    continue
                for word, n in Counter(words).items():
                    mark = crc32(f"{doc_id.as_py()}:{word}".encode())
                    if mark % thinned == 0:
                        word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
                    if len(word) >= shortest:
                        found[word] += n
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())}, pa.schema([("word", pa.string()), ("n", pa.int64())]))

    return docs.select("doc_id", "text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Give every word the usual spelling that it is probably a slip of.

    ``words`` has distinct ``word``s of four code points or more and their counts ``n``.
    Two words are near if one inserted, deleted or replaced code point separates
    them.  ``form`` is the most frequent near word, the first in code point order of
    equal ones, if it is at least ``ratio`` times as frequent; ``root`` is the end of the
    chain of forms.  Returns ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.
    """
    words = saved(words.select("word", "n"), "words")
    pairs = saved(near_words(words), "near_words")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= F.col("n") * ratio
    formed = saved(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")
        ),
        "word_forms",
    )
    return formed.join(_roots(formed), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(formed: DataFrame) -> DataFrame:
    """End of the chain of every word with a form; each round doubles the steps taken, and counts grow along a chain."""
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left")
        roots = saved(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
    return roots.drop("moved")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of all pairs that one edit separates, in both directions.

    The three rarest bigrams of a word are its prefix; two of them that do not
    overlap are its pivots, and an edit spares at least one.  Of two near words,
    the pivots of one therefore meet the prefix of the other.  The edit lies to one
    side of the spared bigram, so the bigram stands at the same place counted from
    the start or from the end, and the text up to there is equal.  Of what lies
    beyond, the edit leaves the first or the last half equal, and the lengths are
    within one.  All this is in the join key, so that words which merely begin or end
    alike, however many, are never compared with each other.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.struct(F.substring("word", i, F.lit(2)).alias("gram"), i.alias("at")))
    placed = words.select("word", "n", F.inline(grams))
    often = placed.groupBy("gram").agg(F.count("*").alias("often"))
    ranked = (
        placed.join(often, "gram")
        .groupBy("word", "n")
        .agg(F.sort_array(F.collect_list(F.struct("often", "gram", "at"))).alias("grams"))  # as long as the word
        .withColumn("last", F.element_at("grams", GRAMS))
    )
    # equal bigrams rank alike, so all places of the last one belong to the prefix
    prefix = F.filter("grams", lambda g: F.struct(g["often"], g["gram"]) <= F.struct("last.often", "last.gram"))
    signed = saved(ranked.select("word", "n", prefix.alias("prefix"), pivots(F.slice("grams", 1, GRAMS)).alias("pivots")), "word_grams")

    left = signed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_shared_parts(F.col("pivots"), 1)).alias("key"))
    right = signed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(_shared_parts(F.transform("prefix", lambda g: g["at"]), -1)).alias("key"))
    # a word has dozens of keys, which Spark does not foresee: left to itself it may broadcast them all through the driver
    found = left.join(right.hint("merge"), "key").where(F.levenshtein("a", "b", 1) == 1)
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return found.select(F.inline(both)).distinct()


def _shared_parts(places: Column, sign: int) -> Column:
    """What a near word shares if it has the bigram at one of ``places`` and is as long, or one shorter or longer.

    ``sign`` tells which of the two lengths comes first in the key.
    """
    word, size = F.col("word"), F.length("word")

    def keys(at: Column, more: int, from_start: bool) -> Column:
        equal = F.substring(word, F.lit(1), at + 1) if from_start else F.substring(word, at, size)
        rest = F.substring(word, at + 2, size) if from_start else F.substring(word, F.lit(1), at - 1)
        shorter = size + min(more, 0) - F.length(equal)  # what the shorter word has beyond the equal part
        half = F.greatest(F.floor(shorter / 2), F.lit(0)).cast("int")
        last = F.greatest(shorter - half, F.lit(0))
        head = F.concat(F.lit(f"{'<' if from_start else '>'}{more * sign}"), equal)
        return F.array(
            F.concat_ws("|", head, F.lit("first"), F.substring(rest, F.lit(1), half)),
            F.concat_ws("|", head, F.lit("last"), F.substring(rest, F.length(rest) - last + 1, last)),
        )

    return F.flatten(F.transform(places, lambda at: F.concat(*(keys(at, more, side) for more in (-1, 0, 1) for side in (True, False)))))


def pivots(grams: Column) -> Column:
    """Places of the two bigrams without a common letter that are rarest together.

    A dynamic programme over the places in order: the best pair so far, and the
    bigrams that a later one may join.
    """
    by_place = F.array_sort(F.transform(grams, lambda g: F.struct(g["at"], g["often"])))
    single = "struct<at:int,often:bigint>"
    start = F.struct(
        F.lit(None).cast("struct<cost:bigint,first:int,second:int>").alias("pair"), F.array().cast(f"array<{single}>").alias("open")
    )

    def step(state: Column, gram: Column) -> Column:
        apart = F.filter(state["open"], lambda o: o["at"] + 1 < gram["at"])
        rarest = F.array_min(F.transform(apart, lambda o: F.struct((o["often"] + gram["often"]).alias("cost"), o["at"].alias("first"), gram["at"].alias("second"))))
        return F.struct(F.least(state["pair"], rarest).alias("pair"), F.concat(state["open"], F.array(gram)).alias("open"))

    return F.aggregate(by_place, start, step, lambda state: F.array(state["pair"]["first"], state["pair"]["second"]))
