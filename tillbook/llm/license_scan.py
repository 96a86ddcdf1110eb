"""License notices in documents, found by patience alignment with known texts."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.decontamination import folded_words
from tillbook.llm.license_texts import NOTICES
from tillbook.llm.symbols import row_chunks

FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """Find license notices in whole texts, whichever of their words were changed or have others between.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    per row ``doc_id``, ``license`` (the notice whose matched words most outnumber
    its missing ones, null if there is none), its ``coverage`` (matched share of
    the notice's words) and
    ``found``: every notice with coverage of at least ``least``, with the stretch
    of word positions that it spans.  Null and empty texts hold no notice.
    """
    split = {name: folded_words(text.encode()) for name, text in notices.items()}
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = rows.mapInArrow(partial(_scan, notices=split, least=least), f"doc_id long, found {FOUND}")
    return found.select("doc_id", F.get("found", F.lit(0))["license"].alias("license"), F.get("found", F.lit(0))["coverage"].alias("coverage"), "found")


def _scan(batches: Iterator[pa.RecordBatch], notices: dict[str, list[bytes]], least: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
    search = NoticeSearch(notices, least)
    for rows in row_chunks(batches):
        found = [search.find(folded_words(row["text"])) for row in rows]
        yield pa.RecordBatch.from_arrays([pa.array([row["doc_id"] for row in rows], pa.int64()), pa.array(found, kind)], ["doc_id", "found"])


class NoticeSearch:
    """Word counts of all notices, so that most texts are compared with none of them."""

    def __init__(self, notices: Mapping[str, list[bytes]], least: float):
        self.notices = [(name, notice) for name, notice in notices.items() if notice]
        self.needed = np.array([max(1, ceil(least * len(notice) - 1e-9)) for _, notice in self.notices], np.int64)
        self.terms = {word: i for i, word in enumerate(sorted({word for _, notice in self.notices for word in notice}), 1)}
        self.counts = np.zeros((len(self.notices), len(self.terms) + 1), np.int64)
        for i, (_, notice) in enumerate(self.notices):
            np.add.at(self.counts[i], [self.terms[word] for word in notice], 1)

    def find(self, words: list[bytes]) -> list[dict]:
        """Notices with enough coverage, the best first.

        A missing word counts against a notice, so a license that only adds a clause
        to another does not win by stray words of the text around it.
        """
        terms = np.fromiter(map(self.terms.get, words, repeat(0)), np.int64, len(words))
        shared = np.minimum(self.counts, np.bincount(terms, minlength=len(self.terms) + 1)).sum(axis=1)
        found = []
        for i in np.flatnonzero(shared >= self.needed).tolist():
            name, notice = self.notices[i]
            matched, start, end = best_alignment(words, notice, int(self.needed[i]))
            if matched:
                found.append((2 * matched - len(notice), {"license": name, "coverage": matched / len(notice), "start": start, "end": end}))
        return [match for _, match in sorted(found, key=lambda x: (-x[0], x[1]["license"]))]


def best_alignment(words: list[bytes], notice: list[bytes], needed: int) -> tuple[int, int, int]:
    """Matched words, first and last position + 1 of the stretch of text that fits the notice best; zeros below ``needed`` words.

    Patience alignment of the whole text finds an unchanged copy.  For a changed
    one, each stretch of twice the notice's length (and six words) that starts
    with any of its words is a candidate.  One that comes later can match at most
    as many words more as it has new ones, which rules out most of them unread.
    """
    pairs = align(words, notice)
    if len(pairs) == len(notice) == pairs[-1][0] - pairs[0][0] + 1:
        return len(notice), pairs[0][0], pairs[-1][0] + 1
    places, mirrored = (_places(side) for side in (notice, notice[::-1]))
    at = [i for i, word in enumerate(words) if word in places]
    ends = np.searchsorted(at, np.add(at, 2 * len(notice) + 6)).tolist()
    best, first, last = needed - 1, 0, 0
    i = 0
    while i < len(at) and best < len(notice):
        matched = 0
        if ends[i] - i > best:
            matched, length = in_order([places[words[k]] for k in at[i : ends[i]]], len(notice))
            if matched > best:
                best, last = matched, i + length
                first = last - in_order([mirrored[words[k]] for k in reversed(at[i:last])], len(notice))[1]
            i = max(i + 1, bisect_left(ends, ends[i] + best - matched + 1))
        else:
            i += 1
    return (best, at[first], at[last - 1] + 1) if last else (0, 0, 0)


def _places(notice: list[bytes]) -> dict[bytes, int]:
    """The positions of each word as bits of a number."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(notice):
        places[word] = places.get(word, 0) | 1 << i
    return places


def in_order(places: list[int], size: int) -> tuple[int, int]:
    """Length of the longest common subsequence with a notice of ``size`` words, and how many words of the text it takes.

    A zero bit in ``free`` is a place at which the subsequence grows; an addition
    moves all of them at once, and its carry is a new one.
    """
    every = free = (1 << size) - 1
    longest = taken = 0
    for k, own in enumerate(places, 1):
        moved = free + (free & own)
        free = (moved | (free & ~own)) & every
        if moved > every:
            longest, taken = longest + 1, k
    return longest, taken


def align(text: list[bytes], notice: list[bytes]) -> list[tuple[int, int]]:
    """Patience alignment: pairs of positions of equal words, rising in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        low, high, first, last = gaps.pop()
        while low < high and first < last and text[low] == notice[first]:
            pairs.append((low, first))
            low, first = low + 1, first + 1
        while low < high and first < last and text[high - 1] == notice[last - 1]:
            high, last = high - 1, last - 1
            pairs.append((high, last))
        if low == high or first == last:
            continue
        anchors = _rising(_unique_pairs(text, low, high, notice, first, last))
        ends = [(low - 1, first - 1), *anchors, (high, last)]
        if anchors:
            pairs += anchors
            gaps += [(a + 1, c, b + 1, d) for (a, b), (c, d) in zip(ends, ends[1:])]
    return sorted(pairs)


def _unique_pairs(text: list[bytes], low: int, high: int, notice: list[bytes], first: int, last: int) -> list[tuple[int, int]]:
    """Places of words that occur once in both stretches, in the order of the text."""
    here, there = Counter(text[low:high]), Counter(notice[first:last])
    place = {notice[i]: i for i in range(first, last)}
    return [(i, place[text[i]]) for i in range(low, high) if here[text[i]] == 1 and there[text[i]] == 1]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence that also rises in the second position."""
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, value) in enumerate(pairs):
        at = bisect_left(tails, value)
        back.append(ends[at - 1] if at else -1)
        tails[at : at + 1] = [value]
        ends[at : at + 1] = [k]
    chain = []
    k = ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]
