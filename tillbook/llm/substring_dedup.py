"""Removal of word sequences that occurred before, found by recompression.

Recompression names the runs and pairs of a sequence of symbols, replaces them
by their names and repeats.  Whether two neighbours merge depends on those two
alone, so equal passages get equal symbols inside, wherever they stand.  A
symbol that occurs once in the whole corpus proves that no window around it
repeats; only windows made of shared symbols are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.symbols import pair_names, row_chunks, sequence_names, word_names
from tillbook.session import work_path

ROUNDS = 4  # symbols then span 3 words on average
MIN_SPAN = 3  # shorter symbols recur by chance and prove little
NO_ID = 2**62  # ids are above -2**62; the keys of rows without id lie below


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word that lies in a ``window`` of words whose sequence also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or earlier in the same
    document.  Windows are judged on the input.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``text`` (the kept
    words, joined by one space), ``n_words`` and ``n_removed``, a row per row.

    Null and empty texts have no words.  Rows without id come before all others, in
    an order that their texts decide.  Rows that share an id, or have none and equal
    texts, count as one document that holds all their first occurrences, so exact
    repeats of a row are not emptied.

    Every exchange holds names of bounded size: names seen once, and the
    document that owns each repeated window, come out of partial aggregates, so
    a passage shared by a third of all documents costs one row per task.  Names
    have 64 bits: among 10**9 different shared windows, the chance that any two
    meet by accident is about 3 %.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), -F.pmod(F.xxhash64("text"), F.lit(NO_ID)) - NO_ID).alias("key"),
        F.col("text").cast("binary").alias("text"),
    )
    once = (
        rows.select("key", "text")
        .mapInArrow(partial(_symbols, window=window), "name long, key long")
        .groupBy("name")
        .agg(F.count("*").alias("n"), F.min("key").alias("key"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("name").alias("once"))
    )
    path = work_path(docs.sparkSession, "once_only_symbols")
    once.write.parquet(path)
    once = docs.sparkSession.read.parquet(path)
    owned = (
        rows.join(once, "key", "left")
        .mapInArrow(partial(_shared_windows, window=window), "name long, key long")
        .groupBy("name")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .agg(F.collect_list("name").alias("owned"))
    )
    return (
        rows.join(once, "key", "left")
        .join(owned, "key", "left")
        .mapInArrow(partial(_kept_words, window=window), "doc_id long, text string, n_words long, n_removed long")
    )


class _Corpus:
    """Words of several documents in one array, with a gap after each document."""

    def __init__(self, rows: list[dict]):
        self.words = [(row["text"] or b"").split() for row in rows]
        sizes = np.array([len(words) + 1 for words in self.words])
        self.ends = np.cumsum(sizes)
        self.names = np.zeros(self.ends[-1], np.uint64)
        for words, end in zip(self.words, self.ends, strict=True):
            self.names[end - len(words) - 1 : end - 1] = word_names(words)
        self.gap = np.zeros(len(self.names), bool)
        self.gap[self.ends - 1] = True
        self.document = np.repeat(np.arange(len(rows)), sizes)

    def symbols(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Name, first and last word position + 1 of what each symbol depends on, for symbols that fit a window."""
        names, gap = self.names, self.gap
        repeats = np.zeros(len(names), bool)
        repeats[1:] = (names[1:] == names[:-1]) & ~gap[1:] & ~gap[:-1]
        first = np.flatnonzero(~repeats)
        count = np.diff(np.append(first, len(names)))
        names, gap = np.where(count > 1, pair_names(names[first], count.astype(np.uint64)), names[first]), gap[first]
        # where a run begins and ends depends on the words beside it
        low, high, span = first - 1, first + count + 1, count
        for round_no in range(ROUNDS):
            opens = (pair_names(names, np.full(1, round_no + 1, np.uint64)) >> np.uint64(17)) & np.uint64(1) == 1
            merges = np.zeros(len(names), bool)
            merges[:-1] = opens[:-1] & ~opens[1:] & ~gap[:-1] & ~gap[1:]
            taken = np.append(False, merges[:-1])
            # an opening symbol depends on the next one, a closing symbol on the one before, merged or not
            reach = np.where(opens, np.maximum(high, np.append(high[1:], high[-1])), high)
            back = np.where(opens, low, np.minimum(low, np.append(low[0], low[:-1])))
            at = np.flatnonzero(merges)
            names = names.copy()
            names[at] = pair_names(names[at], names[at + 1])
            span = span.copy()
            span[at] += span[at + 1]
            stay = ~taken
            names, gap, span, low, high = names[stay], gap[stay], span[stay], back[stay], reach[stay]
        gaps = np.append(0, np.cumsum(self.gap))
        inside = (low >= 0) & (gaps[np.minimum(high, len(self.names))] == gaps[np.maximum(low, 0)])
        fits = (high - low <= window) & (span >= MIN_SPAN) & inside
        return names[fits], low[fits], high[fits]

    def shared_windows(self, rows: list[dict], window: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and names of the windows in which no symbol occurs only once."""
        windows = sequence_names(self.names, window)
        gaps = np.append(0, np.cumsum(self.gap))
        inside = gaps[window:] == gaps[: len(gaps) - window] if len(windows) else np.zeros(0, bool)
        once = [np.asarray(row["once"], np.int64) for row in rows if row["once"]]
        if once and len(windows):
            names, low, high = self.symbols(window)
            alone = np.isin(names.view(np.int64), np.concatenate(once))
            change = np.zeros(len(self.names) + 2, np.int64)
            np.add.at(change, np.maximum(high[alone] - window, 0), 1)
            np.add.at(change, low[alone] + 1, -1)
            inside &= np.cumsum(change)[: len(windows)] == 0
        starts = np.flatnonzero(inside)
        return starts, windows[starts]


def _pairs(names: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(keys)], ["name", "key"])


def _keys(rows: list[dict]) -> np.ndarray:
    return np.array([row["key"] for row in rows], np.int64)


def _symbols(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows in row_chunks(batches):
        corpus = _Corpus(rows)
        names, low, _ = corpus.symbols(window)
        yield _pairs(names, _keys(rows)[corpus.document[low]])


def _shared_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows in row_chunks(batches):
        corpus = _Corpus(rows)
        starts, names = corpus.shared_windows(rows, window)
        yield _pairs(names, _keys(rows)[corpus.document[starts]])


def _kept_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows in row_chunks(batches):
        corpus = _Corpus(rows)
        starts, names = corpus.shared_windows(rows, window)
        # a window stays where its document owns it, at its first start there
        own = [pair_names(np.asarray(row["owned"], np.int64).view(np.uint64), np.full(1, i, np.uint64)) for i, row in enumerate(rows) if row["owned"]]
        local, first = np.unique(pair_names(names, corpus.document[starts].astype(np.uint64)), return_index=True)
        stays = np.zeros(len(starts), bool)
        if own:
            stays[first[np.isin(local, np.concatenate(own))]] = True
        change = np.zeros(len(corpus.names) + window + 1, np.int64)
        change[starts[~stays]] += 1
        change[starts[~stays] + window] -= 1
        keep = np.cumsum(change)[: len(corpus.names)] == 0
        texts, removed = [], []
        for words, end in zip(corpus.words, corpus.ends, strict=True):
            kept = keep[end - len(words) - 1 : end - 1]
            texts.append(b" ".join(compress(words, kept)).decode())
            removed.append(len(words) - int(kept.sum()))
        yield pa.RecordBatch.from_pydict(
            {"doc_id": [row["doc_id"] for row in rows], "text": texts, "n_words": [len(w) for w in corpus.words], "n_removed": removed},
            pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]),
        )
