"""Search of benchmark passages in a training corpus with positional inverted indexes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.symbols import row_chunks

#: Benchmark words sent to the executors at once; a larger benchmark takes several passes.
BLOCK_WORDS = 500_000
SEEDS = 500_000  # candidate places tested at once
#: A-Z in lower case; every other ASCII byte but digits and a-z separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
FOUND = "n_words long, n_hit long, spans array<struct<start:int,end:int>>, item_ids array<long>, near_item_ids array<long>"


def folded_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 2, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find every ``window`` of benchmark words in the documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  An item with fewer words is one window; an item
    without words matches nothing.  Returns per document row:

    - ``n_words``, and ``n_hit``, the words inside any exact occurrence;
    - ``spans``: the merged hit stretches, as word positions (end excluded);
    - ``item_ids``: items with an exact occurrence;
    - ``near_item_ids``: items with a window whose words all stand within
      ``slack`` positions of their place, so a few changed or inserted words
      between them do not hide a copy.

    Documents are sharded: each task indexes its own documents (term to sorted
    positions) and answers all windows from their rarest term there.  A window
    with an absent term costs one lookup.  No document row is ever shuffled.
    Null and empty texts have no words; items without id count as hits but are
    not listed.
    """
    spark = docs.sparkSession
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = _blocks(items, window, block_words)
    block = next(blocks, None) or _Queries(window)
    while block:
        following = next(blocks, None)
        sent = spark.sparkContext.broadcast(block)
        schema = "doc_id long, " + ("text binary, " if following else "") + FOUND
        found = found.mapInArrow(partial(_search, sent=sent, slack=slack, keep_text=bool(following)), schema)
        if following:
            found = found.checkpoint()  # one block in memory at a time
        block = following
    return found


class _Queries:
    """Windows of benchmark items as rows of term numbers; 0 fills short windows."""

    def __init__(self, window: int):
        self.window, self.terms, self.rows, self.owners = window, {}, [], []

    def add(self, item_id: int | None, words: list[bytes]) -> None:
        terms = [self.terms.setdefault(word, len(self.terms) + 1) for word in words]
        for start in range(max(1, len(terms) - self.window + 1)):
            row = terms[start : start + self.window]
            self.rows.append(row + [0] * (self.window - len(row)))
            self.owners.append(item_id)

    def __getstate__(self) -> dict:
        rows = np.array(self.rows, np.int32).reshape(-1, self.window)
        return self.__dict__ | {"rows": rows}


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[_Queries]:
    block, size = _Queries(window), 0
    for item in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        if words := folded_words(item[1]):
            block.add(item[0], words)
            size += len(words)
            if size >= block_words:
                yield block
                block, size = _Queries(window), 0
    if size:
        yield block


def _places(ids: np.ndarray, queries: _Queries, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(window, start, exact) of all near occurrences in a text of term numbers."""
    windows = queries.rows
    counts = np.bincount(ids, minlength=len(queries.terms) + 1)
    postings = np.argsort(ids, kind="stable")[counts[0] :]
    first = np.cumsum(counts) - counts[0] - counts
    sizes = np.where(windows > 0, counts[windows], len(ids) + 1)
    rare_first = np.argsort(sizes, axis=1, kind="stable")
    seeds = np.take_along_axis(sizes, rare_first[:, :1], 1)[:, 0] if len(windows) else np.zeros(0, int)
    live = np.flatnonzero(seeds)
    edge = queries.window + slack
    padded = np.concatenate([np.zeros(edge, ids.dtype), ids, np.zeros(2 * edge, ids.dtype)])
    for part in np.split(live, np.flatnonzero(np.diff(np.cumsum(seeds[live]) // SEEDS)) + 1):
        n = seeds[part]
        window = np.repeat(part, n)
        rank = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
        lead = rare_first[window, 0]
        start = postings[first[windows[window, lead]] + rank] - lead
        exact = np.ones(len(start), bool)
        for k in range(1, queries.window):
            offset = rare_first[window, k]
            term = windows[window, offset]
            at = start + offset + edge
            here = (padded[at] == term) | (term == 0)
            near = here.copy()
            for shift in range(1, slack + 1):
                near |= (padded[at - shift] == term) | (padded[at + shift] == term)
            window, start, exact = window[near], start[near], (exact & here)[near]
        yield window, start, exact


def _search(batches: Iterator[pa.RecordBatch], sent: Broadcast, slack: int, keep_text: bool) -> Iterator[pa.RecordBatch]:
    queries: _Queries = sent.value
    length = (queries.rows > 0).sum(axis=1)
    gap = 2 * slack + 1  # no window reaches over it
    for rows in row_chunks(batches):
        words = [folded_words(row["text"]) for row in rows]
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes + gap) - sizes - gap
        ids = np.zeros(int((sizes + gap).sum()), np.int64)
        for w, start in zip(words, starts, strict=True):
            ids[start : start + len(w)] = np.fromiter(map(queries.terms.get, w, repeat(0)), np.int64, len(w))
        change = np.zeros(len(ids) + 1, np.int64)
        exact_items, near_items = ([set(row.get(name) or ()) for row in rows] for name in ("item_ids", "near_item_ids"))
        for row, start in zip(rows, starts, strict=True):
            for span in row.get("spans") or ():
                change[start + span["start"]] += 1
                change[start + span["end"]] -= 1
        for window, start, exact in _places(ids, queries, slack):
            np.add.at(change, start[exact], 1)
            np.add.at(change, start[exact] + length[window[exact]], -1)
            document = np.searchsorted(starts, start + slack, side="right") - 1
            for into, which in ((exact_items, exact), (near_items, slice(None))):
                for doc, item in {(d, queries.owners[w]) for d, w in zip(document[which].tolist(), window[which].tolist(), strict=True)}:
                    if item is not None:
                        into[doc].add(item)
        hit = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2)
        owner = np.searchsorted(starts, edges[:, 0], side="right") - 1
        spans: list[list[dict]] = [[] for _ in rows]
        for doc, (begin, end) in zip(owner.tolist(), edges.tolist(), strict=True):
            spans[doc].append({"start": begin - int(starts[doc]), "end": end - int(starts[doc])})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        columns = {
            "doc_id": pa.array([row["doc_id"] for row in rows], pa.int64()),
            "text": pa.array([row["text"] for row in rows], pa.binary()),
            "n_words": pa.array(sizes, pa.int64()),
            "n_hit": pa.array([sum(s["end"] - s["start"] for s in found) for found in spans], pa.int64()),
            "spans": pa.array(spans, pa.list_(span)),
            "item_ids": pa.array([sorted(x) for x in exact_items], pa.list_(pa.int64())),
            "near_item_ids": pa.array([sorted(x) for x in near_items], pa.list_(pa.int64())),
        }
        if not keep_text:
            del columns["text"]
        yield pa.RecordBatch.from_pydict(columns)
