"""Repeated substrings and lines, near copies and close vectors, against plain brute force."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.tables import ODD_TEXTS, documents, prose
from tillbook.llm.embedding_dedup import link_vectors
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.simhash_dedup import fingerprint, near_duplicates, vantage_point_links
from tillbook.llm.substring_dedup import remove_repeats


def _groups(ids, linked):
    """Smallest reachable id of each, by repeated relaxation."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.fixture(scope="module")
def texts():
    shared, period = prose(1, 60), "p q r " * 40
    out = [prose(10 + i, 150) for i in range(12)] + ODD_TEXTS
    out += [f"{prose(50, 30)} {shared} {prose(51, 10)}", f"{shared} {prose(52, 40)} {shared}", period + prose(53, 5), prose(54, 9) + " " + period]
    return out + [out[0], out[1] + " tail", prose(60, 20), prose(60, 20), prose(60, 19)]


def test_repeated_substrings(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for p in range(len(words) - 19):
            window = tuple(words[p : p + 20])
            if window in seen:
                covered[p : p + 20] = [True] * 20
            seen.add(window)
        want[i] = (b" ".join(w for w, c in zip(words, covered) if not c).decode(), len(words), sum(covered))
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(documents(spark, texts)).collect()}
    assert got == want
    assert sum(n for *_, n in want.values()) > 300


def test_repeated_lines(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    texts = [passage, f"top\n{passage}\nbottom", "first line\nsecond line", "\n\n\n\n", f"{passage}\nx\n{passage}", None, ""]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (passage, 0), 1: ("top\nbottom", 4), 2: (texts[2], 0), 3: (texts[3], 0), 4: ("x", 8), 5: (None, 0), 6: ("", 0)}


def test_rows_that_share_an_id_keep_their_text(spark):
    text = "\n".join(prose(i, 12) for i in range(4))
    for ids in ([5, 5], [None, None]):
        docs = documents(spark, [text, text], ids=ids)
        assert [r["n_removed"] for r in remove_repeated_lines(docs).collect()] == [0, 0]
        assert [r["n_removed"] for r in remove_repeats(docs).collect()] == [0, 0]
        assert near_duplicates(docs).count() == 2


def test_fingerprint_counts_bits_of_all_shingles():
    words = b"to be or not to be or not".split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(6)]
    assert fingerprint(b"To be OR not to be or\tnot") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint(b" \n") == 0 and fingerprint(b"One") == xxhash.xxh64_intdigest(b"one", 42)


def test_near_copies(spark, texts):
    base = prose(70, 400).split()
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 400, 10)]
    every = texts + near
    prints = [fingerprint((t or "").encode()) for t in every]
    linked = [(a, b) for a in range(len(every)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _groups(range(len(every)), linked)
    rows = near_duplicates(documents(spark, every)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == dict(enumerate(prints))


def test_vantage_point_tree_reaches_all_that_is_close():
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = np.array(sorted({s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(40)}), np.uint64)
    linked = [(int(a), int(b)) for i, a in enumerate(prints) for b in prints[:i][np.bitwise_count(prints[:i] ^ a) <= 3]]
    edges = vantage_point_links(prints, 3)
    found = [(int(a), int(b)) for a, b in (edge.ravel() for edge in edges)]
    assert len(found) < len(prints)
    assert _groups(prints.tolist(), found) == _groups(prints.tolist(), linked)


def test_close_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    x = np.concatenate([rng.normal(size=(200, 16)), *(c + 0.12 * rng.normal(size=(8, 16)) for c in centres), centres[:1] * 3])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()}
    want = _groups(range(len(x)), np.argwhere(close).tolist())
    assert {i: got[i]["n_links"] for i in want} == dict(enumerate(close.sum(axis=1).tolist()))
    assert {i: got[i]["component_id"] for i in want} == want
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert [f(docs).count() for f in (remove_repeats, remove_repeated_lines, near_duplicates)] == [0, 0, 0]
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
