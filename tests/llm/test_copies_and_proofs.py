"""Exact copies, Merkle proofs and spelling variants against plain Python. All texts are made up for the tests."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from uuid import uuid4
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.tables import ODD_TEXTS, documents, prose
from tillbook.llm import queries
from tillbook.llm.exact_dedup import deduplicate
from tillbook.llm.merkle_manifest import merkle_manifest
from tillbook.llm.spelling_variants import count_words, near_words, spelling_variants

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _corpus(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def rows():
    texts = [*ODD_TEXTS, *(f"{prose(i, 30)}\n{prose(i, 5)}" for i in range(60))]
    texts += [t.replace(" ", gap) for t in texts[-8:] for gap in ("", "  ", " ")] + [texts[-1]] * 40
    rng = random.Random(1)
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "a", "a", "b", "é", "", None]) if i else "lone", i if i % 7 else None) for i, t in enumerate(texts)]


def test_copies_but_for_white_space(spark, tmp_path, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), doc_id))
    want = {}
    for text, found in groups.items():
        keep = min(found)[1]
        want |= {doc: (keep, len(found), doc == keep, sha256(text.encode()).hexdigest()) for _, doc in found}
    got = queries.exact_copies(spark, _corpus(spark, tmp_path, rows)).collect()
    assert len(got) == len(rows) and {r["doc_id"]: tuple(r[1:]) for r in got} == want
    assert sum(not kept for _, _, kept, _ in want.values()) > 50


def test_later_deliveries_are_compared_with_the_index(spark):
    index = f"kept_{uuid4().hex}"
    first = deduplicate(documents(spark, ["x y", "z", None]), index, buckets=3)
    assert all(r["kept"] for r in first.collect())
    later = deduplicate(documents(spark, ["x  y", "new", "n ew", ""], ids=[10, 11, 12, None]), index, buckets=3).collect()
    assert {r["doc_id"]: (r["keep_id"], r["kept"], r["group_size"]) for r in later} == {10: (0, False, 2), 11: (12, False, 2), 12: (12, True, 2), None: (2, False, 2)}
    assert spark.table(index).count() == 4
    assert deduplicate(documents(spark, []), index, buckets=3).count() == 0
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect()}
    assert detail["Num Buckets"] == "3" and detail["Sort Columns"] == "[`digest`]"


def test_one_of_repeated_rows_stays(spark):
    got = deduplicate(documents(spark, ["same"] * 5, ids=[None, 4, 4, 4, None]), f"kept_{uuid4().hex}", buckets=2).collect()
    assert [r["kept"] for r in got].count(True) == 1 and {r["keep_id"] for r in got} == {4}


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """Root, and per node the digests before and after it on each level."""
    steps, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for node, at in enumerate(places):
            run = nodes[at - at % 3 : at - at % 3 + 3]
            steps[node].append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        nodes = [_h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], steps


def test_proofs_and_tampering(spark, tmp_path, rows):
    def order(source):
        return (source is not None, (source or "").encode())

    fields = {r[0]: (r[0], r[3], r[2], r[4], r[1]) for r in rows}
    sources = sorted({r[3] for r in rows}, key=order)
    trees = {s: _tree([_leaf(fields[r[0]]) for r in rows if r[3] == s]) for s in sources}
    root, tops = _tree([trees[s][0] for s in sources])
    want = {}
    for top, source in zip(tops, sources, strict=True):
        for row, steps in zip([r for r in rows if r[3] == source], trees[source][1], strict=True):
            text = fields[row[0]][4]
            node = _leaf((*fields[row[0]][:4], text.replace("\n", "") if text and crc32(str(row[0]).encode()) % 2 == 0 else text))
            for left, right in steps + top:
                node = _h(left, node, right)
            proof = _h(*(left + right for left, right in steps + top))
            want[row[0]] = (_leaf(fields[row[0]]), trees[source][0], root, proof, node, node == root)
    got = {r["doc_id"]: tuple(r[1:]) for r in queries.merkle_proofs(spark, _corpus(spark, tmp_path, rows)).collect()}
    assert got == want
    assert {w[5] for w in want.values()} == {True, False}


def test_manifest_of_odd_tables(spark):
    docs = documents(spark, ["a", "a", None], sources=["s", "s", None], ids=[None, None, 1]).withColumn("tree", F.lit(1)).withColumn("at", F.lit(2))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = merkle_manifest(docs, digest, group="source", order="doc_id").collect()
    assert len(found) == 3 and len({r["root"] for r in found}) == 1 and found[0]["row"]["at"] == 2
    single = merkle_manifest(docs.where("doc_id = 1"), digest, group="source", order="doc_id").first()
    assert single["leaf"] == single["subroot"] == single["root"] and single["proof"] == []
    assert merkle_manifest(docs.where("false"), digest, group="source", order="doc_id").count() == 0


def _near(a, b):
    """One code point inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(words):
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f is not None and words[f] >= 5 * n else None for (w, f), n in zip(form.items(), words.values())}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def test_spelling_variants(spark):
    rng = random.Random(6)
    words = {}
    for letters, length in (("ab", 6), ("abé", 7), ("abcdefgh", 8)):
        for _ in range(70):
            word = "".join(rng.choices(letters, k=length))
            words[word] = rng.choice([5, 30, 200, 1500])
            at = rng.randrange(length)
            words[word[:at] + rng.choice(letters) + word[at + rng.randrange(2) :]] = rng.choice([5, 30])
    words |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 625, "zzzzzz": 9}
    words = {w: n for w, n in words.items() if len(w) > 3}
    frame = spark.createDataFrame(list(words.items()), "word string, n long").withColumn("gram", F.lit(1))
    want = _variants(words)
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants(frame).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 300 and any(want[w[2]][2] for w in want.values() if w[2])
    assert near_words(frame.where("false")).count() == 0


def test_words_of_documents(spark, tmp_path):
    rng = random.Random(4)
    stock = ["Straßen", "ÉTÉlangue", "wordless", "missing", "spelling", "variants", "d'accord", "short", "x" * 4000]
    texts = [None, "", "123 +", *(" ".join(rng.choices(stock, k=rng.randrange(400))) for _ in range(60))]
    count = Counter()
    for i, text in enumerate(texts):
        run = ""
        for c in (text or "") + " ":
            if "a" <= c.lower() <= "z" or "À" <= c <= "ÿ":
                run += c.lower() if c < "\x80" else c
            elif run:
                mark = crc32(f"{i}:{run}".encode())
                at = mark % len(run)
                count[run[:at] + run[at + 1 :] if mark % 199 == 0 else run] += 1
                run = ""
    want = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    path = _corpus(spark, tmp_path, [(i, t, "en", "a", 1) for i, t in enumerate(texts)])
    assert {r["word"]: r["n"] for r in queries.spelling_forms(spark, path).collect()} == want
    plain = {r["word"]: r["n"] for r in count_words(documents(spark, ["Missing missing mISSing it", None])).collect()}
    assert plain == {"missing": 3}


def test_join_keys_of_words_are_never_broadcast(spark, capsys):
    """Each word has dozens of keys, so their table is far larger than Spark's estimate of it."""
    near_words(spark.createDataFrame([("spelling", 9), ("speling", 5)], "word string, n long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [key" in plan and "Broadcast" not in plan
