"""Rows without ids, columns with clashing names, odd vectors, and the branches for large tables. All data is made up."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.tables import ODD_TEXTS, documents, prose
from tillbook.llm import embedding_dedup, queries, simhash_dedup, source_mixing
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.quality import score_quality
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.url_filter import judge_urls

PASSAGE = "\n".join(prose(i, 9) for i in range(4))


@pytest.mark.parametrize("ids", [[None, None, None], [4, 4, 4], [None, 4, 4]])
def test_passages_shared_by_rows_without_own_id_stay_once(spark, ids):
    docs = documents(spark, [f"{PASSAGE}\n{prose(20 + i, 30)}" for i in range(3)], ids=ids)
    cut = remove_repeated_lines(docs).collect()
    assert sorted(r["n_removed"] for r in cut) == [0, 4, 4]
    if ids[1] is None:
        assert sorted(r["n_removed"] for r in remove_repeats(docs).collect()) == [0, 36, 36]


def test_a_row_number_tells_exact_repeats_apart(spark):
    docs = documents(spark, [PASSAGE] * 3, ids=[None, 5, 5]).withColumn("no", F.monotonically_increasing_id())
    assert sorted(r["n_removed"] for r in remove_repeated_lines(docs, row="no").collect()) == [0, 4, 4]


def test_lines_against_brute_force(spark):
    rng = random.Random(8)
    texts = ["\n".join(rng.choice(["", " ", "a", "b", "c"]) for _ in range(rng.randrange(12))) for _ in range(120)] + ODD_TEXTS
    seen, want = set(), {}
    for i, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        for p in range(len(lines) - 2):
            part = tuple(lines[p : p + 3])
            if any(line.strip(" ") for line in part):
                gone |= {p, p + 1, p + 2} if part in seen else set()
                seen.add(part)
        want[i] = text if text is None else "\n".join(line for p, line in enumerate(lines) if p not in gone)
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, texts)).collect()} == want


def test_columns_named_like_internal_ones_come_back_unchanged(spark):
    names = ["_first", "_first_key", "_lines", "_covered", "_site", "_path", "_id", "_good", "_tokens", "_fixed", "_known", "first", "lines", "doc", "page", "site", "host_"]
    docs = documents(spark, [PASSAGE, PASSAGE + "\nmore", None]).withColumns({n: F.lit(n) for n in names})
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    urls = docs.withColumn("url", F.lit("http://a.org/x?y=1"))
    for got in (remove_repeated_lines(docs), score_quality(docs, labels), judge_urls(urls, [("block", "org", "/")])):
        rows = got.collect()
        assert len(rows) == 3 and all(r[n] == n for r in rows for n in names)


def test_tables_without_rows(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert score_quality(docs, labels).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), [("block", "org", "/")]).count() == 0


def test_later_path_segments_and_query_keys_decide(spark):
    urls = [f"http://s{i}.org/a/shop/{i}?id={i}" for i in range(20)] + [f"http://s{i}.com/a/news/{i}?day={i}" for i in range(20)]
    rows = judge_urls(
        spark.createDataFrame(list(enumerate([*urls, "http://x.net/b/shop/1", "http://x.net/b/news/1", "http://x.net/?id=2"])), "page_id long, url string"),
        [("block", "org", "/"), ("allow", "com", "/")], support=0.1,
    )
    assert [r["verdict"] for r in rows.where("page_id >= 40").orderBy("page_id").collect()] == ["block", "allow", "block"]


def test_vectors_of_other_lengths_and_very_large_numbers(spark):
    rows = [(1, [1e200, 0.0, 1e200]), (2, [1.0, 0.0, 1.0]), (3, [1.0, 0.0]), (4, [1e-200, 0.0, 1e-200]), (5, [1.0, None, 1.0]), (6, [0.0, 1.0, 0.0])]
    got = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (2, 1), 5: (0, 5), 6: (0, 6)}


def test_small_limits_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = spark.createDataFrame([(i, (rng.normal(size=6) + 3 * (i % 2)).tolist()) for i in range(300)], "vec_id long, embedding array<double>")
    base = prose(70, 400).split()
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(0, 400, 8)] + [prose(i, 50) for i in range(100)]
    docs = documents(spark, texts, [("a", "b")[i % 3 == 0] for i in range(len(texts))])

    def results():
        found = [embedding_dedup.link_vectors(vectors), simhash_dedup.near_duplicates(docs)]
        mixed = source_mixing.mix_sources(docs).groupBy("target").agg(F.sum("taken").alias("taken"))
        return [sorted(map(tuple, table.collect())) for table in found] + [{round(r["target"]): r["taken"] for r in mixed.collect()}]

    want = results()
    monkeypatch.setattr(embedding_dedup, "BLOCK", 20)
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", 5)
    monkeypatch.setattr(source_mixing, "SLOT_ROWS", 7)
    assert results() == want
    assert all(abs(target - taken) <= 1 for target, taken in want[2].items())


def test_registered_columns(spark, tmp_path):
    item = prose(3, 12)
    texts = [f"{prose(1, 30)} {item}", f"{prose(1, 30)} tail", None, ""]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, item), (9, item), (3, "other words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    left = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in queries.substring_deduplicated(spark, str(tmp_path)).collect()}
    assert left == {0: (42, 0, digest(texts[0])), 1: (31, 30, digest("tail")), 2: (0, 0, digest("")), 3: (0, 0, digest(""))}
    hits = {r["doc_id"]: (r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in queries.benchmark_passages(spark, str(tmp_path)).collect()}
    assert hits == {0: (12, 2, digest("10,9"), True)} | {i: (0, 0, digest(""), False) for i in (1, 2, 3)}
    held_out = {r["doc_id"]: r["held_out"] for r in queries.toxicity_scores(spark, str(tmp_path)).collect()}
    assert held_out == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(4)}


def test_stages_return_the_columns_of_documents(spark, tmp_path):
    docs = documents(spark, [f"{PASSAGE}\n{prose(20, 30)}", f"{PASSAGE}\n{prose(21, 30)}"], ids=[None, None]).withColumn("n_chars", F.length("text"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(99, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    assert sorted(len(r["text"].split("\n")) for r in docs.collect()) == [1, 5]
