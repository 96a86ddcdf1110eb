"""Corpus jobs of (session, folder of tables), one per operator, with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_passages
from tillbook.llm.embedding_dedup import link_vectors
from tillbook.llm.exact_dedup import deduplicate
from tillbook.llm.license_scan import scan_licenses
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.merkle_manifest import folded_root, merkle_manifest, row_digest
from tillbook.llm.quality import score_quality
from tillbook.llm.simhash_dedup import near_duplicates
from tillbook.llm.source_mixing import mix_sources
from tillbook.llm.spelling_variants import count_words, spelling_variants
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.toxicity import score_toxicity
from tillbook.llm.url_filter import judge_urls


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose 3-word-shingle fingerprints differ in at most 3 of 64 bits."""
    return near_duplicates(_table(spark, tables, "documents"), shingle=3, distance=3)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document, sources weighted 5, 2, 1."""
    return mix_sources(_table(spark, tables, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)


def line_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """Texts without lines that repeat an earlier passage of three lines."""
    return remove_repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"), window=3)


def substring_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, what is left after removing passages of 20 words that occurred before."""
    return remove_repeats(_table(spark, tables, "documents"), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Chance that each document is good, from its text and the labelled documents of its source and language."""
    scored = score_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return scored.select("doc_id", "source", "lang", "quality", "good")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that stand in a 10-word passage of a benchmark item."""
    found = find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), window=10)
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_item_ids",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents never lends its labels to training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, tables, "labels").where(~held_out)
    scores = score_toxicity(_table(spark, tables, "documents"), labels, least=0.3)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "worst")


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return link_vectors(_table(spark, tables, "embeddings"), cosine=0.95)


#: Editors' rules: verdict, host, start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL, by rule where one fits and by learned combinations elsewhere."""
    return judge_urls(_table(spark, tables, "pages").select("page_id", "url"), URL_RULES).drop("url")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in every document, with the share of each notice that was found."""
    return scan_licenses(_table(spark, tables, "documents"), least=0.8)


def merkle_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Proof of every document in the corpus manifest, tried on copies of which half lost their line breaks."""
    docs = _table(spark, tables, "documents")
    stripped = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, stripped).alias("received"))
    manifest = merkle_manifest(leaves, F.col("leaf"), group="source", order="doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    proofs = manifest.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded_root(F.col("row.received"), F.col("proof")).alias("folded_root")
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def spelling_forms(spark: SparkSession, tables: str) -> DataFrame:
    """Every frequent word of the corpus with its usual spelling; some words are misspelt on purpose."""
    words = count_words(_table(spark, tables, "documents"), shortest=6, thinned=199).where("n >= 5")
    return spelling_variants(words, ratio=5)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that are equal but for white space, against a new index."""
    return deduplicate(_table(spark, tables, "documents"), index=f"digest_index_{uuid.uuid4().hex}")
