"""Corpus pipeline: from raw documents to a training mix.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and decides on all of them.  Between stages the documents
are written as Parquet, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_passages
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.quality import score_quality
from tillbook.llm.simhash_dedup import near_duplicates
from tillbook.llm.source_mixing import mix_sources
from tillbook.llm.tables import saved

ROW = "_row"


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are probably good."""
    return score_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")).where("good").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that repeat an earlier three-line passage.

    Rows without a number are told apart by id and text, which saves a copy of the table.
    """
    cut = remove_repeated_lines(docs, window=3, row=ROW if ROW in docs.columns else None)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own in ``ROW``, stored so that it stays the same; ids may be missing or repeated."""
    return docs if ROW in docs.columns else saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered_documents")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, one without id only if no other has any."""
    columns, docs = docs.columns, numbered(docs)
    groups = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"), shingle=3, distance=3)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")
    kept = docs.select(ROW, "doc_id").join(groups.select(F.col("doc_id").alias(ROW), "component_id"), ROW).groupBy("component_id").agg(first)
    return docs.join(kept.select(f"first.{ROW}"), ROW, "left_semi").select(columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a ten-word passage of any benchmark item."""
    columns, docs = docs.columns, numbered(docs)
    found = find_passages(docs.select(F.col(ROW).alias("doc_id"), "text"), spark.read.parquet(f"{tables}/benchmark.parquet"), window=10)
    return docs.join(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents of the mix, with the words taken of each and their virtual time in the mix."""
    docs = numbered(docs)
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))  # so that documents without id keep their order in a rerun
    plan = mix_sources(marked, weights=(5, 2, 1), share=1.5, repeats=2, keep=("_text_hash", ROW)).where("taken > 0")
    return docs.join(plan.select(ROW, "size", "taken", "starts_at"), ROW).select(*docs.columns, "size", "taken", "starts_at").drop(ROW)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_copies),
    ("mix", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; its rows keep one number through all of them."""
    docs = numbered(spark.read.parquet(f"{tables}/documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
