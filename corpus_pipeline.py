"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it.

``STAGES`` run in order. Each is a function of (spark, docs, folder) that works
on all documents the stage before it kept; ``folder`` holds the tables beside
the corpus (labels, benchmark). All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, packing, repeats, rule_ensemble, simhash
from ledgerline.llm.jobs import vocabulary_file
from ledgerline.llm.storage import cut_lineage, new_work_folder, read_table

GOOD_FROM = 0.7
# Executors still hold memory from the stages before packing, so its workers remember fewer words.
PACKING_WORD_BYTES = 60_000_000


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a different number in every row, in order of ``doc_id`` and NULL ids last.

    Ids that are all there and all different serve as they are; otherwise the rows are sorted, numbered and stored.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return cut_lineage(ordered.withColumn("row", F.monotonically_increasing_id()))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores ``GOOD_FROM`` or more."""
    examples = rule_ensemble.labelled_examples(docs, read_table(spark, folder, "labels"), "quality")
    score = rule_ensemble.fit_rule_ensemble(examples).score(F.col("text"))
    return docs.where(score >= GOOD_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    rows = with_row_key(docs)
    groups = simhash.near_duplicates(rows, id_col="row")
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus; ``n_chars`` follows the new text."""
    cut = repeats.without_repeats(with_row_key(docs), id_col="row")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows = with_row_key(docs)
    found = decontamination.find_passages(rows, read_table(spark, folder, "benchmark"), id_col="row")
    leaks = found.where(F.size("hit_words") > 0).select(F.col("doc_id").alias("row"))
    return rows.join(leaks, "row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack_documents(docs, vocabulary_file(), remembered_bytes=PACKING_WORD_BYTES)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored under the session's shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_folder(spark, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
