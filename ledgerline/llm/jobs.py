"""Each operator of this subpackage applied to its whole table, with its usual parameters.

Functions take a session and a folder of Parquet tables. The vocabulary folder
is that of ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import chat, decontamination, fill_middle, packing, page_language, page_text, quality_rules, repeats
from ledgerline.llm import rule_ensemble, simhash, token_files, vector_codes, vector_groups
from ledgerline.llm.lookups import look_up
from ledgerline.llm.storage import cut_lineage, new_work_folder, read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_file() -> str:
    """Path of the byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as coded token files and list its documents from them: place, length and checksum."""
    path = new_work_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary_file())
    return token_files.read_token_files(spark, path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page; the corpus tells how languages read."""
    return page_language.page_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    examples = rule_ensemble.labelled_examples(docs, read_table(spark, folder, "labels"), "quality")
    model = rule_ensemble.fit_rule_ensemble(examples)
    return docs.select(
        "doc_id",
        (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep by weighted votes of quality rules."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "good_probability")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return decontamination.contamination_report(found)


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Format conversations for training and sum up what a reader of the result gets back."""
    return chat.conversation_digests(chat.format_conversations(messages))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_file())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier in the corpus."""
    return repeats.repeat_report(read_table(spark, folder, "documents"))


def fill_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Cut and reorder every document for fill-in-the-middle training; digests of the examples and of what they restore."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code every vector in four bytes; its error, the error of all vectors with its label, and the codebooks' digest."""
    vectors = read_table(spark, folder, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    coded = cut_lineage(vector_codes.encode_vectors(vectors, books, keep=("label",)))
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return look_up(coded, totals, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, and how many such partners each vector has."""
    return vector_groups.near_vectors(read_table(spark, folder, "embeddings"))
