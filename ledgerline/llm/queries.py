"""The corpus operators over the tables of a data folder, with their results as small columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (bpe, chat, embedding_dedup, exact_dedup, language_id, line_dedup, mixing, periodic_runs,
                            simhash, source_divergence, token_files, topk_search, warc)
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list where each one's tokens are, with a checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_spec("word_bpe_49k.json"), end_id=1)
    files = token_files.read_token_files(spark, path)
    return files.select(F.col("id").alias("doc_id"), "start", "n_tokens",
                        token_files.crc32_of_tokens("tokens").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that it shares, or nearly shares, with an earlier one."""
    cleaned = line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines", "lines_removed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best neighbours, by integer inner product, of every twentieth vector."""
    found = topk_search.top_k_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    spec = tokenizer_spec("byte_bpe_50k.json")
    coded = read_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip("text", spec).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each participant's view, with the spans to learn from."""
    return chat.perspectives(read_table(spark, data_dir, "conversations")).withColumnRenamed("id", "conv_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language by a model that never saw the held-out quarter of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = language_id.train(documents.where(~held_out))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"), F.col("language_accepted").alias("accepted"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list what the archives hold for each."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near copies and the smallest id of its group."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9).withColumnRenamed("id", "vec_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, the row that stays in it, and a digest of the compared text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn(
        "text_sha256", F.sha2(exact_dedup.without_white_space("text"), 256))
    return exact_dedup.duplicate_groups(documents, carry=["text_sha256"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "row.text_sha256")


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words are from those of its language's other sources, and its most typical words."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def digests_of_runs(documents: DataFrame) -> DataFrame:
    """Each document's number of repeated stretches, the longest one, and digests of all and of the text without them."""
    found = periodic_runs.repeated_runs(documents)
    first = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return (found.withColumn("first", first).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), F.col("first.start"),
        (-F.col("first.col1")).alias("length"), F.col("first.period"),
        F.floor(-1000 * F.col("first.col1") / F.col("first.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
