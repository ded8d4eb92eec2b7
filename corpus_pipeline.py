"""From raw documents to training tokens, in stages that are each written and read again.

Run it with ``run(spark, data_dir)``, or take the stages one by one: each gets
the documents that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, language_id, line_dedup, mixing, simhash
from ledgerline.llm.queries import tokenizer_spec
from ledgerline.llm.storage import saved
from ledgerline.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the model learns from the labelled ones.

    Documents without text or letters go.  Repeated rows are judged one by one,
    an empty table stays empty, and no column is added or changed.
    """
    rows = docs.select("text", F.struct("*").alias("row"))
    return language_id.identify(rows, language_id.train(docs)).where("language_accepted").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all equal or nearly equal lines; documents that had no other lines go."""
    cleaned = line_dedup.without_repeated_lines(docs).where("lines_removed < lines or lines = 0")
    return cleaned.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c)
                            for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of words; a document taken twice appears twice."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    ids = bpe.encode("text", tokenizer_spec("byte_bpe_50k.json"))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
