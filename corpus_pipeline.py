"""A corpus made ready for training, in stages that each write their documents for the next.

``run`` drops toxic documents, keeps one document of each group of near copies, removes passages that an earlier document
has, mixes the sources to their weights and encodes the texts.

Ids are meant to be unique and not null. Where they aren't, no stage fails: rows with equal ids are treated alike, and copies
among them stay. A null text counts as empty. Extra columns pass through all stages but the last, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import bpe, jaccard_join, mixing, repeats, toxicity
from faregrid.session import fresh_path, materialize


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with what the stages work on, and all columns but the text in one, where no name of a stage clashes."""
    return docs.select("doc_id", "source", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Inverse of :func:`_set_aside`."""
    return docs.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject.

    Null and empty texts stay, equal texts share their fate, and without labels nothing is rejected.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    clean = toxicity.with_toxicity(_set_aside(docs), model).where(~toxicity.is_toxic(F.col("toxicity")))
    return _restored(clean, docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all documents without any.

    Null and empty texts are nobody's copies, and rows with a null id are never compared: both stay.
    """
    copies = jaccard_join.near_copies(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those of which only white space is left are dropped.

    Earlier means a smaller id, so rows with equal or null ids don't shorten each other. A text that loses nothing stays as it
    is, null and empty ones included.
    """
    cut = repeats.remove_repeats(_set_aside(docs), as_text=True).withColumnRenamed("kept", "text")
    cut = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("others").getField("n_chars"))
    return _restored(cut.withColumn("others", F.col("others").withField("n_chars", size)), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix as large as its input with source weights 5, 2 and 1, in random order; it may repeat a document.

    A null source is a source like any other, the last. Texts without words are taken with the block they fall in.
    """
    sizes = materialize(docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size")))
    of_source = {r.source: int(r.words) for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = mixing.spread_targets(of_source, mixing.source_weights(list(of_source)), sum(of_source.values()))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = mixing.mix(_set_aside(docs), targets, shards, sizes=sizes)
    return _restored(mixing.in_shard_order(mixed, shards), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, repeats included; null and empty texts have none."""
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each is written below the checkpoint folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
