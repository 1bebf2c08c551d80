"""Corpus reports over a folder of Parquet tables: each runs one operator of this package on a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import (bpe, jaccard_join, mixing, packing, pieces, quality, repeats, toxicity, vector_dedup, vector_search,
                          whitening)
from faregrid.llm.calibration import DECISION
from faregrid.session import materialize

#: Rank file in the tokenizer folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"
#: Piece model in the same folder.
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: crc32 of its id modulo ``parts`` is ``part``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    held_out = _held_out(4, 2)
    measured = materialize(quality.with_statistics(_table(spark, data_dir, "documents")))
    model = quality.fit(measured, _table(spark, data_dir, "labels").where(~held_out))
    return _decided(quality.score(measured, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labelled ones."""
    held_out, docs = _held_out(3, 1), _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    return _decided(toxicity.with_toxicity(docs, model, "score"), held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document, as large as the corpus, with weights 5, 2, 1."""
    docs = _table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size")))
    sizes = {r.source: int(r.size_sum) for r in sized.groupBy("source").agg(F.sum("size").alias("size_sum")).collect()}
    targets = mixing.spread_targets(sizes, mixing.source_weights(list(sizes)), sum(sizes.values()))
    rows = [(s, size, float(targets[s])) for s, size in sizes.items()]
    by_source = F.broadcast(spark.createDataFrame(rows, "of string, source_size long, target double"))
    taken = mixing.mix(sized, targets).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return (sized.join(by_source, F.col("source").eqNullSafe(F.col("of"))).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return vector_dedup.link_vectors(_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth."""
    return vector_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 50 bytes and more that an earlier document has are removed."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), 50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles, directly or over others."""
    return jaccard_join.near_copies(_table(spark, data_dir, "documents"), words=4, percent=85)


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in rows of 2048."""
    return packing.pack_texts(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids by the piece model, begin and end included, and of the text they decode to."""
    return pieces.piece_digests(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """The whitened components of all embeddings, which are first put on a grid of whole numbers, 64 to the unit.

    The fit counts equal vectors once. One row for each complete vector and component, with the number of vectors fitted on
    (``n``), the squared distance from their mean in units of 1/n (``deviation``; null beyond the range of a long), the
    component's share of the variance, and how far the whitened covariance is from the identity.
    """
    grid = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000)))
    rows = whitening.complete(_table(spark, data_dir, "embeddings"), "embedding").select("vec_id", grid.alias("x"))
    rows = rows.where(F.forall("x", lambda x: x.isNotNull()))  # numbers too large for the grid are null
    model = whitening.fit(rows.select("x").distinct(), components)
    if model is None:
        return rows.select("vec_id", *[F.lit(0).cast(kind).alias(name) for name, kind in [
            ("component", "int"), ("n", "long"), ("deviation", "long"), *[(c, "double") for c in ("whitened", "explained", "identity_error")]]])
    whole = lambda number: number.cast("decimal(38,0)")
    offsets = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in model.sums]), lambda x, total: x * model.n - total)
    deviation = F.aggregate(offsets, whole(F.lit(0)), lambda total, d: whole(total + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    white = whitening.whiten(rows.withColumn("deviation", deviation.try_cast("long")), model, "x")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
