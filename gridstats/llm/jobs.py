"""Corpus jobs that run the operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding, label). Reports take `(spark, data_dir)`;
cleaning stages take `(spark, documents, data_dir)`.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.llm.decontamination import decontaminate, find_contamination
from gridstats.llm.embedding_dedup import cluster_embeddings
from gridstats.llm.lm_scoring import score_documents, train_language_model
from gridstats.llm.piece_sampling import PieceModel, sample_pieces
from gridstats.llm.quality import QualityModel, score_quality, train_quality
from gridstats.llm.simhash import drop_near_duplicates, cluster_by_simhash
from gridstats.llm.text_encoder import TextEncoder
from gridstats.llm.token_counts import count_tokens, load_wordpiece_vocabulary
from gridstats.llm.token_files import read_ids, write_texts
from gridstats.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from gridstats.workspace import create_scratch_dir

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
MIN_COSINE = 0.93
EOS_TOKEN_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Held-out fold for each model, as (modulus, remainder) applied to the CRC-32 of doc_id.
LANGUAGE_FOLD = (10, 0)
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (5, 0)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    if not (base_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("pass tokenizer_dir or set TOKENIZER_DIR")
    return os.path.join(base_dir, name)


def _is_held_out(fold: tuple[int, int]) -> Column:
    modulus, remainder = fold
    return F.expr(f"crc32(string(doc_id)) % {modulus} <=> {remainder}")


def _select_predictions(
    scored_df: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out(fold).alias("held_out"), "score", predicted
    )


def _filter_by_score(
    score: Callable[[str], DataFrame], predicate: Callable[[Column], Column]
) -> DataFrame:
    """Add the score as a uniquely named temporary column, filter on it, then drop it."""
    score_col = f"score_{uuid.uuid4().hex}"
    return score(score_col).where(predicate(F.col(score_col))).drop(score_col)


def _train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model. Non-toxic labels are only used to estimate the class prior."""
    train_df = documents.select("doc_id", "text").where(~_is_held_out(TOXICITY_FOLD))
    train_labels_df = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    train_labels_df = train_labels_df.join(
        train_df.select("doc_id"), "doc_id", "left_semi"
    )
    prior = train_labels_df.agg(F.avg("toxic")).first()[0] or 0.0
    return train_toxicity(train_df, train_labels_df.where("toxic = 1"), prior)


def _train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    return train_quality(documents, labels.where(~_is_held_out(QUALITY_FOLD)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    contamination_df = find_contamination(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    documents = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_language_model(documents.where(~_is_held_out(LANGUAGE_FOLD)))
    return score_documents(documents, model).select(
        "doc_id",
        _is_held_out(LANGUAGE_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on positive labels from two thirds of the corpus."""
    documents = _read_table(spark, data_dir, "documents")
    model = _train_toxicity_model(documents, _read_table(spark, data_dir, "labels"))
    return _select_predictions(
        score_toxicity(documents, model, keep=["doc_id"]),
        TOXICITY_FOLD,
        TOXICITY_THRESHOLD,
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, then read them back and return one row per document."""
    shard_dir = out_dir or create_scratch_dir(spark, "token-files")
    encoder = TextEncoder(_get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    write_texts(
        _read_table(spark, data_dir, "documents"), encoder, shard_dir, EOS_TOKEN_ID
    )
    return read_ids(spark, shard_dir, raw=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and pick one to keep per cluster."""
    return cluster_embeddings(
        _read_table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a reproducible segmentation of each document and check that it round-trips."""
    model = PieceModel(_get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir))
    return sample_pieces(
        _read_table(spark, data_dir, "documents"), model, keep=["doc_id"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on an 80% split."""
    documents = _read_table(spark, data_dir, "documents")
    model = _train_quality_model(documents, _read_table(spark, data_dir, "labels"))
    return _select_predictions(
        score_quality(documents, model, keep=["doc_id"]),
        QUALITY_FOLD,
        QUALITY_THRESHOLD,
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    clusters_df = cluster_by_simhash(
        _read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy WordPiece matching."""
    vocabulary = load_wordpiece_vocabulary(
        _get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return count_tokens(
        _read_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"]
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    model = _train_toxicity_model(documents, _read_table(spark, data_dir, "labels"))
    return _filter_by_score(
        lambda name: score_toxicity(documents, model, score=name),
        lambda score: score < TOXICITY_THRESHOLD,
    )


def drop_low_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents below the quality threshold, including those with null text or no words."""
    model = _train_quality_model(documents, _read_table(spark, data_dir, "labels"))
    return _filter_by_score(
        lambda name: score_quality(documents, model, score=name),
        lambda score: score >= QUALITY_THRESHOLD,
    )


def drop_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum id per near-duplicate cluster."""
    return drop_near_duplicates(documents, SHINGLE_WORDS, SIMHASH_RADIUS)


def remove_benchmark_text(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    length_col = "n_chars" if "n_chars" in documents.columns else None
    return decontaminate(
        documents, _read_table(spark, data_dir, "benchmark"), length=length_col
    )


def encode_pieces(
    spark: SparkSession,
    documents: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add sampled piece ids to every document. Null and empty texts produce no pieces."""
    return sample_pieces(
        documents, PieceModel(_get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir))
    )
