"""Train a log-bilinear language model on a corpus and score documents with it.

Counts for all training words are kept in a distributed table. The network predicts frequent words
directly and rare words by suffix bucket; a rare word then gets its smoothed share of the bucket's
probability. Each token is trained on once, in a few passes over increasingly large slices of the
corpus: every task trains a local copy, and the parameters are averaged. Scoring looks up frequent
words in a bounded lexicon and joins only the remaining words to the counts table.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.frames import (
    BLOCK_BYTES,
    Batches,
    column,
    map_batches,
    map_texts,
    materialise,
    sum_partition_vectors,
    iter_text_blocks,
)
from gridstats.llm.log_bilinear import LogBilinear, Trainer
from gridstats.llm.ragged import NOT_WHITESPACE, Ragged, Words, lengths_to_offsets
from gridstats.operators.joins import lookup_join

SMOOTHING = 0.1
SUFFIX_BUCKETS = 509
# End of sequence (EOS) is counted as the empty word and has a dedicated suffix bucket.
EOS_TOKEN = SUFFIX_BUCKETS
MAX_LEXICON_WORDS = 1 << 18
MAX_LEXICON_WORD_BYTES = 64
# Cumulative fraction of the training documents processed after each pass.
EPOCH_SAMPLE_FRACTIONS = (1 / 16, 1 / 4, 1)


def _tokenize(texts: Ragged) -> Words:
    return texts.lower().words(NOT_WHITESPACE)


def _hash_suffixes(words: Ragged) -> np.ndarray:
    """Hash the last two bytes of each non-empty word to a suffix bucket."""
    last_indices = words.offsets[1:] - 1
    previous_bytes = words.values[
        np.maximum(last_indices - 1, words.offsets[:-1])
    ].astype(np.int64)
    return (previous_bytes * 256 + words.values[last_indices]) % SUFFIX_BUCKETS


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, of which the first `own` form the network's word vocabulary.

    `tokens` and `masses` hold the token id and smoothed count of each entry: first the vocabulary
    words, then the suffix buckets (their out-of-vocabulary words plus one unseen word), then EOS.
    """

    words: Ragged
    counts: np.ndarray
    own: int
    tokens: np.ndarray
    masses: np.ndarray

    def entries(self, words: Words, positions: np.ndarray) -> Ragged:
        """Map words to entry indices by their `positions` in `self.words`, adding EOS per text."""
        in_vocabulary = (positions >= 0) & (positions < self.own)
        entries = np.where(
            in_vocabulary, positions, self.own + _hash_suffixes(words.spelling)
        )
        return Ragged(entries, words.offsets).with_last(self.own + EOS_TOKEN)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` (word, count) has `distinct_tokens` rows summing to `train_tokens`."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    train_documents: int
    lexicon: Lexicon
    network: LogBilinear


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for block, _ in iter_text_blocks(batches, 8 * BLOCK_BYTES):
            distinct, codes = _tokenize(block).spelling.distinct()
            with_eos = Ragged(
                distinct.values, np.append(distinct.offsets, distinct.offsets[-1])
            )
            suffixes = np.append(_hash_suffixes(distinct), EOS_TOKEN).astype(np.int32)
            counts = np.append(np.bincount(codes), len(block))
            columns = [with_eos.to_binary().cast(pa.binary()), suffixes, counts]
            yield pa.record_batch(columns, ["word", "ending", "count"])

    partial_counts_df = map_batches(
        texts_df, count_partition, "word BINARY, ending INT, count BIGINT"
    )
    counts_df = partial_counts_df.groupBy("word", "ending").agg(
        F.sum("count").alias("count")
    )
    return materialise(counts_df, "word-counts")


def _get_top_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent short words, prefiltering with a histogram of counts."""
    short_words_df = counts_df.where(
        f"length(word) BETWEEN 1 AND {MAX_LEXICON_WORD_BYTES}"
    )
    histogram_df = short_words_df.groupBy(F.expr("floor(4 * log2(count))")).agg(
        F.min("count"), F.count("*")
    )
    min_count, n_candidates = 0, 0
    for _, bin_min, bin_size in sorted(histogram_df.collect(), reverse=True):
        if n_candidates < limit:
            min_count = bin_min
            n_candidates = n_candidates + bin_size
    top_df = (
        short_words_df.where(f"count >= {min_count}")
        .orderBy(F.desc("count"), "word")
        .limit(limit)
    )
    return top_df.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _train_epoch(
    texts_df: DataFrame, lexicon: Lexicon, network: LogBilinear, seed: list[int]
) -> None:
    """Update the network in place with the token-weighted mean of the per-partition updates."""
    vocabulary = lexicon.words.take(np.arange(lexicon.own))
    lexicon = replace(lexicon, words=vocabulary, counts=lexicon.counts[: lexicon.own])

    def train_partition(batches: Batches) -> np.ndarray:
        local_network = copy.deepcopy(network)
        n_tokens = 0
        trainer = Trainer(
            local_network,
            np.random.default_rng([*seed, TaskContext.get().partitionId()]),
        )
        for block, _ in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            words = _tokenize(block)
            entries = lexicon.entries(words, words.spelling.positions_in(lexicon.words))
            trainer.learn(Ragged(lexicon.tokens[entries.values], entries.offsets))
            n_tokens += len(entries.values)
        return n_tokens * np.append(local_network.parameters - network.parameters, 1.0)

    weighted_sum = sum_partition_vectors(
        texts_df, train_partition, len(network.parameters) + 1
    )
    network.parameters += weighted_sum[:-1] / max(weighted_sum[-1], 1)


def train_language_model(
    documents: DataFrame,
    text_col: str = "text",
    vocabulary: int = 16_384,
    context: int = 2,
    dimensions: int = 16,
    listed_words: int = MAX_LEXICON_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Count and train on all tokens in `documents`. Columns other than `text_col` are ignored.

    Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token appended. Null text
    is treated as empty, and duplicate rows count each time. `vocabulary` limits the words that the
    network predicts directly. Only the top `max(vocabulary, listed_words)` word counts are
    collected to the driver; `listed_words` does not affect scores. With no documents, all suffix
    buckets are equally likely.
    """
    texts_df = documents.select(column(text_col).cast("string").alias("text"))
    counts_df = _count_words(texts_df)
    totals, distinct_counts = np.zeros((2, EOS_TOKEN + 1), np.int64)
    suffix_stats_df = counts_df.groupBy("ending").agg(F.sum("count"), F.count("*"))
    for suffix, total, n_distinct in suffix_stats_df.collect():
        totals[suffix], distinct_counts[suffix] = total, n_distinct

    top_words = _get_top_words(counts_df, max(vocabulary, listed_words))
    vocab_size = min(vocabulary, top_words.num_rows)
    frequencies = top_words["count"].to_numpy()
    vocab_suffixes = top_words["ending"].to_numpy()[:vocab_size]
    rare_totals = totals.copy()
    rare_distinct_counts = np.append(distinct_counts[:EOS_TOKEN] + 1, 1)
    np.subtract.at(rare_totals, vocab_suffixes, frequencies[:vocab_size])
    np.subtract.at(rare_distinct_counts, vocab_suffixes, 1)
    masses = np.append(
        frequencies[:vocab_size] + SMOOTHING,
        rare_totals + SMOOTHING * rare_distinct_counts,
    )
    order = np.argsort(-masses, kind="stable")
    words = Ragged.from_texts(top_words["word"].combine_chunks())
    lexicon = Lexicon(words, frequencies, vocab_size, np.argsort(order), masses)

    network = LogBilinear(masses[order], lexicon.tokens[-1], context, dimensions, seed)
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) / (1 << 20)
    for epoch, (low, high) in enumerate(
        zip((0, *EPOCH_SAMPLE_FRACTIONS), EPOCH_SAMPLE_FRACTIONS)
    ):
        _train_epoch(
            texts_df.where((sample_key >= low) & (sample_key < high)),
            lexicon,
            network,
            [seed, epoch],
        )
    return LanguageModel(
        counts_df,
        int(totals.sum()),
        int(distinct_counts.sum()),
        int(totals[EOS_TOKEN]),
        lexicon,
        network,
    )


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `key_col`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

    `score` is the model's log10 probability of the whole text, including EOS. `base_score` is the
    unigram baseline, with add-0.1 smoothing and one unseen word. `n_known` counts tokens seen in
    training. Null and empty texts consist of EOS only. Rows are scored independently, even with
    null or duplicate keys, and other columns are ignored.
    """
    lexicon = model.lexicon
    network = model.network
    eos_count = model.train_documents

    def score_block(texts: Ragged) -> list:
        words = _tokenize(texts)
        positions = words.spelling.positions_in(lexicon.words)
        entries = lexicon.entries(words, positions)
        in_lexicon = positions >= 0
        tokens = Ragged(lexicon.tokens[entries.values], entries.offsets)
        # A token's probability is its smoothed count times this factor (held in log space).
        log_factors = (
            network.log_probabilities(tokens) - np.log(lexicon.masses)[entries.values]
        )
        log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)[positions]
        unmatched_words = (
            words.spelling.to_binary().filter(~in_lexicon).cast(pa.binary())
        )
        return [
            entries.lengths,
            words.sum_per_text(in_lexicon) + (eos_count > 0),
            words.sum_per_text(log_counts) + math.log10(eos_count + SMOOTHING),
            Ragged(log_factors, entries.offsets).sums() / math.log(10),
            pa.ListArray.from_arrays(
                lengths_to_offsets(~in_lexicon)[words.offsets].astype(np.int32),
                unmatched_words,
            ),
        ]

    texts_df = documents.select(
        column(key_col).alias("id"), column(text_col).alias("text")
    )
    result_schema = "n_tokens BIGINT, known BIGINT, log_counts DOUBLE, factors DOUBLE, others ARRAY<BINARY>"
    partial_df = map_texts(
        texts_df,
        "text",
        score_block,
        result_schema,
        ["id"],
        block_bytes=4 * BLOCK_BYTES,
    )
    partial_df = materialise(
        partial_df.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )
    unmatched_df = partial_df.select("row", F.explode("others").alias("word"))
    adjustments_df = (
        lookup_join(unmatched_df, model.counts.select("word", "count"), ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
        )
    )
    log_counts = (
        F.col("log_counts")
        + (F.col("n_tokens") - F.col("known") - int(eos_count == 0))
        * math.log10(SMOOTHING)
        + F.coalesce("gain", F.lit(0.0))
    )
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    return partial_df.join(adjustments_df, "row", "left").select(
        F.col("id").alias(key_col),
        "n_tokens",
        F.expr("known + coalesce(found, 0) AS n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("factors")).alias("score"),
    )
