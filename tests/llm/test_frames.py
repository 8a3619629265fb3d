"""Tests for the helpers shared by all corpus operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridstats.llm.frames import (
    bounded_sample,
    map_texts,
    salted_left_join,
    sum_partition_vectors,
    iter_text_blocks,
)
from gridstats.llm.linking import compare_in_blocks
from gridstats.llm.ragged import LETTERS_AND_DIGITS, Ragged
from gridstats.session import changed_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents_from_texts,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB 1_\né日", max_size=8), max_size=6))
def test_word_tokenization_matches_regex(texts):
    words = Ragged.from_texts(texts).lower().words(LETTERS_AND_DIGITS)
    decoded_words = [word.decode() for word in words.spelling.to_binary().to_pylist()]
    actual = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t)) for t in texts
    ]


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["x" * 30, None, "abc", "", "y" * 9, "z"]
    blocks = [
        block
        for block, _ in iter_text_blocks(
            [pa.record_batch([pa.array(texts)], ["t"])], 10
        )
    ]
    assert len(blocks) > 1
    assert [text.decode() for b in blocks for text in b.to_binary().to_pylist()] == [
        text or "" for text in texts
    ]


def test_small_batches_are_coalesced_into_blocks():
    batches = [pa.record_batch([pa.array(["x" * 1000])], ["t"])] * 7
    assert [len(block) for block, _ in iter_text_blocks(batches, 3000)] == [3, 3, 1]


def test_map_texts_overwrites_conflicting_columns_and_preserves_others(spark):
    documents_df = with_conflicting_columns(
        documents_from_texts(spark, EDGE_CASE_TEXTS)
    )
    mapped_df = map_texts(
        documents_df,
        "text",
        lambda texts: [texts.lengths],
        "SCORE BIGINT",
        block_bytes=16,
    )
    assert mapped_df.columns == [
        name for name in documents_df.columns if name != "score"
    ] + ["SCORE"]
    assert {
        (row.doc_id, row.text, row["a.b"], row.SCORE) for row in mapped_df.collect()
    } == {
        (doc_id, text, "extra", len((text or "").encode()))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_sums_vectors_across_partitions(spark):
    def compute_partition_vector(batches):
        return np.arange(10_000) * sum(batch.num_rows for batch in batches)

    total = sum_partition_vectors(
        spark.range(0, 7, numPartitions=3), compute_partition_vector, 10_000
    )
    assert np.array_equal(total, 7 * np.arange(10_000))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), "id", 300, 1).collect()
        for n in (1, 5)
    ]
    assert len(samples[0]) == 300 and samples[0] == samples[1]


def test_salted_join_spreads_skewed_key_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id < 3000, 0, nullif(id, 8999)) AS key"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "id + 1 AS entry")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = salted_left_join(skewed_df, lookup_df, "key", "id").withColumn(
            "task", F.spark_partition_id()
        )
        joined = joined.collect()
    assert len(joined) == 9000
    assert all(row.entry == (row.key + 1 if row.id < 8000 else None) for row in joined)
    assert np.bincount([row.task for row in joined]).max() < 1500


def test_compares_each_pair_within_cell_once_in_bounded_blocks(spark):
    def count_pairs(table, second_block_start):
        size = table.num_rows
        count = (
            size * (size - 1) // 2
            if second_block_start is None
            else second_block_start * (size - second_block_start)
        )
        return pa.table({"pairs": [count], "size": [size]})

    df = spark.range(500).selectExpr("id", "int(id >= 480) AS cell")
    calls = compare_in_blocks(
        df, ["cell"], "id", 100, count_pairs, "pairs LONG, size LONG"
    ).collect()
    assert sum(call.pairs for call in calls) == 480 * 479 // 2 + 20 * 19 // 2
    assert max(call.size for call in calls) < 260
