from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gridstats.llm.ragged import Ragged
from gridstats.llm.simhash import (
    TILE_ROWS,
    cell_masks,
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    cluster_by_simhash,
    iter_candidate_tile_pairs,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    brute_force_components,
    split_on_space,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    words = split_on_space(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_fingerprints_match_reference_simhash():
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A b c a b c a b c", LONG_TEXT]
    actual = compute_fingerprints(Ragged.from_texts(texts), 3).view(np.uint64)
    assert actual.tolist() == [reference_simhash(text) for text in texts]


@pytest.mark.parametrize("cells, count", [(1, 4), (2**20, 10), (2**30, 20)])
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(cells, count):
    masks = cell_masks(3, cells)
    assert len(masks) == count
    for flipped_bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(flipped_bits) for mask in masks)


def test_skips_tile_pairs_with_distant_popcounts():
    popcounts = np.repeat([30, 10, 13], TILE_ROWS).astype(np.uint8)
    pairs = {
        (popcounts[a[0]], popcounts[b[0]])
        for a, b in iter_candidate_tile_pairs(popcounts, None, 3)
    }
    assert pairs == {(10, 10), (10, 13), (13, 13), (30, 30)}


@pytest.mark.parametrize("block_rows", [100, 10_000])
def test_groups_match_brute_force_with_chains_and_skew(
    spark, as_on_a_cluster, block_rows
):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(300)] + [0, ALL_BITS]
    for i in range(1100):
        base = fingerprints[0] if i % 3 == 0 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "id BIGINT, fingerprint BIGINT")
    actual = {
        row.id: row.component_id
        for row in group_fingerprints(df, 3, block_rows).collect()
    }
    assert actual == brute_force_components(
        range(len(fingerprints)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_prose(random.Random(3), 4000)
    short_text = generate_prose(random.Random(4), 50)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " end"),
        (None, long_text),
        (7, None),
        (8, " "),
        (9, ""),
    ]
    rows += [
        (1, short_text),
        (1, short_text),
        (None, "no key at all"),
        (1, "same key, other text"),
    ]
    documents_df = with_conflicting_columns(documents_from_rows(spark, rows))
    groups = [
        (row.doc_id, row.component_id)
        for row in cluster_by_simhash(documents_df).collect()
    ]
    expected = [
        (5, 3),
        (3, 3),
        (None, 3),
        (7, 7),
        (8, 7),
        (9, 7),
        (None, None),
        *[(1, 1)] * 3,
    ]
    assert sorted(groups, key=repr) == sorted(expected, key=repr)

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    retained_rows = sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=repr
    )
    assert retained_rows == sorted(
        [rows[1], rows[3], rows[6], rows[8], rows[9]], key=repr
    )


def test_deduplicating_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents_from_texts(spark, [])).count() == 0
