from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridstats.llm.decontamination import decontaminate, find_contamination
from gridstats.llm.ragged import Ragged
from gridstats.llm.suffix_automaton import SuffixAutomaton, tokenize_normalised
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEM = " ".join(f"q{i}" for i in range(20))
small_alphabet_texts = st.lists(st.sampled_from("abc"), max_size=12).map(" ".join)


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_matches(text, items, ngram_size):
    """Return the matched word positions and the IDs of the matching benchmark items."""
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(ngram_size, len(item))
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return matched_positions, matched_ids - {None}


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(small_alphabet_texts, max_size=5),
    st.lists(small_alphabet_texts, max_size=4),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force_ngram_search(items, texts, ngram_size):
    automaton = SuffixAutomaton(range(len(items)), Ragged.from_texts(items), ngram_size)
    actual = [(set(), set()) for _ in texts]
    for row_index, spans, matched_ids in automaton.find(
        tokenize_normalised(Ragged.from_texts(texts))
    ):
        actual[row_index][0].update(
            position for span in spans for position in range(*span)
        )
        actual[row_index][1].update(matched_ids)
    assert actual == [
        brute_force_matches(text, enumerate(items), ngram_size) for text in texts
    ]


def test_automaton_tracks_longest_match():
    automaton = SuffixAutomaton(["x", "y"], Ragged.from_texts(["a b c", "b c d e"]), 13)
    tokens = Ragged.from_texts("a b c d e z c".split()).positions_in(
        automaton.vocabulary
    )
    assert [length for _, length in automaton.longest_matches(tokens)] == [
        1,
        2,
        3,
        3,
        4,
        0,
        1,
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_contamination_matches_brute_force_on_edge_cases(spark, shard_bytes):
    rng = random.Random(1)
    other_item = generate_prose(rng, 30)
    items = [
        (9, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM.upper()),
        (10, BENCHMARK_ITEM),
        (2, other_item),
        (3, "Two words!"),
        (4, None),
    ]
    items += [(5, "?!"), (None, "ONE")]
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM.replace(" ", ", "),
        f"{LONG_TEXT} {BENCHMARK_ITEM}",
        f"{other_item} two words {BENCHMARK_ITEM}",
    ]
    texts += [BENCHMARK_ITEM + " filler" * count for count in (380, 381)] + [
        " ".join(BENCHMARK_ITEM.split()[:12])
    ]
    rows = [*enumerate(texts), (None, BENCHMARK_ITEM), (4, "one"), (4, other_item)]
    documents_df = with_conflicting_columns(documents_from_rows(spark, rows))
    result_df = find_contamination(
        documents_df, make_benchmark_df(spark, items), shard_bytes=shard_bytes
    )

    def build_expected_row(doc_id, text):
        (matched_positions, matched_ids), num_words = brute_force_matches(
            text, items, 13
        ), len(tokenize_words(text))
        contaminated = (
            bool(matched_positions) and 20 * len(matched_positions) >= num_words
        )
        return (
            doc_id,
            num_words,
            len(matched_positions),
            sorted(matched_positions),
            sorted(map(str, matched_ids)),
            contaminated,
        )

    def expand_spans(row):
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        return (
            row.doc_id,
            row.n_words,
            row.n_hit,
            matched_positions,
            row.item_ids,
            row.contaminated,
        )

    assert sorted(map(expand_spans, result_df.collect()), key=repr) == sorted(
        (build_expected_row(*row) for row in rows), key=repr
    )


def test_removes_matched_spans_and_drops_contaminated_documents(spark):
    filler = "é filler " * 300
    item_words = BENCHMARK_ITEM.split()
    nested_match_text = (
        f"{filler}{' '.join(item_words[:7])} short item {' '.join(item_words[7:14])}"
    )
    texts = [
        None,
        "",
        filler,
        BENCHMARK_ITEM,
        f"{filler}<{BENCHMARK_ITEM}> tail",
        nested_match_text,
    ]
    documents_df = with_conflicting_columns(
        documents_from_texts(spark, texts).selectExpr("*", "-1L AS n_chars")
    )
    benchmark_df = make_benchmark_df(spark, [(1, BENCHMARK_ITEM), (2, "short item")])
    cleaned_df = decontaminate(documents_df, benchmark_df, length="n_chars")
    assert cleaned_df.dtypes == documents_df.dtypes
    assert sorted(
        (row.doc_id, row.text, row.n_chars, row["a.b"]) for row in cleaned_df.collect()
    ) == [
        (0, None, -1, "extra"),
        (1, "", -1, "extra"),
        (2, filler, -1, "extra"),
        (4, f"{filler}<> tail", len(filler) + 7, "extra"),
    ]


def test_handles_empty_inputs(spark):
    documents_df = documents_from_texts(spark, [BENCHMARK_ITEM])
    benchmark_df = make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    assert find_contamination(documents_df.limit(0), benchmark_df).count() == 0
    assert (
        decontaminate(documents_df, benchmark_df.limit(0)).collect()
        == documents_df.collect()
    )
