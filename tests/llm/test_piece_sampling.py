from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gridstats.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from gridstats.llm.ragged import Ragged, mix64
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel(str(tokenizer_dir / "piece_bpe_32k.model"))


def sample(model, texts, alpha=0.2):
    return model.sample(
        Ragged.from_texts(texts), mix64(np.arange(len(texts), dtype=np.uint64)), alpha
    )


def segmentations(processor, text):
    if not text:
        return [()]
    splits = [
        (processor.piece_to_id(text[:size]), text[size:])
        for size in range(1, len(text) + 1)
    ]
    return [
        (piece_id, *ids)
        for piece_id, suffix in splits
        if piece_id
        for ids in segmentations(processor, suffix)
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.2, 1.0])
def test_segmentation_frequencies_match_exact_probabilities(model, library, alpha):
    num_samples = 40_000
    candidates = segmentations(library, "▁thé▁sea")
    weights = np.exp(
        [alpha * model.log_probabilities[list(ids)].sum() for ids in candidates]
    )
    sampled = sample(model, ["thé sea"] * num_samples, alpha)
    observed = Counter(tuple(sampled[row].tolist()) for row in range(num_samples))
    assert len(candidates) > 20 and set(observed) <= set(candidates)
    expected = num_samples * weights / weights.sum()
    assert (
        np.abs([observed[ids] for ids in candidates] - expected)
        < 5 * np.sqrt(expected) + 2
    ).all()


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text(max_size=12).map(str.encode) | st.binary(max_size=8), max_size=5
    )
)
def test_arbitrary_bytes_round_trip(model, texts):
    assert model.decode(sample(model, texts)).to_binary().to_pylist() == texts


def test_sentencepiece_decodes_samples_to_original_text(model, library):
    ids = sample(model, EDGE_CASE_TEXTS)
    assert [library.decode(ids[row].tolist()) for row in range(len(ids))] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_byte_fallback_applies_only_to_out_of_vocabulary_characters(model, library):
    ids = sample(model, ["é日\n𝔘"] * 50, alpha=0).values.tolist()
    assert sum(map(library.is_byte, ids)) == 50 * 5


def test_decode_rejects_out_of_vocabulary_ids(model):
    with pytest.raises(ValueError, match="vocabulary"):
        model.decode(Ragged(np.array([32_000]), np.array([0, 1])))


def test_samples_depend_on_seed_key_and_text_only(spark, model):
    text = generate_prose(random.Random(5), 200)
    rows = [
        *enumerate([text, text, *EDGE_CASE_TEXTS]),
        (None, text),
        (None, text),
        (0, text),
    ]

    def collect_samples(documents_df, seed):
        sampled_rows = sample_pieces(documents_df, model, seed=seed).collect()
        return {(row.doc_id, tuple(row.piece_ids)) for row in sampled_rows}

    baseline = collect_samples(documents_from_rows(spark, rows), 0)
    assert len(baseline) == len(rows) - 2 and dict(baseline)[0] != dict(baseline)[1]
    assert baseline == collect_samples(
        documents_from_rows(spark, rows[::-1]).coalesce(1), 0
    )
    assert (
        dict(baseline)[0]
        != dict(collect_samples(documents_from_rows(spark, rows), 1))[0]
    )


def test_dataframe_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a" * 30_000]
    sampled_df = sample_pieces(
        with_conflicting_columns(documents_from_texts(spark, texts)), model
    )
    rows = decode_pieces(sampled_df.drop("text"), model).collect()
    assert {row.doc_id: row.text for row in rows} == {
        n: text or "" for n, text in enumerate(texts)
    }
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)
    assert (
        decode_pieces(
            sample_pieces(documents_from_texts(spark, []), model), model
        ).count()
        == 0
    )
