from __future__ import annotations

import random
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from gridstats.llm.ragged import Ragged
from gridstats.llm.token_counts import (
    LongestMatchCounter,
    count_tokens,
    load_wordpiece_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)

spellings = st.text("abé", min_size=1, max_size=4)
vocabularies = st.sets(spellings | spellings.map("##".__add__), max_size=25)


def greedy_count(word, vocabulary):
    count, prefix = 0, ""
    while word:
        match_len = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary), 0
        )
        if not match_len:
            return 0
        count, word, prefix = count + 1, word[match_len:], "##"
    return count


@settings(deadline=None, max_examples=300)
@given(
    vocabularies,
    st.lists(st.text("abé", min_size=1, max_size=9), max_size=8),
    st.booleans(),
)
def test_automaton_counts_match_greedy_reference(vocabulary, words, use_large_batch):
    words = words * (40 if use_large_batch else 1)
    counts = LongestMatchCounter(vocabulary).count(Ragged.from_texts(words))
    assert counts.tolist() == [greedy_count(word, vocabulary) for word in words]


def test_failure_transition_emits_multiple_pieces():
    counter = LongestMatchCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    words = Ragged.from_texts(["abcdz", "abcdx", "abcz", "abcd"])
    assert counter.count(words).tolist() == [4, 1, 0, 0]


def test_counts_match_wordpiece_tokenizer(spark, tokenizer_dir):
    vocabulary = load_wordpiece_vocabulary(str(tokenizer_dir / "piece_bpe_32k.model"))
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    model = WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10_000)
    punctuation = re.escape(string.punctuation)

    def get_expected_counts(doc_id, text):
        words = re.findall(
            rf"[{punctuation}]|[^{punctuation}\x20\x09-\x0D]+", text or ""
        )
        ids = [token.id for word in words for token in model.tokenize(word)]
        return doc_id, len(words), len(ids), ids.count(0)

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(0), 3000)]),
        (None, "x y"),
        (4, "one"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents_from_rows(spark, rows)), vocabulary
    )
    actual = counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        (get_expected_counts(*row) for row in rows), key=repr
    )


def test_handles_very_long_word_and_empty_input(spark):
    vocabulary = ["a", "##a", "##" + "a" * 500 + "b"]
    [row] = count_tokens(
        documents_from_texts(spark, ["a" * 3_000_000]), vocabulary, keep=[]
    ).collect()
    assert tuple(row) == (1, 3_000_000, 0)
    assert count_tokens(documents_from_texts(spark, []), vocabulary).count() == 0
