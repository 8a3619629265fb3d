from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridstats.llm.ragged import Ragged
from gridstats.llm.simple8b import COUNTS, WIDTHS, pack
from gridstats.llm.text_encoder import TextEncoder
from gridstats.llm.token_files import parse_shard, read_ids, write_ids, write_texts
from gridstats.session import changed_settings
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)

numbers = st.integers(0, 63).flatmap(
    lambda bits: st.integers(-(bits > 60), 2**bits - 1)
)
runs = st.lists(
    st.tuples(st.just(0) | numbers, st.sampled_from([1, 2, 7, 61, 250])), max_size=8
)
fragments = st.sampled_from([*" \n\t  \x85a'séñü×1<.я", "  ", "<|endoftext|>", "'ll"])


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return TextEncoder(str(tokenizer_dir / "byte_bpe_50k.json"))


def reference_simple8b_encode(values, block_size):
    """Encode values with greedy Simple-8b, one 64-bit word at a time."""
    words, escape_count, offset = [], 0, 0
    while offset < len(values):
        remaining = values[offset : offset - offset % block_size + block_size]
        for selector, (count, width) in enumerate(
            zip(COUNTS.tolist(), WIDTHS.tolist())
        ):
            if count <= len(remaining) and all(
                0 <= value < 2**width for value in remaining[:count]
            ):
                words.append(
                    selector << 60
                    | sum(v << n * width for n, v in enumerate(remaining[:count]))
                )
                break
        else:
            words.append(escape_count := escape_count + 1)
        offset += count
    return words


@settings(deadline=None, max_examples=200)
@given(runs, st.sampled_from([1, 5, 64, 1024]), st.data())
def test_packing_matches_greedy_reference_and_supports_range_reads(
    runs, block_size, data
):
    values = [value for value, run_length in runs for _ in range(run_length)]
    packed = pack(np.array(values, np.int64), block_size)
    assert packed.words.tolist() == reference_simple8b_encode(values, block_size)
    assert packed.read(0, len(values)).tolist() == values
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert packed.read(start, stop).tolist() == values[start:stop]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(fragments, max_size=10).map("".join), min_size=1, max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(Ragged.from_texts(texts)).to_lists().to_pylist() == expected


def test_one_and_two_byte_characters_match_full_text_encoding(library, encoder):
    text = " ".join(
        f"in{chr(code_point)}{chr(code_point)}ing" for code_point in range(0x800)
    )
    expected = library.encode(text, add_special_tokens=False).ids
    assert encoder(Ragged.from_texts([text])).values.tolist() == expected


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        TextEncoder(path)(Ragged.from_texts(EDGE_CASE_TEXTS)).to_lists().to_pylist()
        == expected
    )


def test_texts_are_read_back_in_key_order(
    spark, as_on_a_cluster, library, tokenizer_dir, tmp_path
):
    rng = random.Random(6)
    output_dir = str(tmp_path / "odd name 100%")
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                LONG_TEXT,
                *(generate_prose(rng, 40) for _ in range(60)),
            ],
            -5,
        )
    )
    rows += [(None, "no key"), rows[20]]
    documents_df = with_conflicting_columns(
        documents_from_rows(spark, rng.sample(rows, len(rows)))
    )
    encoder = TextEncoder(str(tokenizer_dir / "byte_bpe_50k.json"))
    manifest_df = write_texts(
        documents_df, encoder, output_dir, end_id=2, shard_ids=1000, block_ids=100
    )
    assert manifest_df.count() > 3

    expected, offset = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert (
        sorted(
            map(tuple, read_ids(spark, output_dir).collect()), key=lambda row: row[1]
        )
        == expected
    )
    with pytest.raises(FileExistsError):
        write_texts(documents_df, encoder, output_dir, end_id=2)


def test_large_and_negative_ids_are_escaped_across_batches(spark, tmp_path):
    rows = [(key, [key, -100, 2**62 + key, None, 0]) for key in range(9)] + [
        (9, None),
        (10, []),
    ]
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        df = spark.createDataFrame(rows, "doc_id BIGINT, ids ARRAY<BIGINT>")
        write_ids(df, str(tmp_path), block_ids=3)
    assert {
        row.doc_id: row.ids for row in read_ids(spark, str(tmp_path)).collect()
    } == {key: [value for value in ids or [] if value is not None] for key, ids in rows}
    # Truncate the shard bytes to simulate a corrupt file.
    truncated_shard = next((tmp_path / "shards").glob("*.s8b")).read_bytes()[:-8]
    with pytest.raises(ValueError, match="header"):
        parse_shard(truncated_shard)


def test_empty_input_writes_empty_corpus(spark, tokenizer_dir, tmp_path):
    encoder = TextEncoder(str(tokenizer_dir / "byte_bpe_50k.json"))
    assert (
        write_texts(
            documents_from_texts(spark, []), encoder, str(tmp_path), end_id=2
        ).count()
        == 0
    )
    assert read_ids(spark, str(tmp_path)).count() == 0
