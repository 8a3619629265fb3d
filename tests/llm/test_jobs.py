"""Integration tests for the corpus jobs and pipeline, using the sample tables."""

from __future__ import annotations

import random
import zlib
from functools import reduce

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridstats.llm import jobs
from gridstats.llm.__main__ import main
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_packed_token_files_match_full_text_tokenization(
    spark, data_dir, texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.BYTE_TOKENIZER))
    expected, offset = [], 0
    for doc_id, text in texts.items():
        token_ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(jobs.packed_token_files(spark, data_dir), expected)


def test_cli_saves_result(spark, data_dir, texts, tokenizer_dir, tmp_path):
    output_path = str(tmp_path / "counts")
    main(
        [
            "word_piece_counts",
            data_dir,
            "--tokenizer-dir",
            str(tokenizer_dir),
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).where("n_tokens >= n_words").count() == len(
        texts
    )


def test_fingerprints_are_formatted_as_unsigned_hex(spark, data_dir, texts):
    result_df = jobs.simhash_duplicates(spark, data_dir).select("doc_id", "fingerprint")
    assert_same_rows(
        result_df,
        [(doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()],
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    rows = jobs.language_model_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


@pytest.mark.parametrize(
    ("job", "label", "fold", "recall"),
    [
        (jobs.toxicity_scores, "toxic", (3, 1), 0.8),
        (jobs.quality_scores, "quality", (5, 0), 0.99),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, data_root, job, label, fold, recall
):
    input_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    rows = job(spark, input_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in rows
    )
    positive_rates = [
        np.mean([r.predicted for r in rows if r.held_out and r[label] == v])
        for v in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > recall


def test_pipeline_filters_injected_cases_and_retains_clean_documents(
    spark, data_dir, texts, tmp_path
):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    label_rows = tables["labels"].to_pylist()
    clean_ids = {
        row["doc_id"] for row in label_rows if row["quality"] and not row["toxic"]
    }
    words = " ".join(texts[doc_id] for doc_id in sorted(clean_ids)).split(" ")
    rng = random.Random(15)
    base_texts = [" ".join(rng.sample(words, size)) for size in (1500, 1500, 99, 99)]
    benchmark_item = max(tables["benchmark"]["text"].to_pylist(), key=len)
    # Inject a text with exact and near duplicates, two benchmark leaks and a toxic text.
    injected_texts = [
        base_texts[0],
        base_texts[0],
        base_texts[0].replace(" ", "\t", 1),
        f"{base_texts[1]} {benchmark_item}",
    ]
    injected_texts += [
        f"{base_texts[2]} {benchmark_item}",
        f"{base_texts[3]} stupid idiot moron",
    ]
    rows = [
        {"doc_id": -1 - i, "text": text, "n_chars": len(text)}
        for i, text in enumerate(injected_texts)
    ]
    injected_table = pa.Table.from_pylist(rows, tables["documents"].schema)
    tables["documents"] = pa.concat_tables([tables["documents"], injected_table])
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        *tables["documents"].column_names,
        "piece_ids",
        "n_pieces",
        "lossless",
    ]
    output_by_id = {row.doc_id: row for row in result_df.drop("piece_ids").collect()}
    assert {doc_id for doc_id in output_by_id if doc_id < 0} == {-3, -4}
    assert output_by_id[-3].text == injected_texts[2] and output_by_id[-4].text.rstrip(
        " ."
    ) == base_texts[1].rstrip(".")
    assert all(
        row.lossless and row.n_chars == len(row.text) for row in output_by_id.values()
    )
    assert len(clean_ids & output_by_id.keys()) > 0.8 * len(clean_ids)
    assert not any(
        row["doc_id"] in output_by_id for row in label_rows if not row["quality"]
    )


def test_stages_handle_edge_cases_and_conflicting_columns(spark, data_dir):
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (None, "no key"), (4, "one")]
    documents_df = with_conflicting_columns(
        documents_from_rows(spark, rows).selectExpr("*", "bigint(NULL) n_chars")
    )
    results = {
        name: stage(spark, documents_df, data_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("sentencepiece").where("lossless").count() == len(rows)
    assert all(df.dtypes == documents_df.dtypes for df in results.values())
    blank_doc_counts = {
        name: df.where("doc_id < 4").count() for name, df in results.items()
    }
    assert blank_doc_counts == {
        "toxicity": 4,
        "quality": 0,
        "simhash_near_dedup": 1,
        "decontamination": 4,
    }


def test_pipeline_handles_empty_input(spark, data_dir):
    empty_df = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    stages = (stage for _, stage in corpus_pipeline.STAGES)
    assert (
        reduce(lambda df, stage: stage(spark, df, data_dir), stages, empty_df).count()
        == 0
    )
