"""Pipeline that turns raw documents into SentencePiece token ids for training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables. Every stage
preserves its input columns, and the last one adds the token ids. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.llm import jobs
from gridstats.llm.frames import materialise

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("quality", jobs.drop_low_quality),
    ("simhash_near_dedup", jobs.drop_duplicates),
    ("decontamination", jobs.remove_benchmark_text),
    ("sentencepiece", jobs.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
