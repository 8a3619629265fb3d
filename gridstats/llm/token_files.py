"""Read and write a tokenised corpus as key-sorted binary Simple-8b shards with a Parquet manifest.

A shard file is the magic bytes `S8BTOK01` followed by little-endian 64-bit integers:

    documents, blocks, words, escapes, ids per block    header
    keys[documents]                                     ascending; null keys are 0 and come first
    null keys                                           number of null keys
    ends[documents]                                     end offset of each document's ids
    block offsets[blocks + 1], words, escapes           see `simple8b`

Each task attempt writes uniquely named files, which become part of the corpus only when Spark
commits the manifest. At worst, a lost executor leaves orphan files behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridstats.llm.frames import (
    BLOCK_BYTES,
    Batches,
    column,
    map_batches,
    resolve_uri,
    iter_text_blocks,
)
from gridstats.llm.ragged import Ragged, lengths_to_offsets, run_starts
from gridstats.llm.simple8b import BLOCK_VALUES, PackedIntegers, pack
from gridstats.llm.text_encoder import TextEncoder
from gridstats.operators.joins import get_shuffle_partitions
from gridstats.operators.ordering import add_running_totals
from gridstats.sources.paths import SharedPath
from gridstats.workspace import checkpoint

MAGIC = b"S8BTOK01"
SHARD_IDS = 1 << 23
IDS_PER_BATCH = 1 << 20


class _ShardWriter:
    """Packs ids incrementally. Only the ids of the last partial block are buffered unpacked."""

    def __init__(self, block_ids: int):
        self.block_ids, self.size = block_ids, 0
        self.keys, self.lengths, self.parts = [], [], []
        self.pending = np.zeros(0, np.int64)

    def add(self, keys: pa.Array, ids: Ragged) -> None:
        self.keys.append(keys)
        self.lengths.append(ids.lengths)
        self.size += len(ids.values) + len(ids)
        values = np.concatenate([self.pending, ids.values])
        self._pack(values, len(values) - len(values) % self.block_ids)

    def _pack(self, values: np.ndarray, count: int) -> None:
        escape_offset = sum(len(part.escapes) for part in self.parts)
        self.parts.append(
            pack(values[:count], self.block_ids, earlier_escapes=escape_offset)
        )
        self.pending = values[count:]

    def write(self, shard_dir: str) -> dict:
        self._pack(self.pending, len(self.pending))
        keys = pa.concat_arrays(self.keys)
        ends = np.cumsum(np.concatenate(self.lengths))
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(part.block_offsets) for part in self.parts])
        )
        escapes = np.concatenate([part.escapes for part in self.parts])
        header = [
            len(keys),
            len(offsets) - 1,
            offsets[-1],
            len(escapes),
            self.block_ids,
        ]
        index = [
            header,
            pc.fill_null(keys, 0).to_numpy(),
            [keys.null_count],
            ends,
            offsets,
        ]
        (filesystem, path), filename = resolve_uri(shard_dir), f"{uuid.uuid4().hex}.s8b"
        with filesystem.open_output_stream(f"{path}/{filename}") as stream:
            stream.write(MAGIC)
            for section in [
                *index,
                *(part.words.view(np.int64) for part in self.parts),
                escapes,
            ]:
                stream.write(np.asarray(section, "<i8").tobytes())
        return {
            "file": filename,
            "first_key": keys[0].as_py(),
            "last_key": keys[-1].as_py(),
            "n_documents": len(keys),
            "n_tokens": int(ends[-1]),
        }


def parse_shard(content: bytes) -> tuple[pa.Array, np.ndarray, PackedIntegers]:
    """Parse a shard file into its document keys, document offsets and packed ids."""
    if content[: len(MAGIC)] != MAGIC or len(content) % 8 or len(content) < 48:
        raise ValueError("not a token shard")
    values = np.frombuffer(content, "<i8", offset=len(MAGIC))
    n_documents, n_blocks, n_words, n_escapes, block_ids = values[:5].tolist()
    section_ends = np.cumsum(
        [5, n_documents, 1, n_documents, n_blocks + 1, n_words, n_escapes]
    )
    if section_ends[-1] != len(values):
        raise ValueError("the token shard is not as long as its header says")
    _, keys, n_null_keys, ends, offsets, words, escapes = np.split(
        values, section_ends[:-1]
    )
    keys = pa.array(keys, mask=np.arange(n_documents) < n_null_keys)
    return (
        keys,
        np.append(0, ends),
        PackedIntegers(words.view("<u8"), offsets, escapes, block_ids),
    )


def _write_shards(
    df: DataFrame,
    iter_id_blocks: Callable[[Batches], Iterable[tuple[pa.Array, Ragged]]],
    corpus_dir: str,
    shard_ids: int,
    block_ids: int,
) -> DataFrame:
    """Sort `content, key` rows, write the ids from `iter_id_blocks`, and commit the manifest."""
    spark = df.sparkSession
    root = SharedPath(df.sparkSession, corpus_dir)
    if (root / "manifest").exists():
        raise FileExistsError(f"{corpus_dir} already holds a corpus")
    (root / "shards").make_folder()
    shard_dir = _qualify_path(root / "shards")
    schema = "file STRING, first_key BIGINT, last_key BIGINT, n_documents BIGINT, n_tokens BIGINT"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def write_partition(batches: Batches) -> Batches:
        writer = _ShardWriter(block_ids)
        for keys, ids in iter_id_blocks(batches):
            writer.add(keys, ids)
            if writer.size >= shard_ids:
                yield pa.RecordBatch.from_pylist(
                    [writer.write(shard_dir)], arrow_schema
                )
                writer = _ShardWriter(block_ids)
        if writer.size:
            yield pa.RecordBatch.from_pylist([writer.write(shard_dir)], arrow_schema)

    # The hash breaks ties between duplicate keys and lets a skewed key span several partitions.
    sort_keys = ["key", F.xxhash64("content")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_batches(sorted_df, write_partition, schema).withColumn(
        "place", F.monotonically_increasing_id()
    )
    totals_df = add_running_totals(
        checkpoint(shards), [], ["place"], {"end": ("sum", "n_tokens")}
    )
    manifest = totals_df.selectExpr("* EXCEPT (place, end)", "end - n_tokens AS start")
    manifest.write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def _qualify_path(path: SharedPath) -> str:
    return path.filesystem.makeQualified(path.hadoop_path).toString()


def write_texts(
    documents: DataFrame,
    encoder: TextEncoder,
    corpus_dir: str,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    shard_ids: int = SHARD_IDS,
    block_ids: int = BLOCK_VALUES,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and write shards sorted by the integer `key_col`.

    Returns the manifest: one row per shard with its `file`, `first_key`, `last_key`, `n_documents`,
    `n_tokens` and `start`. Null and empty texts produce only `end_id`. Keys sort ascending, nulls
    first, and rows with duplicate keys are all written, ordered by text hash. Other columns are
    ignored. Empty input produces an empty manifest. `corpus_dir` must not already contain a corpus,
    and must be on a filesystem accessible to both Spark and PyArrow.
    """

    def iter_id_blocks(batches: Batches) -> Iterator[tuple[pa.Array, Ragged]]:
        for texts, batch in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            yield batch["key"], encoder(texts).with_last(end_id)

    valid_text = F.make_valid_utf8(column(text_col).cast("string"))
    source_df = documents.select(
        valid_text.alias("content"), column(key_col).cast("bigint").alias("key")
    )
    return _write_shards(source_df, iter_id_blocks, corpus_dir, shard_ids, block_ids)


def write_ids(
    df: DataFrame,
    corpus_dir: str,
    key_col: str = "doc_id",
    ids_col: str = "ids",
    shard_ids: int = SHARD_IDS,
    block_ids: int = BLOCK_VALUES,
) -> DataFrame:
    """Write arrays of arbitrary 64-bit integers as shards, like `write_texts`.

    Null arrays are treated as empty, and null elements are dropped.
    """

    def iter_id_blocks(batches: Batches) -> Iterator[tuple[pa.Array, Ragged]]:
        return (
            (batch["key"], Ragged.from_lists(batch["content"])) for batch in batches
        )

    non_null_ids = F.array_compact(column(ids_col).cast("array<bigint>"))
    source_df = df.select(
        non_null_ids.alias("content"), column(key_col).cast("bigint").alias("key")
    )
    return _write_shards(source_df, iter_id_blocks, corpus_dir, shard_ids, block_ids)


def read_ids(
    spark: SparkSession, corpus_dir: str, key_col: str = "doc_id", raw: bool = False
) -> DataFrame:
    """Read one row per document: `key_col`, `start` (global token offset), `n_tokens` and `ids`.

    If `raw` is set, `ids` is a binary column of little-endian uint32 values instead of an array.
    """
    shard_dir = _qualify_path(SharedPath(spark, corpus_dir) / "shards")

    def to_ids_column(ids: Ragged) -> pa.Array:
        if not raw:
            return ids.to_lists()
        uint32_ids = (
            pa.array(ids.values).cast(pa.uint32()).to_numpy().astype("<u4", copy=False)
        )
        return (
            Ragged(uint32_ids.view(np.uint8), 4 * ids.offsets)
            .to_binary()
            .cast(pa.binary())
        )

    def read_partition(batches: Batches) -> Batches:
        filesystem, path = resolve_uri(shard_dir)
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with filesystem.open_input_stream(f"{path}/{shard['file']}") as stream:
                keys, offsets, packed = parse_shard(stream.read())
            batch_starts = run_starts(offsets[:-1] // IDS_PER_BATCH)
            for start, end in zip(batch_starts, [*batch_starts[1:], len(keys)]):
                bounds = offsets[start : end + 1]
                ids = Ragged(packed.read(bounds[0], bounds[-1]), bounds - bounds[0])
                columns = [
                    keys[start:end],
                    bounds[:-1] + shard["start"],
                    ids.lengths,
                    to_ids_column(ids),
                ]
                yield pa.record_batch(columns, ["key", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(f"{corpus_dir}/manifest").select("file", "start")
    repartitioned_df = shards.repartitionByRange(
        get_shuffle_partitions(spark), "start", "file"
    )
    ids_type = "BINARY" if raw else "ARRAY<BIGINT>"
    schema = f"key BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    return repartitioned_df.mapInArrow(read_partition, schema).withColumnRenamed(
        "key", key_col
    )
