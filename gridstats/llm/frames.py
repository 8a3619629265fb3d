"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridstats.llm.ragged import Ragged, lengths_to_offsets, run_starts
from gridstats.operators.joins import get_shuffle_partitions
from gridstats.workspace import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

# Process text in blocks of roughly this many bytes to bound each task's working memory.
BLOCK_BYTES = 1 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# For vector sums: elements per slice, and tasks combined per group at the first aggregation level.
SLICE_LENGTH = 4096
REDUCE_FAN_IN = 256


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint `df` as compressed Parquet in the shared directory and read it back."""
    path = f"{create_scratch_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `mapInArrow` to wide rows, setting a small session batch size if none is configured."""
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, str(BLOCK_BYTES))
    return df.mapInArrow(func, schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[Ragged, pa.RecordBatch]]:
    """Yield the first column's texts and their rows in size-bounded blocks, keeping texts whole."""
    for batch in _coalesce_batches(batches, block_bytes):
        offsets = lengths_to_offsets(
            pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy()
        )
        num_blocks = max(round(offsets[-1] / block_bytes), 1)
        starts = run_starts(offsets[:-1] * num_blocks // (offsets[-1] + 1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            block = batch.slice(start, end - start)
            yield Ragged.from_texts(block.column(0)), block


def map_texts(
    documents: DataFrame,
    text: str | Column,
    func: Callable[..., Sequence[np.ndarray | pa.Array]],
    result_schema: str,
    keep_cols: Sequence[str] | None = None,
    arg_cols: Sequence[Column] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to blocks of texts without a shuffle.

    Returns `keep_cols` (all columns by default), followed by those in the DDL `result_schema`.
    `func` receives a block of texts, with nulls as empty strings, and an Arrow array for each of
    `arg_cols`. It returns one array per result column. A result column replaces any input column
    of the same name.
    """
    result_type = StructType.fromDDL(result_schema)
    replaced_cols = {name.lower() for name in result_type.names}
    requested_cols = documents.columns if keep_cols is None else keep_cols
    retained_cols = [
        name for name in requested_cols if name.lower() not in replaced_cols
    ]
    text_name = text if isinstance(text, str) else None
    other_cols = [name for name in retained_cols if name != text_name]
    inputs = [(text if text_name is None else column(text)).cast("string"), *arg_cols]
    indices = [
        0 if name == text_name else len(inputs) + other_cols.index(name)
        for name in retained_cols
    ]
    inputs += map(column, other_cols)
    input_df = documents.select(
        *(expr.alias(f"_{index}") for index, expr in enumerate(inputs))
    )
    schema = StructType([*(input_df.schema[index] for index in indices), *result_type])
    names = schema.names
    dtypes = [to_arrow_type(field.dataType) for field in result_type]
    num_args = len(arg_cols)

    def process_partition(batches: Batches) -> Batches:
        for texts, block in iter_text_blocks(batches, block_bytes):
            results = func(texts, *block.columns[1 : 1 + num_args])
            arrays = [
                pc.cast(values, dtype)
                for values, dtype in zip(results, dtypes, strict=True)
            ]
            yield pa.record_batch([*map(block.column, indices), *arrays], names)

    return map_batches(input_df, process_partition, schema).toDF(
        *retained_cols, *result_type.names
    )


def sum_partition_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum the `length`-element vectors that `compute_vector` returns for each partition.

    Executors sum each slice in a two-level tree aggregation. Only the total is collected.
    """

    def emit_slices(batches: Batches) -> Batches:
        vector = np.asarray(compute_vector(batches), np.float64)
        slices = np.split(vector, range(SLICE_LENGTH, length, SLICE_LENGTH))
        nonzero_ids = [
            slice_id for slice_id, values in enumerate(slices) if values.any()
        ]
        payloads = pa.array(
            [slices[slice_id].tobytes() for slice_id in nonzero_ids], pa.binary()
        )
        yield pa.record_batch(
            [pa.array(nonzero_ids, pa.int32()), payloads], ["slice", "numbers"]
        )

    def sum_slices(group: pa.Table) -> pa.Table:
        group = group.sort_by("task")
        total = sum(np.frombuffer(payload.as_buffer()) for payload in group["numbers"])
        first_row = group.select(["slice", "task"]).slice(0, 1)
        return first_row.append_column("numbers", pa.array([total.tobytes()]))

    def sum_by_group(slices_df: DataFrame, group_expr: str) -> DataFrame:
        # Group ids are few and consecutive, so partition directly by id instead of by hash.
        keyed_df = slices_df.withColumn("group", F.expr(f"int({group_expr})"))
        partitioned_df = keyed_df.repartitionById(
            get_shuffle_partitions(df.sparkSession), F.col("group")
        )
        return partitioned_df.groupBy("group").applyInArrow(
            sum_slices, "slice INT, task INT, numbers BINARY"
        )

    slices_df = map_batches(df, emit_slices, "slice INT, numbers BINARY")
    subtotal_key = f"task DIV {REDUCE_FAN_IN} * {length // SLICE_LENGTH + 1} + slice"
    subtotals_df = sum_by_group(
        slices_df.withColumn("task", F.spark_partition_id()), subtotal_key
    )
    total = np.zeros(length)
    for row in sum_by_group(subtotals_df, "slice").collect():
        total[row.slice * SLICE_LENGTH :][:SLICE_LENGTH] = np.frombuffer(row.numbers)
    return total


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample up to `limit` rows with the lowest `key` hashes, independently of partitioning."""
    scaled_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    oversample_fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return (
        df.where(scaled_hash <= oversample_fraction)
        .orderBy(scaled_hash, key)
        .limit(limit)
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join `lookup_df`, which must be unique on `key`, using salting to handle skew in `df`.

    Rows are salted by hashing `salt_by` into as many buckets as there are shuffle partitions. Each
    lookup row is replicated once per salt value present for its key. Null keys never match.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")
