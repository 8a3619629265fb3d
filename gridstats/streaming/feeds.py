"""File stream sources, and helpers for replaying a table as a stream, e.g. for a backfill."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridstats.operators.relational import create_empty_df
from gridstats.sources.paths import SharedPath
from gridstats.workspace import create_scratch_dir


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Start a streaming query from its checkpoint, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class Feed:
    """A table split into batches of files (deliveries), published to `stream` one at a time."""

    stream: DataFrame
    folder: SharedPath
    deliveries: int

    @classmethod
    def of(cls, df: DataFrame, schema: str, num_deliveries: int) -> Feed:
        """Hash-partition rows into deliveries, so that jobs cannot rely on event-time order."""
        feed_dir = SharedPath(
            df.sparkSession, create_scratch_dir(df.sparkSession, "feed")
        )
        (feed_dir / "inbox").make_folder()
        stream = read_parquet_stream(df.sparkSession, f"{feed_dir}/inbox", schema)
        delivery_expr = f"pmod(xxhash64(monotonically_increasing_id()), {num_deliveries}) AS delivery"
        staged_df = df.selectExpr(*stream.columns, delivery_expr)
        staged_df.write.partitionBy("delivery").parquet(f"{feed_dir}/waiting")
        return cls(stream, feed_dir, num_deliveries)

    def deliver(self, delivery_id: int) -> None:
        """Move a delivery to the stream's input directory, or write an empty file if it has no rows."""
        source = self.folder / f"waiting/delivery={delivery_id}"
        target = self.folder / f"inbox/delivery-{delivery_id}"
        if source.exists():
            source.move_to(target)
        else:
            create_empty_df(
                self.stream.sparkSession, self.stream.schema.toDDL()
            ).write.parquet(str(target))


def replay(
    feeds: Sequence[Feed], writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Run a streaming query over all deliveries, restarting it for each one.

    `checkpoint_path` must not exist: resuming an earlier checkpoint would double-count every row.
    """
    spark = feeds[0].stream.sparkSession
    if SharedPath(spark, checkpoint_path).exists():
        raise FileExistsError(
            f"a replay needs a new folder, but {checkpoint_path} exists"
        )
    for delivery_id in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(delivery_id)
        run_available_now(writer, checkpoint_path)
