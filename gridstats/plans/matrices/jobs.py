"""Dense matrix and adjacency graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.operators import matrices
from gridstats.operators.legacy_index import summarise_deviations
from gridstats.operators.neighbours import weight_sums
from gridstats.plans.common import resolve_output_path
from gridstats.sources.matrix_files import read_matrix_rows, write_matrix_rows
from gridstats.sources.tables import Tables, open_tables


def matrix_transpose(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Convert matrices stored as column vectors to row vectors."""
    return matrices.transpose_to_rows(open_tables(spark, data_dir)["matrix_columns"])


def matrix_rows_export(
    spark: SparkSession, data_dir: Tables, *, out_dir: str | None = None
) -> DataFrame:
    """Write the adjacency rows as text to a new `matrix_rows` directory and read them back."""
    output_path = resolve_output_path(spark, out_dir, "matrix_rows")
    write_matrix_rows(open_tables(spark, data_dir)["adjacency_rows"], output_path)
    return read_matrix_rows(spark, output_path).selectExpr(
        "matrix_id", "row_no", "size(entries) AS entry_count", "entries"
    )


def adjacency_edges(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Convert the adjacency matrices to a sparse list of directed, weighted edges."""
    rows = open_tables(spark, data_dir)["adjacency_rows"]
    return matrices.adjacency_to_edges(rows.drop("cell_id"))


def adjacency_weight_sums(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute each matrix's weight sums S0, S1 and S2 for use in significance tests."""
    edges = matrices.extract_matrix_edges(
        open_tables(spark, data_dir)["adjacency_rows"]
    )
    return weight_sums(edges, by=["matrix_id"])


def adjacency_deviation_summary(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the mean and dispersion of each matrix's weights, treating them as distances."""
    edges = matrices.extract_matrix_edges(
        open_tables(spark, data_dir)["adjacency_rows"]
    )
    return summarise_deviations(edges, "weight", by=["matrix_id"])
