"""Dense matrices, stored as one array of `entries` per row or column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridstats.functions.numbers import is_valid_weight
from gridstats.operators.joins import join_group_totals
from gridstats.operators.relational import summarise

VALUES_PER_BLOCK = 1 << 16


def transpose_to_rows(
    columns: DataFrame, values_per_block: int = VALUES_PER_BLOCK
) -> DataFrame:
    """Transpose `matrix_id, col_no, entries` to `matrix_id, row_no, entries`.

    Short columns are padded with nulls. Columns are shuffled in slices rather than as individual
    values. Each group collects at most `values_per_block` values, or one output row if larger.
    """
    shapes = summarise(
        columns,
        ["matrix_id"],
        "max(size(entries)) AS height",
        f"int(greatest({values_per_block} DIV count(*), 1)) AS block_rows",
    ).where("height > 0")
    slices = (
        join_group_totals(columns, shapes, ["matrix_id"])
        .selectExpr("*", "explode(sequence(0, height - 1, block_rows)) AS first_row")
        .selectExpr(
            "matrix_id",
            "first_row",
            "least(block_rows, height - first_row) AS row_count",
            "struct(col_no, slice(entries, first_row + 1, block_rows) AS entries) AS piece",
        )
    )
    blocks = summarise(
        slices,
        ["matrix_id", "first_row", "row_count"],
        "sort_array(collect_list(piece)).entries AS pieces",
    )
    transposed = "transform(sequence(0, row_count - 1), k -> transform(pieces, piece -> get(piece, k)))"
    return blocks.selectExpr(
        "*", f"posexplode({transposed}) AS (place, entries)"
    ).selectExpr("matrix_id", "first_row + place AS row_no", "entries")


def adjacency_to_edges(rows: DataFrame) -> DataFrame:
    """Return one edge `v1, v2, weight` per positive entry, keeping the row's other columns."""
    return rows.selectExpr(
        "* EXCEPT (row_no, entries)",
        "int(row_no) AS v1",
        "posexplode(entries) AS (v2, weight)",
    ).where("weight > 0 AND NOT isnan(weight)")


def extract_matrix_edges(rows: DataFrame) -> DataFrame:
    """Return `matrix_id, src, dst, weight` for the finite, positive entries.

    The first entry of every row is always emitted, with a null weight if it is not a valid edge,
    so that matrices without edges still appear in a summary.
    """
    is_edge = is_valid_weight("weight")
    return (
        rows.selectExpr(
            "matrix_id", "row_no AS src", "posexplode_outer(entries) AS (dst, weight)"
        )
        .where(f"{is_edge} OR coalesce(dst, 0) = 0")
        .selectExpr(
            "matrix_id",
            "src",
            f"IF({is_edge}, dst, src) AS dst",
            f"IF({is_edge}, weight, NULL) AS weight",
        )
    )


def matrix_to_cell_edges(rows: DataFrame) -> DataFrame:
    """Return `src, dst, weight` edges, mapping matrix row and column indices to `cell_id`s."""
    rows = rows.where("cell_id IS NOT NULL")
    edges = rows.selectExpr(
        "matrix_id", "cell_id AS src", "posexplode(entries) AS (row_no, weight)"
    ).where(is_valid_weight("weight"))
    targets = rows.selectExpr("matrix_id", "row_no", "cell_id AS dst")
    return edges.join(targets, ["matrix_id", "row_no"]).select("src", "dst", "weight")
