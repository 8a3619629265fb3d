"""Weighted sums over each cell's neighbours, the shared input to every statistic.

They are built by the weighting rules in `gridstats.operators.weights`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import DataFrame

from gridstats.functions.numbers import text, variance
from gridstats.operators.relational import (
    create_literal_df,
    explode_records_expr,
    summarise,
    union_all,
)
from gridstats.workspace import checkpoint


@dataclass(frozen=True)
class Measures:
    """The columns of a cell table to analyse.

    All `names` are aggregated in one pass over the pairs. Each `by` group, such as a year, is
    analysed as a separate map. `carry` columns are passed through unchanged. Cells with a null
    measure or grouping key are excluded.
    """

    names: Sequence[str] = ("value",)
    by: Sequence[str] = ()
    carry: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [f"`{name}`" for name in (*self.by, *self.names)]

    def known(self, cells: DataFrame) -> DataFrame:
        return cells.where(
            " AND ".join(f"{column} IS NOT NULL" for column in self.columns)
        )


DEFAULT_MEASURES = Measures()


@dataclass(frozen=True)
class Neighbourhoods:
    """Per-cell neighbour `sums`, with columns for each of the `weightings` and `measures`."""

    sums: DataFrame
    cells: DataFrame
    measures: Measures
    weightings: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        """The columns of `rows` that identify one analysis."""
        return [*self.measures.by, "measure", "weighting"]

    def rows(self) -> DataFrame:
        """Return the `value` and sums over neighbours j per cell i, `measure` and `weighting`.

        `lag` is sum(wij * vj) and `squared_gaps` is sum(wij * (vi - vj)^2). `weight_sum` and
        `weight_squares` are the sums of wij and its square; `mutual_sum` and `mutual_squares` are
        the same sums for the symmetrised weight (wij + wji) / 2.
        """
        weight_columns = (
            "neighbour_count",
            "weight_sum",
            "weight_squares",
            "mutual_sum",
            "mutual_squares",
        )
        return self._unpivot(
            (
                {"measure": measure, "weighting": weighting},
                {
                    "value": f"value_{m}",
                    "lag": f"lag_{w}_{m}",
                    "squared_gaps": f"squared_gaps_{w}_{m}",
                    **{name: f"{name}_{w}" for name in weight_columns},
                },
            )
            for m, measure in enumerate(self.measures.names)
            for w, weighting in enumerate(self.weightings)
        )

    def measure_pairs(self) -> DataFrame:
        """Return both values and the second measure's lag per cell, weighting and measure pair."""
        return self._unpivot(
            (
                {
                    "measure_a": measure_a,
                    "measure_b": measure_b,
                    "weighting": weighting,
                },
                {
                    "value_a": f"value_{a}",
                    "value_b": f"value_{b}",
                    "lag_b": f"lag_{w}_{b}",
                    "weight_sum": f"weight_sum_{w}",
                },
            )
            for (a, measure_a), (b, measure_b) in combinations(
                enumerate(self.measures.names), 2
            )
            for w, weighting in enumerate(self.weightings)
        )

    def _unpivot(
        self, row_specs: Iterable[tuple[dict[str, str], dict[str, str]]]
    ) -> DataFrame:
        """Unpivot `sums` to one row per cell and spec.

        A spec holds the row's labels and a mapping from output columns to columns of `sums`. Each
        output column has its own CASE expression so that Catalyst can prune unused aggregates.
        """
        labels, column_mappings = zip(*row_specs)
        explode_labels = explode_records_expr(
            {"_slot": index, **{name: text(value) for name, value in label.items()}}
            for index, label in enumerate(labels)
        )

        def case_expr(name: str) -> str:
            branches = (
                f"WHEN {index} THEN {mapping[name]}"
                for index, mapping in enumerate(column_mappings)
            )
            return f"CASE _slot {' '.join(branches)} END AS {name}"

        base_columns = (*self.measures.by, "cell_id", *self.measures.carry, *labels[0])
        return self.sums.selectExpr("*", explode_labels).selectExpr(
            *base_columns, *map(case_expr, column_mappings[0])
        )

    def values(self) -> DataFrame:
        """Return one `value` per cell and `measure` without recomputing the spatial join."""
        records = (
            {"measure": text(name), "value": f"double(`{name}`)"}
            for name in self.measures.names
        )
        return self.cells.selectExpr(*self.measures.by, explode_records_expr(records))

    def moments(self) -> DataFrame:
        """Compute `n`, `total`, `mean`, `variance` and the `lowest` value per group and measure."""
        return summarise(
            self.values(),
            [*self.measures.by, "measure"],
            "double(count(*)) AS n",
            "sum(value) AS total",
            "avg(value) AS mean",
            f"{variance('value')} AS variance",
            "min(value) AS lowest",
        )

    def even_if_empty(
        self, df: DataFrame, labels: Sequence[Mapping[str, str]]
    ) -> DataFrame:
        """Add a row of nulls per label and weighting so that an empty ungrouped map is reported."""
        if self.measures.by:
            return df
        records = (
            {
                name: text(value)
                for name, value in {**label, "weighting": weighting}.items()
            }
            for label in labels
            for weighting in self.weightings
        )
        return union_all([df, create_literal_df(df.sparkSession, records)])

    def checkpointed(self) -> Neighbourhoods:
        """Materialise `sums` so that several statistics can reuse one spatial join."""
        return replace(self, sums=checkpoint(self.sums))

    def with_row_standardised(self, source: str, name: str) -> Neighbourhoods:
        """Add a weighting that normalises each cell's `source` weights to sum to 1.

        Global variances are null for it. To compute them, pass row weights to `along_edges`.
        """
        source_index = self.weightings.index(source)
        new_index = len(self.weightings)
        scale = f"coalesce(try_divide(1D, weight_sum_{source_index}), 0D)"
        sums = self.sums.selectExpr(
            "*",
            f"neighbour_count_{source_index} AS neighbour_count_{new_index}",
            f"signum(weight_sum_{source_index}) AS weight_sum_{new_index}",
            f"weight_squares_{source_index} * pow({scale}, 2) AS weight_squares_{new_index}",
            f"double(NULL) AS mutual_sum_{new_index}",
            f"double(NULL) AS mutual_squares_{new_index}",
            *(
                f"{column}_{source_index}_{m} * {scale} AS {column}_{new_index}_{m}"
                for column in ("lag", "squared_gaps")
                for m in range(len(self.measures.names))
            ),
        )
        return replace(self, sums=sums, weightings=(*self.weightings, name))


def sum_pairs(
    pairs: DataFrame,
    cells: DataFrame,
    measures: Measures,
    weights: Mapping[str, str],
    multiplicity: str = "1",
    links: str | None = None,
    mutual: str | None = None,
) -> Neighbourhoods:
    """Aggregate cell pairs `(a, b)` into weighted neighbour sums per cell `a`.

    The values of `weights`, `multiplicity`, `links` and `mutual` are SQL expressions over a pair.
    Each row represents `multiplicity` identical pairs comprising `links` edges. `mutual` is the
    mean weight of the two directions; omit it if the weights are symmetric.
    """
    keys = [*measures.by, "cell_id", *measures.carry]
    select_exprs = [
        *(f"a.{key}" for key in keys),
        f"{multiplicity} AS _copies",
        f"{links or multiplicity} AS _links",
    ]
    agg_exprs = []
    for m, name in enumerate(measures.names):
        select_exprs += [
            f"double(a.`{name}`) AS own_{m}",
            f"double(b.`{name}`) AS near_{m}",
        ]
        agg_exprs.append(f"max(own_{m}) AS value_{m}")
    for w, weight in enumerate(weights.values()):
        select_exprs += [
            f"double({weight}) AS weight_{w}",
            f"{mutual or 'NULL'} AS mutual_{w}",
        ]
        symmetric_weight = f"mutual_{w}" if mutual else f"weight_{w}"
        agg_exprs += [
            f"sum(IF(weight_{w} > 0, _links, 0)) AS neighbour_count_{w}",
            f"sum(_copies * weight_{w}) AS weight_sum_{w}",
            f"sum(_copies * weight_{w} * weight_{w}) AS weight_squares_{w}",
            f"sum(_copies * {symmetric_weight}) AS mutual_sum_{w}",
            f"sum(_copies * {symmetric_weight} * {symmetric_weight}) AS mutual_squares_{w}",
        ]
        for m in range(len(measures.names)):
            difference = f"(own_{m} - near_{m})"
            agg_exprs += [
                f"sum(_copies * weight_{w} * near_{m}) AS lag_{w}_{m}",
                f"sum(_copies * weight_{w} * {difference} * {difference}) AS squared_gaps_{w}_{m}",
            ]
    sums = summarise(pairs.selectExpr(*select_exprs), keys, *agg_exprs)
    return Neighbourhoods(sums, cells, measures, tuple(weights))
