"""Null imputation for time series by linear interpolation or forward fill."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import functions as F

from isopleth.operators.series import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    Series,
    alias_expressions,
)


def interpolate(
    series: Series, measures: Sequence[str], backward_pass: bool = False
) -> Series:
    """Linearly interpolate each measure by row position; leading and trailing nulls take the nearest non-null value.

    Gaps may have any length and span any number of blocks. ``n_filled`` counts the imputed values in each row.

    Looking ahead for the next non-null value generates six classes per measure, and Spark's codegen cache holds only
    100. Past that limit, every task recompiles all the code for its stage. ``backward_pass`` gives the same result
    with one set of classes for all measures at the cost of two extra sorts, so prefer it in codegen-heavy stages.
    """
    select_exprs = {name: name for name in series.rows.columns}
    for measure in measures:
        left = f"_{measure}_left"
        right = f"_{measure}_right"
        interpolated = f"{left} + ({right} - {left}) * (_row - {left}_row) / ({right}_row - {left}_row)"
        select_exprs[measure] = f"coalesce({measure}, {interpolated}, {left}, {right})"
    is_filled = [
        f"{m} IS NULL AND coalesce(_{m}_left, _{m}_right) IS NOT NULL" for m in measures
    ]
    select_exprs["n_filled"] = " + ".join(
        f"int({condition})" for condition in is_filled
    )
    with_nearest = _with_nearest_non_null(series, measures, backward_pass)
    return replace(
        series, rows=with_nearest.rows.selectExpr(*alias_expressions(select_exprs))
    )


def _with_nearest_non_null(
    series: Series, measures: Sequence[str], backward_pass: bool
) -> Series:
    """Add ``_row`` and, for each measure, the previous and next non-null values with their row positions.

    If the current block has no such value, fall back to the boundary (first or last) non-null value of the nearest
    block that has one. Positions are relative to the start of the current block, so they are negative for earlier blocks.
    """
    boundary_aggs = {}
    cross_block_exprs = {}
    nearest_exprs = {"left": {}, "right": {}}
    lead_template = f"lead({{}}) IGNORE NULLS {series.over()}"
    backward_template = (
        f"last({{}}) IGNORE NULLS {series.over(PRECEDING_FRAME, backward=True)}"
    )
    for side, agg_func, in_block_template, block_window in (
        (
            "left",
            "max",
            f"last({{}}) IGNORE NULLS {series.over(CUMULATIVE_FRAME)}",
            series.over_blocks(),
        ),
        (
            "right",
            "min",
            backward_template if backward_pass else lead_template,
            series.over_blocks(backward=True),
        ),
    ):
        for measure in measures:
            name = f"_{measure}_{side}"
            non_null_row = f"if({measure} IS NULL, NULL, _row)"
            boundary_aggs[f"{name}_edge"] = f"{agg_func}_by({measure}, {non_null_row})"
            boundary_aggs[f"{name}_edge_row"] = f"{agg_func}({non_null_row})"
            cross_block_exprs[f"{name}_beyond"] = (
                f"last({name}_edge) IGNORE NULLS {block_window}"
            )
            cross_block_exprs[f"{name}_beyond_row"] = (
                f"last(_offset + {name}_edge_row) IGNORE NULLS {block_window} - _offset"
            )
            nearest_exprs[side][
                name
            ] = f"coalesce({in_block_template.format(measure)}, {name}_beyond)"
            nearest_exprs[side][
                f"{name}_row"
            ] = f"coalesce({in_block_template.format(non_null_row)}, {name}_beyond_row)"
    indexed = series.add({"_row": f"row_number() {series.over()} - 1"}).carry(
        boundary_aggs, cross_block_exprs
    )
    if backward_pass:
        return indexed.add(nearest_exprs["right"]).add(nearest_exprs["left"])
    return indexed.add(nearest_exprs["left"] | nearest_exprs["right"])


def fill_forward(series: Series, measures: Sequence[str]) -> Series:
    """Forward-fill nulls with the last non-null value. Unlike interpolation, this never uses future rows."""
    order_by = ", ".join(series.order)
    boundary_aggs = {
        f"_{m}_last": f"max_by({m}, if({m} IS NULL, NULL, struct({order_by})))"
        for m in measures
    }
    cross_block_exprs = {
        f"_{m}_before": f"last(_{m}_last, true) {series.over_blocks()}"
        for m in measures
    }
    filled_cols = {
        m: F.expr(
            f"coalesce(last({m}, true) {series.over(CUMULATIVE_FRAME)}, _{m}_before)"
        )
        for m in measures
    }
    return replace(
        series,
        rows=series.carry(boundary_aggs, cross_block_exprs)
        .rows.withColumns(filled_cols)
        .drop(*cross_block_exprs),
    )
