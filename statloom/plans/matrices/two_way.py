"""Impute missing cells with a multiplicative two-way fixed effects model of region and date.

For each source, fit log(cell) = region effect + date effect by least squares. The optimal region effect is
the mean residual after subtracting the date effects, so the region effects can be eliminated, leaving a linear
system in the date effects. Matrix-free conjugate gradients solve it for all sources at once. Each iteration
is one pass over the cells, and the solver state is only a few values per source and date.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.lists import index_in_sorted
from statloom.operators.components import connected_components
from statloom.operators.matrix import (
    REGION_SERIES_KEY,
    collect_cells_by_region,
    current_cells,
)
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.session import run_concurrently
from statloom.sinks.workspace import Store, materialise, scratch_store
from statloom.sources.tables import read_table_repartitioned

# A source has converged once the RMS of its per-date mean residuals (log scale) is within this tolerance.
TOLERANCE = 1e-12


def matrix_two_way_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return an `estimate` for each missing cell whose region and date are connected through positive cells.

    Zero and negative cells are neither used in the fit nor imputed.
    """
    cell = F.struct(F.unix_date("cell_date").alias("day"), "value")
    cells = current_cells(read_table_repartitioned(spark, input_dir, "sheet_rows"))
    region_series = materialise(collect_cells_by_region(cells, cell), "matrix-lines")

    fit_by_day = F.map_from_arrays(
        "days",
        F.arrays_zip(
            F.col("effects").alias("effect"), F.col("components").alias("part")
        ),
    )
    entries_by_day = F.map_zip_with(
        F.map_from_entries("cells"),
        fit_by_day,
        lambda day, value, fit: F.struct(
            day.alias("day"), value.alias("value"), fit.alias("fit")
        ),
    )
    aligned = with_columns_evaluated_once(
        region_series.join(estimate_date_effects(region_series), "source_id"),
        slots=F.map_values(entries_by_day),
    )
    fitted = with_columns_evaluated_once(
        aligned, fitted=F.filter("slots", lambda entry: entry["value"] > 0)
    )
    residual_sum = F.aggregate(
        "fitted",
        F.lit(0.0),
        lambda acc, entry: acc + F.log(entry["value"]) - entry["fit"]["effect"],
    )
    region_effects = with_columns_evaluated_once(
        fitted.where(F.size("fitted") > 0),
        region_effect=residual_sum / F.size("fitted"),
        region_part=F.get("fitted", 0)["fit"]["part"],
    )
    return (
        region_effects.select(
            *REGION_SERIES_KEY, "region_effect", "region_part", F.inline("slots")
        )
        .where(F.col("value").isNull() & (F.col("fit.part") == F.col("region_part")))
        .select(
            *REGION_SERIES_KEY,
            F.date_from_unix_date("day").alias("cell_date"),
            F.exp(F.col("region_effect") + F.col("fit.effect")).alias("estimate"),
        )
    )


def estimate_date_effects(lines: DataFrame) -> DataFrame:
    """Return one row per source with parallel arrays of `days`, their `effects` and their connected `components`."""
    positive_cells = F.filter("cells", lambda cell: cell["value"] > 0)
    positive_series = (
        with_columns_evaluated_once(lines, positive=positive_cells)
        .select("source_id", "positive")
        .where(F.size("positive") > 0)
    )
    with scratch_store(lines.sparkSession, "date-effects") as store:
        jobs = (
            partial(func, positive_series, store)
            for func in (_solve_effects, _find_connected_components)
        )
        effects, components = run_concurrently(lines.sparkSession, *jobs)
        date_struct = F.struct(
            "day", "effect", F.coalesce("component", "day").alias("component")
        )
        source_dates = (
            effects.join(components, ["source_id", "day"], "left")
            .groupBy("source_id")
            .agg(F.collect_list(date_struct))
        )
        source_arrays = source_dates.toDF("source_id", "dates").select(
            "source_id", "dates.day", "dates.effect", "dates.component"
        )
        return materialise(
            source_arrays.toDF("source_id", "days", "effects", "components"),
            "date-effects",
        )


def _find_connected_components(lines: DataFrame, store: Store) -> DataFrame:
    """Map each source's dates to the earliest date in their connected component, omitting that date itself."""
    with_first_day = with_columns_evaluated_once(
        lines, first=F.array_min("positive.day")
    )
    edges = with_first_day.select(
        "source_id", "first", F.explode("positive.day").alias("day")
    )
    nodes = (
        F.struct("source_id", F.col(endpoint).alias("day")).alias(endpoint)
        for endpoint in ("first", "day")
    )
    components = connected_components(store(edges.distinct()).select(*nodes), store)
    return components.select("node.*", F.col("component.day").alias("component"))


def _solve_effects(lines: DataFrame, store: Store) -> DataFrame:
    """Solve for the `effect` per source and `day` by conjugate gradients, preconditioned with per-date cell counts."""
    log_values = F.transform("positive.value", lambda value: F.log(value))
    per_date = (
        with_columns_evaluated_once(lines, mean=_total(log_values) / F.size("positive"))
        .select("source_id", "mean", F.inline("positive"))
        .groupBy("source_id", "day")
        .agg(
            F.count("*").alias("counts"),
            F.sum(F.log("value") - F.col("mean")).alias("residual"),
        )
    )
    initial_state = _collect_arrays_by_source(per_date).withColumns(
        {
            "effect": F.transform("day", lambda _: F.lit(0.0)),
            "heading": _mean_residuals(),
        }
    )
    state = store(
        initial_state.withColumn("error", _dot("residual", _mean_residuals()))
    )
    solutions = []
    date_indices = F.transform(
        "positive.day", lambda day: index_in_sorted(F.col("day"), day)
    )
    indexed_series = store(
        lines.join(state, "source_id").select("source_id", date_indices.alias("places"))
    )
    has_converged = F.col("error") <= TOLERANCE**2 * _total(F.col("counts"))
    while True:
        solutions.append(
            state.where(has_converged).select(
                "source_id", F.inline(F.arrays_zip("day", "effect"))
            )
        )
        if (state := state.where(~has_converged)).isEmpty():
            return reduce(DataFrame.unionByName, solutions)
        state = store(_conjugate_gradient_step(state, indexed_series))


def _conjugate_gradient_step(state: DataFrame, lines: DataFrame) -> DataFrame:
    """Update the effects by the optimal step along the search direction (`heading`), then compute the next direction."""
    region_mean = _total(
        F.transform("places", lambda index: F.get("heading", index))
    ) / F.size("places")
    absorbed = (
        with_columns_evaluated_once(
            lines.join(state.select("source_id", "heading"), "source_id"),
            mean=region_mean,
        )
        .select("source_id", F.explode("places").alias("place"), "mean")
        .groupBy("source_id", "place")
        .agg(F.sum("mean").alias("absorbed"))
    )
    # Matrix-vector product: the step's full impact on each date's residual, minus what the region effects absorb.
    matvec = _add_scaled(
        F.zip_with("counts", "heading", lambda count, direction: count * direction),
        F.lit(-1),
        "absorbed",
    )
    next_state = with_columns_evaluated_once(
        state.join(_collect_arrays_by_source(absorbed), "source_id"), change=matvec
    )
    step_size = F.col("length")
    next_state = with_columns_evaluated_once(
        next_state, length=F.col("error") / _dot("heading", "change")
    ).withColumns(
        {
            "effect": _add_scaled("effect", step_size, "heading"),
            "residual": _add_scaled("residual", -step_size, "change"),
        }
    )
    next_state = with_columns_evaluated_once(
        next_state, remaining=_dot("residual", _mean_residuals())
    )
    next_direction = _add_scaled(
        _mean_residuals(), F.col("remaining") / F.col("error"), "heading"
    )
    return next_state.withColumns(
        {"heading": next_direction, "error": F.col("remaining")}
    ).select(*state.columns)


def _collect_arrays_by_source(per_date: DataFrame) -> DataFrame:
    """Collect non-key columns into arrays per source, sorted by the first. Array size is bounded by the date range."""
    value_cols = per_date.drop("source_id").columns
    collected = per_date.groupBy("source_id").agg(
        F.sort_array(F.collect_list(F.struct(*value_cols))).alias("dates")
    )
    return collected.select("source_id", *(f"dates.{name}" for name in value_cols))


def _mean_residuals() -> Column:
    return F.zip_with("residual", "counts", lambda residual, count: residual / count)


def _add_scaled(left: Column | str, factor: Column, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x + factor * y)


def _dot(left: Column | str, right: Column | str) -> Column:
    return _total(F.zip_with(left, right, lambda x, y: x * y))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
