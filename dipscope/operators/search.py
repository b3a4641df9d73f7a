"""Search combinations of dimensions for the slices that explain a revenue loss.

Both searches scan the sales once, aggregate revenue to the finest grain (one cell per
combination of dimension values), and iterate on those cells.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from dipscope.functions.change import drop_exceeds_threshold
from dipscope.functions.money import money_sum, rounded_quotient
from dipscope.functions.predicates import matches_values
from dipscope.operators.comparison import (
    FIRST_TWO_WEEKS,
    Periods,
    period_totals,
    period_columns,
    revenue_sum_exprs,
)
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import ALERT_THRESHOLD_PCT
from dipscope.sources.literals import literal_frame

DIMENSIONS = ("region", "category", "store_id", "product_name", "shift")


def group_by_slices(
    cells: DataFrame, dimensions: Sequence[str], max_fixed: int
) -> GroupedData:
    """Group cells by every combination of up to ``max_fixed`` dimensions, with the rest null.

    ``fixed`` is the number of grouping dimensions. A cell with a null dimension is excluded from
    slices that group by that dimension. Each combination is encoded as a bitmask, which generates
    far less code than grouping sets.
    """
    masks = [
        mask for mask in range(1, 2 ** len(dimensions)) if mask.bit_count() <= max_fixed
    ]
    is_fixed_exprs = {
        name: f"(_mask & {1 << i}) > 0" for i, name in enumerate(dimensions)
    }
    return (
        cells.selectExpr("*", f"explode(array({', '.join(map(str, masks))})) AS _mask")
        .where(
            " AND ".join(
                f"NOT ({expr} AND `{name}` IS NULL)"
                for name, expr in is_fixed_exprs.items()
            )
        )
        .groupBy(
            F.bit_count("_mask").alias("fixed"),
            *[
                F.expr(f"if({expr}, `{name}`, NULL)").alias(name)
                for name, expr in is_fixed_exprs.items()
            ],
        )
    )


def auto_drill_path(
    sales: DataFrame,
    root: str = "region",
    dimensions: Sequence[str] = DIMENSIONS[1:],
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Greedily drill down from each ``root`` value into the member with the largest excess loss.

    A member's ``excess_loss`` is its expected revenue at the slice's rate of change, minus its
    actual revenue. Ties are broken by dimension order, then by smallest value. Each step processes
    all roots at once. A dimension that is already fixed has no excess, so it is not selected again.
    """
    period_sales = sales.where(periods.either())
    cells = checkpoint(
        period_totals(period_sales, [root, *dimensions], periods=periods)
    )
    slice_aliases = {"w1_revenue": "w1_slice", "w2_revenue": "w2_slice"}
    root_totals = (
        cells.groupBy(root).agg(*revenue_sum_exprs()).withColumnsRenamed(slice_aliases)
    )
    slice_cells = lookup_join(cells, root_totals, [root])
    dimension_values, steps = F.array(*dimensions), []
    for step in range(1, len(dimensions) + 1):
        selected = checkpoint_with_metrics(
            _find_max_excess_loss_members(
                slice_cells, root, dimensions
            ).withColumnsRenamed(slice_aliases)
        )
        steps.append(selected.frame.withColumn("step", F.lit(step).cast("bigint")))
        if selected.rows == 0:
            break
        slice_cells = (
            lookup_join(slice_cells.select(*cells.columns), selected, [root])
            .where(dimension_values[F.col("dimension")] == F.col("value"))
            .select(*slice_cells.columns)
        )
    return reduce(DataFrame.union, steps).select(
        root,
        "step",
        F.lit(list(dimensions))[F.col("dimension")].alias("column_name"),
        "value",
        "excess_loss",
        *[
            F.col(slice_col).alias(revenue_col)
            for revenue_col, slice_col in slice_aliases.items()
        ],
    )


def explain_away_losses(
    sales: DataFrame,
    max_slices: int = 10,
    max_fixed: int = 3,
    threshold: float = ALERT_THRESHOLD_PCT,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Greedily select up to ``max_slices`` disjoint slices by largest loss in the remaining rows.

    A slice fixes at most ``max_fixed`` dimensions, with the rest null, and its drop must exceed
    the threshold. Ties are broken by fewest fixed dimensions, then by smallest values.
    """
    cells = checkpoint(
        period_totals(sales.where(periods.either()), DIMENSIONS, periods=periods)
    )
    search = _SliceSearch(cells, max_fixed, threshold)
    results = []
    while len(results) < max_slices and (worst_slice := search.greatest_loser()):
        results.append((len(results) + 1, *worst_slice))
        search.remove(worst_slice)
    schema = [
        "round_no bigint",
        *[f"{name} string" for name in DIMENSIONS],
        *[f"{name} decimal(38,2)" for name in ("w1_revenue", "w2_revenue", "loss")],
    ]
    return literal_frame(sales.sparkSession, results, ", ".join(schema))


class _SliceSearch:
    """Exact search for the slice with the largest loss, pruning stores by upper bound.

    The loss of a single-store slice is bounded by the total loss of that store's declining cells.
    Stores whose bound (``ceiling``) is below a cutoff are rolled up under a null ``store_id``, so
    their cell count does not grow with the number of stores. If the best slice reaches the cutoff,
    it is the global optimum; otherwise the cutoff is lowered below its loss and the search rerun.
    """

    def __init__(self, cells: DataFrame, max_fixed: int, threshold: float) -> None:
        baseline, current = period_columns()
        upper_bound = money_sum(F.greatest(baseline - current, F.lit(0))).alias(
            "ceiling"
        )
        store_bounds = checkpoint_with_metrics(
            cells.groupBy("store_id").agg(upper_bound), top=F.max("ceiling")
        )
        self._cells = cells
        self._ceilings = store_bounds.frame
        self._max_fixed = max_fixed
        self._threshold = threshold
        self._set_bar(store_bounds.metrics["top"] or Decimal(0))

    def greatest_loser(self) -> Row | None:
        """Return the qualifying slice with the largest loss among the remaining cells, if any."""
        candidate = self._best_in_pool()
        loss = candidate["loss"] if candidate else Decimal(0)
        if loss >= self._bar:
            return candidate
        # Use half the loss so the cutoff can also cover later slices, which tend to lose less.
        self._set_bar(loss / 2)
        return self._best_in_pool()

    def remove(self, slice_row: Row) -> None:
        """Exclude a slice's cells from all subsequent searches."""
        not_in_slice = ~matches_values(
            {
                name: slice_row[name]
                for name in DIMENSIONS
                if slice_row[name] is not None
            }
        )
        self._cells, self._pool = self._cells.where(not_in_slice), self._pool.where(
            not_in_slice
        )

    def _set_bar(self, cutoff: Decimal) -> None:
        candidate_stores = self._ceilings.where(F.col("ceiling") >= cutoff)
        masked_cells = lookup_join(
            self._cells, candidate_stores, ["store_id"], "left"
        ).withColumn("store_id", F.when(F.isnotnull("ceiling"), F.col("store_id")))
        self._bar, self._pool = cutoff, checkpoint(
            masked_cells.groupBy(*DIMENSIONS).agg(*revenue_sum_exprs())
        )

    def _best_in_pool(self) -> Row | None:
        baseline, current = period_columns()
        return (
            group_by_slices(self._pool, DIMENSIONS, self._max_fixed)
            .agg(*revenue_sum_exprs())
            .where(drop_exceeds_threshold(baseline, current, self._threshold))
            .withColumn("loss", baseline - current)
            .orderBy(F.desc("loss"), "fixed", *DIMENSIONS)
            .drop("fixed")
            .first()
        )


def _find_max_excess_loss_members(
    cells: DataFrame, root: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return each root's member with the largest positive excess loss relative to its slice."""
    (baseline, current), (slice_baseline, slice_current) = (
        period_columns(),
        period_columns("slice"),
    )
    members = (
        cells.where(slice_baseline > 0)
        .select("*", F.posexplode(F.array(*dimensions)).alias("dimension", "value"))
        .groupBy(root, slice_baseline, slice_current, "dimension", "value")
        .agg(*revenue_sum_exprs())
    )
    excess_loss = rounded_quotient(
        baseline * slice_current - current * slice_baseline, slice_baseline
    )
    output_columns = ["dimension", "value", "excess_loss", "w1_revenue", "w2_revenue"]
    return (
        members.withColumn("excess_loss", excess_loss)
        .groupBy(root)
        .agg(F.min(F.struct(-F.col("excess_loss"), *output_columns)).alias("best"))
        .select(root, *[f"best.{name}" for name in output_columns])
        .where(F.col("excess_loss") > 0)
    )
