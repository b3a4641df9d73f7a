"""Learn a short, interpretable rule list that separates falling sales from stable sales.

A series is one store's sales of one product in one shift. It is falling if its revenue drop
exceeds the alert threshold. Rules are learnt by sequential covering: select the conjunction whose
share of falling series has the highest z-score, remove the series it covers, and repeat. A
quarter of the stores are held out to check that each rule generalises to unseen stores.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dipscope.functions.change import drop_exceeds_threshold
from dipscope.functions.draws import uniform
from dipscope.functions.money import sum_or_zero
from dipscope.functions.predicates import matches_values
from dipscope.operators.comparison import (
    FIRST_TWO_WEEKS,
    REVENUE_AND_UNITS,
    Periods,
    pct_change,
    period_totals,
    period_columns,
    revenue_sum_exprs,
)
from dipscope.operators.search import group_by_slices
from dipscope.scale.pinning import checkpoint_with_metrics
from dipscope.schema import ALERT_THRESHOLD_PCT

ATTRIBUTES = ("region", "category", "product_name", "shift", "price_band")

_HELD_OUT_SHARE = 0.25


def drop_rule_discovery(
    sales: DataFrame,
    *,
    max_rules: int = 6,
    max_conditions: int = 3,
    min_z_score: float = 3.5,
    threshold: float = ALERT_THRESHOLD_PCT,
    seed: int = 42,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Return an ordered rule list ending in ``otherwise``; a series counts under its first match.

    A rule must raise the falling share by at least ``min_z_score`` standard errors. Each row
    contains the rule as text and as columns, its series count and falling share for the training
    and held-out stores, and the total revenue of its series.
    """
    cells = checkpoint_with_metrics(
        _cells(sales, threshold, seed, periods),
        series=F.sum("series"),
        falling=F.sum("falling"),
    )
    uncovered, rules = cells.frame, []
    series_count = cells.metrics["series"] or 0
    falling_count = cells.metrics["falling"] or 0
    while len(rules) < max_rules and 0 < falling_count < series_count:
        best = _find_best_rule(uncovered, falling_count / series_count, max_conditions)
        if best["z_score"] < min_z_score:
            break
        rules.append(
            {name: best[name] for name in ATTRIBUTES if best[name] is not None}
        )
        uncovered = uncovered.where(~matches_values(rules[-1]))
        series_count = series_count - best["series"]
        falling_count = falling_count - best["falling"]
    return _build_rule_table(cells.frame, [*rules, {}])


def _cells(
    sales: DataFrame, threshold: float, seed: int, periods: Periods
) -> DataFrame:
    """Count series per attribute combination; the output does not grow with the store count."""
    keys = ["store_id", *ATTRIBUTES[:-1]]
    series = period_totals(
        sales.where(periods.either()), keys, REVENUE_AND_UNITS, periods
    )
    baseline, current = period_columns()
    is_falling = drop_exceeds_threshold(baseline, current, threshold)
    is_held_out = uniform(["store_id"], seed, "held out") < _HELD_OUT_SHARE
    return (
        series.where((baseline > 0) & (F.col("w1_units") > 0))
        .withColumn("price_band", _price_band(baseline / F.col("w1_units")))
        .groupBy(*ATTRIBUTES)
        .agg(
            F.count_if(~is_held_out).alias("series"),
            F.count_if(~is_held_out & is_falling).alias("falling"),
            F.count_if(is_held_out).alias("held_out_series"),
            F.count_if(is_held_out & is_falling).alias("held_out_falling"),
            *revenue_sum_exprs(),
        )
    )


def _price_band(price: Column) -> Column:
    """Bucket prices into power-of-two bands, such as ``2.00 to 4.00``.

    The bands work for any currency and require no fitting.
    """
    lower = F.pow(2.0, F.floor(F.log2(price)))
    return F.format_string("%.2f to %.2f", lower, lower * 2)


def _find_best_rule(cells: DataFrame, base_rate: float, max_conditions: int) -> Row:
    """Return the conjunction with the highest binomial z-score, preferring the shortest on ties."""
    expected = F.col("series") * base_rate
    z_score = (F.col("falling") - expected) / F.sqrt(expected * (1 - base_rate))
    return (
        group_by_slices(cells.where(F.col("series") > 0), ATTRIBUTES, max_conditions)
        .agg(F.sum("series").alias("series"), F.sum("falling").alias("falling"))
        .withColumn("z_score", z_score)
        .orderBy(F.desc("z_score"), "fixed", *ATTRIBUTES)
        .first()
    )


def _build_rule_table(cells: DataFrame, rules: list[dict[str, str]]) -> DataFrame:
    def build_rule_struct(rule_no: int, rule: dict[str, str]) -> Column:
        description = " and ".join(
            f"{name} is {value!r}" for name, value in rule.items()
        )
        return F.struct(
            F.lit(rule_no).cast("bigint").alias("rule_no"),
            F.lit(description or "otherwise").alias("rule"),
            *[F.lit(rule.get(name)).cast("string").alias(name) for name in ATTRIBUTES],
        )

    def build_metric_exprs(prefix: str) -> list[Column]:
        series_count = sum_or_zero(f"{prefix}series")
        falling_count = F.sum(f"{prefix}falling")
        share = F.try_divide(falling_count, series_count).alias(
            f"{prefix}falling_share"
        )
        return [series_count.alias(f"{prefix}series"), share]

    first_match = F.coalesce(
        *[
            F.when(matches_values(rule), build_rule_struct(rule_no, rule))
            for rule_no, rule in enumerate(rules, 1)
        ]
    )
    totals = cells.groupBy(first_match.alias("match")).agg(
        *build_metric_exprs(""), *build_metric_exprs("held_out_"), *revenue_sum_exprs()
    )
    return pct_change(totals.select("match.*", *totals.columns[1:])).orderBy("rule_no")
