"""The whole investigation in two scans: find the worst segment, then drill into it."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.operators import comparison
from dipscope.operators.comparison import FIRST_TWO_WEEKS, REVENUE_AND_UNITS, Periods
from dipscope.operators.drilldown import (
    explode_drill_levels,
    member_changes,
    segment_filter,
    segment_semi_join,
)
from dipscope.scale.pinning import checkpoint_with_metrics
from dipscope.schema import ALERT_THRESHOLD_PCT, DRILL_LEVELS, SEGMENT
from dipscope.sources.literals import literal_frame


@dataclass(frozen=True)
class Analysis:
    """What the two scans found. No result derived from it reads the sales again.

    Attributes:
        records: the number of sales rows analysed.
        totals: revenue, units and row count per period and segment.
        worst: the compared row of the worst segment; no row for an empty table.
        members: the compared stores and products of that segment.
        periods: the periods that were compared.
        absent_periods: those of the two that label no row, which usually means a wrong label.
    """

    records: int
    totals: DataFrame
    worst: DataFrame
    members: DataFrame
    periods: Periods
    absent_periods: list[str | int]

    @cached_property
    def results(self) -> dict[str, DataFrame]:
        """The six named result tables. The ranking and the drill-downs come worst first."""
        return {
            "overall_kpi": self._overall_kpi(),
            "weekly_summary": comparison.weekly_summary(
                self.totals, periods=self.periods
            ),
            "wow_change": comparison.wow_change(self.totals, periods=self.periods),
            "anomaly_segment": self.worst.select(*SEGMENT, "revenue_pct_change"),
            "store_drilldown": self._drilldown("store"),
            "product_drilldown": self._drilldown("product"),
        }

    def overall_change(self) -> DataFrame:
        """One row: the change in revenue and units of the whole table."""
        return comparison.overall_change(self.totals, self.periods)

    def by_level(self) -> DataFrame:
        """The overall change, the worst segment and its members, stacked into one table."""
        overall = self.overall_change().where(F.lit(self.records > 0))
        stacked = self.members
        for level, rows in (("segment", self.worst), ("overall", overall)):
            labelled = rows.withColumn("level", F.lit(level))
            stacked = stacked.unionByName(labelled, allowMissingColumns=True)
        depth = F.array_position(
            F.lit(["overall", "segment", *DRILL_LEVELS]), F.col("level")
        )
        return stacked.select("level", *SEGMENT, "member", *overall.columns).orderBy(
            depth, *comparison.change_sort_keys(["member"])
        )

    def _overall_kpi(self) -> DataFrame:
        by_period = self.totals.groupBy(self.periods.column).agg(
            money_sum("revenue").alias("total_revenue"),
            F.sum("units_sold").alias("total_units"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        return by_period.orderBy(self.periods.column)

    def _drilldown(self, level: str) -> DataFrame:
        key = DRILL_LEVELS[level]
        members = self.members.where(F.col("level") == level).drop(*SEGMENT, "level")
        return comparison.order_results(members.withColumnRenamed("member", key), [key])


def analyze(sales: DataFrame, periods: Periods = FIRST_TWO_WEEKS) -> Analysis:
    """Find the segment with the lowest revenue change, and compare its stores and products.

    The worst segment's row is fetched so that the second scan filters on literal values, which
    lets a table stored by segment skip nearly all of its data.
    """
    totals = checkpoint_with_metrics(
        comparison.overall_kpi(sales, [periods.column, *SEGMENT]).withColumnsRenamed(
            {"total_revenue": "revenue", "total_units": "units_sold"}
        ),
        records=F.sum("transaction_count"),
        present=F.collect_set(F.when(periods.either(), F.col(periods.column))),
    )
    present = totals.metrics["present"]
    segments = comparison.compare(totals.gathered, SEGMENT, REVENUE_AND_UNITS, periods)
    worst = comparison.order_results(segments).take(1)
    inside = (
        segment_filter(sales, {key: worst[0][key] for key in SEGMENT})
        if worst
        else sales.limit(0)
    )
    return Analysis(
        records=totals.metrics["records"] or 0,
        totals=totals.gathered,
        worst=literal_frame(sales.sparkSession, worst, segments.schema),
        members=checkpoint_with_metrics(
            member_changes(inside, SEGMENT, REVENUE_AND_UNITS, periods)
        ).gathered,
        periods=periods,
        absent_periods=[label for label in periods.labels if label not in present],
    )


def summarize_flagged_segments(
    sales: DataFrame, periods: Periods, threshold: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Row count and revenue change overall, per segment, and per member of each flagged segment."""
    names = ("w1_revenue", "w2_revenue")
    rows = sales.withColumn("row_count", F.lit(1)).withColumns(
        {
            name: F.when(F.col(periods.column) == label, F.col("revenue"))
            for name, label in zip(names, periods.labels)
        }
    )

    def totals(figures: DataFrame, *keys: Column | str) -> DataFrame:
        sums = [F.sum("row_count").alias("row_count"), *comparison.revenue_sum_exprs()]
        return comparison.pct_change(figures.groupBy(*keys).agg(*sums))

    segments = checkpoint_with_metrics(
        totals(rows, F.lit("segment").alias("level"), *SEGMENT)
    ).gathered
    flagged = comparison.flag_anomalies(segments, threshold).where("is_anomaly")
    levels = totals(
        explode_drill_levels(segment_semi_join(rows, flagged)),
        "level",
        *SEGMENT,
        "member"
    )
    for coarser in (segments, totals(segments, F.lit("overall").alias("level"))):
        levels = levels.unionByName(coarser, allowMissingColumns=True)
    return levels
