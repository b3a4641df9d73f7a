"""Generate the executive report as a single Markdown file derived entirely from the data."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dipscope.functions.change import change_ratio
from dipscope.operators.analysis import Analysis
from dipscope.operators.comparison import (
    Periods,
    drop_rank,
    flag_anomalies,
    period_columns,
)
from dipscope.operators.verdicts import VERDICT_MEANINGS, drop_spread, findings
from dipscope.schema import ALERT_THRESHOLD_PCT, DRILL_LEVELS, SEGMENT
from dipscope.sources.exports import Document, Section, write_markdown

_log = logging.getLogger(__name__)

_NEXT_STEPS = {
    "no_anomaly": "Nothing needs to be done.",
    "segment_wide": "Look at what its stores share: deliveries, prices and promotions.",
    "store_specific": "Ask the first stores listed above about closures and missing reports.",
    "product_specific": "Check stock, recalls and prices of the first products listed above.",
    "mixed": "Start with the first products listed above, in the first stores listed.",
}
_NO_SALES_MESSAGE = "There are no sales to analyse."


def write_drop_report(
    analysis: Analysis,
    path: str,
    source: str,
    *,
    threshold: float = ALERT_THRESHOLD_PCT,
    written_at: datetime | None = None,
) -> Document:
    """Write the revenue drop report to ``path``, replacing any existing one only on completion."""
    results = analysis.results
    periods = analysis.periods
    flags = flag_anomalies(results["wow_change"], threshold)
    counts = flags.agg(F.struct(F.count("*"), F.count_if("is_anomaly")))
    levels = drop_spread(analysis.members, threshold).agg(F.collect_list(F.struct("*")))
    subqueries = {"counts": counts.scalar(), "levels": levels.scalar()}
    finding = findings(analysis, threshold).withColumns(subqueries).first()
    n_segments, n_flagged = finding["counts"] if finding else (0, 0)
    spread_by_level = (
        {row["level"]: row for row in finding["levels"]} if finding else {}
    )
    introductions = {
        "overall_kpi": f"{periods.current} is compared with {periods.baseline}.",
        "wow_change": f"Segments below {threshold:g}%: {n_flagged:,} of {n_segments:,}.",
        "store_drilldown": _describe_spread(spread_by_level.get("store"), threshold),
        "product_drilldown": _describe_spread(
            spread_by_level.get("product"), threshold
        ),
    }
    timestamp = written_at or datetime.now(timezone.utc)
    blocks: list[str | Section] = [
        "# Revenue drop report",
        f"- Written: {timestamp.isoformat(sep=' ', timespec='seconds')}\n"
        f"- Source: {_to_single_line(source)}\n"
        f"- Records analysed: {analysis.records:,}",
        "## Summary",
        _to_single_line(finding["headline"]) if finding else _NO_SALES_MESSAGE,
    ]
    for label in analysis.absent_periods:
        warning = f"No sales are labelled {label!r}, so the changes in this report may mislead."
        _log.warning(warning)
        blocks.append(f"**Caution:** {warning}")
    change = change_ratio(*period_columns())
    for name, heading, order in (
        ("overall_kpi", "## Overall totals", [periods.column]),
        ("wow_change", "## Segment ranking", [change, *SEGMENT]),
        ("store_drilldown", "## Stores", [change, "store_id"]),
        ("product_drilldown", "## Products", [change, "product_name"]),
    ):
        blocks += [
            heading,
            _to_single_line(introductions[name]),
            Section(name, results[name], order),
        ]
    blocks += ["## Conclusion", _format_conclusion(finding)]
    return write_markdown(analysis.totals.sparkSession, path, blocks)


def write_closing_report(
    levels: DataFrame, periods: Periods, path: str, source: str
) -> Document:
    """Write the weekly close report from the output of ``summarize_flagged_segments``.

    The report contains overall totals, the segment ranking and a drill-down per flagged segment.
    """

    def select_level(level: str, *keys: str) -> DataFrame:
        return levels.where(F.col("level") == level).select(*keys, *levels.columns[4:])

    change = change_ratio(*period_columns())
    blocks: list[str | Section] = [
        "# Weekly close",
        _to_single_line(
            f"{periods.current} is compared with {periods.baseline}, from {source}."
        ),
        "## Overall totals",
        Section("overall", select_level("overall"), ["row_count"]),
        "## Segment ranking",
        Section(
            "segment", drop_rank(select_level("segment", *SEGMENT)), [change, *SEGMENT]
        ),
    ]
    for level in DRILL_LEVELS:
        section = Section(
            level, select_level(level, *SEGMENT, "member"), [*SEGMENT, change, "member"]
        )
        blocks += [f"## {level.capitalize()}s of the flagged segments", section]
    return write_markdown(levels.sparkSession, path, blocks)


def _describe_spread(spread: Row | None, threshold: float) -> str:
    if spread is None:
        return _NO_SALES_MESSAGE
    text = (
        f"In {spread['region']} / {spread['category']}, {spread['members_down']:,} of "
        f"{spread['members_with_change']:,} {spread['level']}s with a baseline fell, and "
        f"{spread['members_breaching']:,} ended below {threshold:g}%."
    )
    if spread["members_with_change"]:
        min_change = spread["min_pct_change"]
        max_change = spread["max_pct_change"]
        text += f" Their changes run from {min_change:+.2f}% to {max_change:+.2f}%."
    return text


def _format_conclusion(finding: Row | None) -> str:
    if finding is None:
        return _NO_SALES_MESSAGE
    verdict = finding["verdict"]
    return _to_single_line(
        f"The weakest segment is {finding['region']} / {finding['category']}, and "
        f"{VERDICT_MEANINGS[verdict]}. {_NEXT_STEPS[verdict]}"
    )


def _to_single_line(text: str) -> str:
    """Replace line breaks with spaces so data values cannot inject a Markdown heading or table."""
    return text.replace("\r", " ").replace("\n", " ")
