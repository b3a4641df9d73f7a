"""Column expressions for Markdown table rows, so large tables can be rendered in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField


def escape_table_cell(text: Column) -> Column:
    """Escape pipes and replace line breaks with spaces so the text stays in one table cell."""
    return F.translate(F.replace(text, F.lit("|"), F.lit("\\|")), "\r\n", "  ")


def cell(field: StructField) -> Column:
    """Format a column as cell text: fractional types with two fixed decimals, nulls as empty."""
    value = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        value = value.cast("decimal(38,2)")
    return F.coalesce(escape_table_cell(value.cast("string")), F.lit(""))


def table_row(fields: Sequence[StructField]) -> Column:
    """Render the given columns as a Markdown table row."""
    return F.concat(F.lit("| "), F.concat_ws(" | ", *map(cell, fields)), F.lit(" |"))


def table_header(column_names: Sequence[str]) -> list[str]:
    """Return the header and separator rows of a Markdown table."""
    return [
        f"| {' | '.join(cells)} |"
        for cells in (column_names, ["---"] * len(column_names))
    ]
