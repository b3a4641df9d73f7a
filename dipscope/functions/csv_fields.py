"""Strict CSV field parsing. Spark's reader tolerates stray quotes and loose number formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

# A single-line RFC 4180 field: either fully quoted with inner quotes doubled, or without quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"([^"\r\n]*+(?:""[^"\r\n]*+)*+)"|([^",\r\n]*+))'

_TYPE_PATTERNS = {
    DateType: r"\A[0-9]{4}(?<!0000)-[0-9]{2}-[0-9]{2}\z",
    LongType: r"\A-?[0-9]+\z",
    DecimalType: r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null if it has malformed quoting, a CR or an LF."""
    needs_parsing = line.contains('"') | line.contains("\r") | line.contains("\n")
    terminated = F.concat(line, F.lit(","))
    # A valid line contains no LF, so LF is safe to use as a temporary field delimiter.
    delimited = F.replace(
        F.regexp_replace(terminated, f"{_FIELD_PATTERN},", "\n$1$2"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(~needs_parsing, F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        F.split(F.substr(delimited, F.lit(2)), "\n"),
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``; return null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(_TYPE_PATTERNS.get(type(data_type), "")), text.try_cast(data_type)
    )
