"""Name normalization, so formatting variants of the same name compare equal."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFKC, then collapse and trim whitespace.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct
    names rather than to every sales row.
    """

    @F.pandas_udf("string")
    def normalize_unicode(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower()

    return F.trim(F.regexp_replace(normalize_unicode(name), "[ \t\r\n]+", " "))


def quoted(column_name: str) -> str:
    """Quote a column name so ``select`` treats any dots and backticks literally."""
    return "`" + column_name.replace("`", "``") + "`"
