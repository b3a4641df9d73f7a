"""Held-out error metrics and deterministic partitioning for reproducible MLlib training."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.scale.pinning import CheckpointedFrame

_log = logging.getLogger(__name__)

_TRAINING_ROWS_PER_TASK = 100_000


def report_errors(
    scored: DataFrame, actual_col: str, prediction_cols: Sequence[str]
) -> dict[str, float]:
    """Log and return the mean absolute error of each prediction column."""
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col(actual_col)).cast("double")).alias(name)
        for name in prediction_cols
    ]
    metrics = scored.agg(*mae_exprs).first().asDict()
    _log.info("held-out mean absolute error against %s: %s", actual_col, metrics)
    return metrics


def repartition_deterministically(
    checkpointed: CheckpointedFrame, *keys: str
) -> DataFrame:
    """Repartition and sort by a unique key, because MLlib seeds its sampling per partition."""
    num_partitions = max(math.ceil(checkpointed.rows / _TRAINING_ROWS_PER_TASK), 1)
    return checkpointed.frame.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
