"""A per-group majority-class baseline to compare models against."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from purser.operators.lookup import LookupTable
from purser.operators.survival import survival_rate, tally
from purser.workspace import materialize

BASELINE_GROUPING = ("pclass", "sex")


def predict_by_group(
    passengers: DataFrame,
    labelled_df: DataFrame,
    keys: Sequence[str] = BASELINE_GROUPING,
) -> DataFrame:
    """Add the ``survival_rate`` and ``majority`` label of each passenger's group.

    Falls back to the overall rate for null keys and for groups with no known outcome.
    """
    group_stats_df = materialize(tally(labelled_df, keys))
    overall_rate = group_stats_df.agg(
        try_divide(F.sum("label_sum"), F.sum("label_count"))
    ).first()[0]
    rate = coalesce("survival_rate", lit(overall_rate))
    return (
        LookupTable(group_stats_df.select(*keys, survival_rate()), keys)
        .join(passengers)
        .withColumns(
            {"survival_rate": rate, "majority": when(rate > 0.5, 1).otherwise(0)}
        )
    )
