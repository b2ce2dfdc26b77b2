"""Per-ticket statistics. Most tickets have one passenger, but block bookings cause heavy skew."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from purser.functions.arithmetic import sum_or_zero
from purser.operators.hot_keys import build_hot_key_predicate
from purser.operators.lookup import LookupTable
from purser.operators.statistics import exact_medians
from purser.operators.survival import outcome_aggregates, survival_rate
from purser.workspace import materialize


def build_booking_profiles(passengers: DataFrame) -> DataFrame:
    """Compute size, survival and exact median fare per booking over deduplicated passengers.

    Regular bookings need a single shuffle by ticket. Block bookings are hot keys, so they stay
    distributed across partitions.
    """
    ticketed_df = _filter_ticketed_passengers(passengers).select(
        "passenger_id", "ticket", "survived", "fare"
    )
    compute_profiles = partial(
        exact_medians, keys=["ticket"], column="fare", tallies=outcome_aggregates()
    )
    is_hot_key = build_hot_key_predicate(ticketed_df, ["ticket"])
    regular_df = ticketed_df if is_hot_key is None else ticketed_df.filter(~is_hot_key)
    profiles_df = compute_profiles(
        regular_df.repartition("ticket").distinct(), may_be_hot=False
    )
    if is_hot_key is not None:
        profiles_df = profiles_df.unionByName(
            compute_profiles(ticketed_df.filter(is_hot_key).distinct())
        )
    return profiles_df.select(
        "ticket",
        col("total").alias("passengers"),
        "survivors",
        survival_rate(),
        col("median").alias("median_fare"),
    )


def with_booking_statistics(passengers: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add each passenger's booking size, and the count and survival rate of labelled companions."""
    companions_df = (
        _filter_ticketed_passengers(labelled_df)
        .select("passenger_id", "ticket", "survived")
        .distinct()
    )
    unlabelled_df = _filter_ticketed_passengers(passengers).select(
        "ticket", lit(1).alias("unlabelled")
    )
    bookings_df = (
        companions_df.unionByName(unlabelled_df, allowMissingColumns=True)
        .groupBy("ticket")
        .agg(
            count("*").alias("booking_size"),
            (count("*") - sum_or_zero("unlabelled")).alias("train_companions"),
            avg("survived").alias("companion_survival_rate"),
        )
    )
    # Single-passenger bookings and bookings with no rows in `passengers` need no lookup entry.
    lookup_df = bookings_df.filter(
        col("booking_size") > greatest("train_companions", lit(1))
    )
    joined_df = LookupTable(materialize(lookup_df), ["ticket"]).join(passengers)
    return joined_df.fillna({"booking_size": 1, "train_companions": 0})


def fill_fares_by_ticket(passengers: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Impute null fares with the exact median of labelled rows on the same ticket.

    Falls back to the median of all labelled rows. ``fare_source`` records where each fare came
    from: 'given', 'ticket', 'overall' or 'none'.
    """
    missing_fare_df = passengers.filter(col("fare").isNull())
    ticket_lookup = LookupTable(
        materialize(
            _filter_ticketed_passengers(missing_fare_df).select("ticket").distinct()
        ),
        ["ticket"],
    )
    fares_df = labelled_df.select("ticket", "fare").filter(col("fare").isNotNull())
    ticket_medians_df = exact_medians(
        ticket_lookup.join(fares_df, "semi"), ["ticket"], "fare"
    ).drop("value_count")
    overall_median = exact_medians(fares_df, [], "fare").first().median
    fare_source = when(col("median").isNotNull(), "ticket").otherwise(
        "none" if overall_median is None else "overall"
    )
    imputed_df = (
        LookupTable(materialize(ticket_medians_df), ["ticket"])
        .join(missing_fare_df)
        .withColumns(
            {
                "fare": coalesce("median", lit(overall_median)),
                "fare_source": fare_source,
            }
        )
    )
    known_fare_df = passengers.filter(col("fare").isNotNull()).withColumn(
        "fare_source", lit("given")
    )
    return known_fare_df.unionByName(imputed_df.drop("median"))


def _filter_ticketed_passengers(passengers: DataFrame) -> DataFrame:
    """Keep passengers with a ticket; null or empty tickets do not identify a shared booking."""
    return passengers.filter(col("ticket") != "")
