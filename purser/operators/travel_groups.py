"""Travel groups: connected components of passengers linked by a shared ticket or family."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from purser.operators.components import find_component_roots
from purser.operators.features import has_label
from purser.operators.lookup import LookupTable
from purser.shuffles import narrow_shuffles
from purser.workspace import checkpoint


def build_travel_groups(passengers: DataFrame) -> DataFrame:
    """Return each passenger's group id, group size and the survival rate of the other members.

    The group id is its smallest passenger id. Passengers are linked if they share a ticket, or if
    both have relatives aboard and the same surname, class and port; null and empty values never
    match. Each passenger links only to the smallest id with that ticket or family key, so a large
    booking produces one edge per member rather than one per pair.
    """
    with narrow_shuffles(passengers.sparkSession, passengers.count()):
        members = _assign_group_ids(passengers)
        group_stats = checkpoint(
            members.groupBy("group_id").agg(
                count("*").alias("group_size"),
                count("outcome").alias("labelled"),
                F.sum("outcome").alias("survivors"),
            )
        )
    labelled_others = col("labelled") - col("outcome").isNotNull().cast("int")
    others_survival_rate = try_divide(
        col("survivors") - zeroifnull("outcome"), labelled_others
    )
    return (
        LookupTable(group_stats, ["group_id"])
        .join(members)
        .select(
            "passenger_id",
            "group_id",
            "group_size",
            labelled_others.alias("labelled_others"),
            others_survival_rate.alias("others_survival_rate"),
        )
    )


def _assign_group_ids(passengers: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame with each passenger's ``outcome`` and ``group_id``."""
    full_name = col("full_name")
    num_relatives = col("sibsp").cast("long") + col("parch")
    surname = when(full_name.contains(","), substring_index(full_name, ",", 1))
    has_family = (num_relatives > 0) & (surname != "") & (col("embarked") != "")
    # Surname and class never contain the comma delimiter. A null class makes the whole key null.
    family_key = concat(
        lit("family,"), surname, lit(","), "pclass", lit(","), "embarked"
    )
    ticket_key = when(col("ticket") != "", concat(lit("ticket,"), "ticket"))
    link_keys = checkpoint(
        passengers.select(
            "passenger_id",
            explode(array(ticket_key, when(has_family, family_key))).alias("tie"),
        ).dropna()
    )
    shared_keys = checkpoint(
        link_keys.groupBy("tie")
        .agg(F.min("passenger_id").alias("first"), F.max("passenger_id").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    roots = find_component_roots(
        LookupTable(shared_keys, ["tie"]).join(link_keys, "inner").drop("tie")
    )
    return checkpoint(
        passengers.groupBy("passenger_id")
        .agg(F.max(when(has_label(), col("survived"))).alias("outcome"))
        .join(roots.withColumnRenamed("node", "passenger_id"), "passenger_id", "left")
        .select(
            "passenger_id",
            "outcome",
            coalesce("root", "passenger_id").alias("group_id"),
        )
    )
