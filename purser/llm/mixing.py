"""Sample sources to target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its quota among its children by weight,
capped at each subtree's capacity. Any excess is redistributed to siblings first, and to other
branches only once all siblings are at capacity.

Each leaf orders its documents by a different seeded hash per epoch and selects the prefix of the
concatenated epochs that comes closest to its quota. The text itself never goes through a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    create_map,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from purser.functions.arithmetic import integer_divide
from purser.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    build_document_key,
    row_as_struct,
)
from purser.operators.lookup import LookupTable
from purser.operators.running_totals import running_totals, running_totals_by_window
from purser.workspace import checkpoint

HIERARCHY_LEVELS = ["domain", "lang", "source"]
OTHER_DOMAIN = "other"

# Split the sampling hash range into 1,024 slices so that only one slice per leaf needs sorting.
_BITS_WITHIN_SLICE = 53


@dataclass(frozen=True)
class MixtureSettings:
    """Mixture weights and token budget. Weights are relative to sibling nodes and default to 1.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of the corpus's tokens. No
    document is sampled more than ``max_epochs`` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget_share: float = 1.0
    budget_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in HIERARCHY_LEVELS
            for weight in self._weights(level).values()
        ]
        if (
            min(*weights, self.budget_share, self.budget_tokens or 0, self.max_epochs)
            < 0
        ):
            raise ValueError(f"weights, budget and epochs must not be negative: {self}")

    def domain(self) -> Column:
        """Map each row's ``source`` to its domain."""
        return _lookup_or_default(
            self.domain_of_source, _coalesce_to_empty("source"), OTHER_DOMAIN
        ).alias("domain")

    def weight(self, level: str) -> Column:
        """Look up each row's weight at ``level``, one of ``HIERARCHY_LEVELS``."""
        return _lookup_or_default(self._weights(level), col(level), 1.0)

    def _weights(self, level: str) -> Mapping[str, float]:
        return getattr(self, f"{level}_weights")


class Mixture(NamedTuple):
    """The sampled rows, and each leaf's available ``tokens`` and allocated ``quota``."""

    rows: DataFrame
    quotas: DataFrame


def count_words() -> Column:
    """Count the words in ``text``; used as the default token count."""
    return zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")


def mix_sources(
    docs: DataFrame,
    settings: MixtureSettings,
    token_count: Column | None = None,
    epoch_column: str | None = "epoch",
) -> Mixture:
    """Return each row once per epoch it is sampled in, with the 0-based epoch in ``epoch_column``.

    ``token_count`` defaults to the word count; null and negative counts are treated as 0. Quotas
    sum to the budget unless it exceeds the corpus's capacity, and each leaf is within half a
    document of its quota. Nothing is sampled from zero-weight nodes or leaves without tokens.

    A null language or source is treated as an empty string. Duplicate rows all count and are sampled
    together as one document. Other columns are preserved; an existing ``epoch_column`` is replaced.
    """
    token_count = greatest(
        count_words() if token_count is None else token_count, lit(0)
    ).cast("long")
    leaf_keys = [
        settings.domain(),
        _coalesce_to_empty("lang"),
        _coalesce_to_empty("source"),
    ]
    doc_sizes = checkpoint(
        docs.select(*leaf_keys, *build_document_key(), token_count.alias("size"))
    )
    quotas = checkpoint(_compute_leaf_quotas(doc_sizes, settings))
    cutoffs = LookupTable(
        checkpoint(_plan_epoch_cutoffs(doc_sizes, quotas, settings)), HIERARCHY_LEVELS
    )
    n_copies = col("full_epochs") + (_sampling_hash(settings) <= col("last_draw")).cast(
        "int"
    )
    output_row = (
        col("row").withField(epoch_column, col("pos")) if epoch_column else col("row")
    )
    sampled_rows = (
        cutoffs.join(
            docs.select(row_as_struct(), *leaf_keys, *build_document_key()), "inner"
        )
        .select("row", posexplode(array_repeat(lit(0), n_copies.cast("int"))))
        .select(output_row.alias("row"))
    )
    return Mixture(sampled_rows.select("row.*"), quotas)


def _compute_leaf_quotas(doc_sizes: DataFrame, settings: MixtureSettings) -> DataFrame:
    leaves = checkpoint(
        doc_sizes.groupBy(*HIERARCHY_LEVELS).agg(F.sum("size").alias("tokens"))
    )
    budget = settings.budget_tokens
    if budget is None:
        budget = round(
            settings.budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    leaves = leaves.filter(
        least(col("tokens"), *map(settings.weight, HIERARCHY_LEVELS)) > 0
    )
    quotas = None
    for depth, level in enumerate(HIERARCHY_LEVELS):
        parent_keys = HIERARCHY_LEVELS[:depth]
        nodes = leaves.groupBy(*parent_keys, level).agg(F.sum("tokens").alias("tokens"))
        if quotas is None:
            nodes = nodes.withColumn("budget", lit(budget))
        else:
            nodes = nodes.join(
                quotas.select(*parent_keys, col("quota").alias("budget")), parent_keys
            )
        quotas = _allocate_child_quotas(nodes, parent_keys, level, settings)
    return quotas


def _allocate_child_quotas(
    nodes: DataFrame, parent_keys: list[str], level: str, settings: MixtureSettings
) -> DataFrame:
    """Split each parent's ``budget`` into an integer ``quota`` per child using water-filling.

    Children saturate in order of capacity per unit weight. For each child, assuming all earlier
    ones are saturated gives a candidate tokens-per-weight rate; the actual rate is the maximum.
    """
    partition_keys = [*parent_keys, "budget"]
    sort_keys = [col("capacity") / col("weight"), level]
    nodes = nodes.withColumns(
        {
            "capacity": col("tokens") * settings.max_epochs,
            "weight": settings.weight(level),
        }
    )
    remaining_budget = col("budget") - (col("capacity_so_far") - col("capacity"))
    remaining_weight = col("weight_in_group") - col("weight_so_far") + col("weight")
    tokens_per_weight = F.max(remaining_budget / remaining_weight).over(
        Window.partitionBy(*partition_keys)
    )
    shares = running_totals_by_window(
        nodes, partition_keys, sort_keys, ["capacity", "weight"]
    ).withColumn("share", least(col("capacity"), tokens_per_weight * col("weight")))
    # Round the running total rather than each share to keep the sum exact.
    sibling_window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    rounded_total = F.round(F.sum("share").over(sibling_window)).cast("long")
    quota = col("rounded") - lag("rounded", default=0).over(sibling_window)
    shares = shares.withColumn("rounded", rounded_total)
    return shares.select(*parent_keys, level, "tokens", quota.alias("quota"))


def _plan_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, settings: MixtureSettings
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and its partial epoch's hash cutoff, ``last_draw``."""
    epochs = quotas.select(
        *HIERARCHY_LEVELS,
        integer_divide(col("quota"), col("tokens")).alias("full_epochs"),
        (col("quota") % col("tokens")).alias("wanted"),
    )
    hashed_docs = (
        LookupTable(epochs, HIERARCHY_LEVELS)
        .join(doc_sizes, "inner")
        .withColumn("draw", _sampling_hash(settings))
        .withColumn("slice", shiftright("draw", _BITS_WITHIN_SLICE))
    )
    total_size = F.sum("size").alias("size")
    preceding_size = col("size_so_far") - col("size")
    slice_sizes = hashed_docs.groupBy(*epochs.columns, "slice").agg(total_size)
    boundary_slices = checkpoint(
        running_totals_by_window(slice_sizes, HIERARCHY_LEVELS, ["slice"], ["size"])
        .filter(
            (preceding_size <= col("wanted")) & (col("wanted") < col("size_so_far"))
        )
        .select(
            *HIERARCHY_LEVELS, "slice", (col("wanted") - preceding_size).alias("rest")
        )
    )
    boundary_docs = LookupTable(boundary_slices, [*HIERARCHY_LEVELS, "slice"]).join(
        hashed_docs, "inner"
    )
    boundary_docs = boundary_docs.groupBy(*epochs.columns, "rest", "draw").agg(
        total_size
    )
    is_selected = preceding_size + col("size") / 2 < col("rest")
    hash_cutoff = coalesce(F.max(when(is_selected, col("draw"))), F.min("draw") - 1)
    return (
        running_totals(boundary_docs, HIERARCHY_LEVELS, ["draw"], ["size"])
        .groupBy(*epochs.columns)
        .agg(when(col("wanted") > 0, hash_cutoff).otherwise(-1).alias("last_draw"))
    )


def _sampling_hash(settings: MixtureSettings) -> Column:
    """Return a document's seeded sort key for the epoch after its leaf's ``full_epochs``."""
    return shiftrightunsigned(
        xxhash64(lit(settings.seed), "full_epochs", *KEY_COLUMNS), 1
    )


def _coalesce_to_empty(column: str) -> Column:
    return coalesce(col(column), lit("")).alias(column)


def _lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object
) -> Column:
    if not mapping:
        return lit(default)
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return coalesce(create_map(*entries)[key], lit(default))
