"""Quality rules with adaptive thresholds per language and source, using only Spark SQL functions.

Text metrics are computed in a single pass. Each task builds quantile sketches of the metrics,
which are merged per language and source, per language, and for the whole corpus. Each group's
outlier bounds are derived from its quartiles and joined back to the documents. A code-heavy source
can therefore use more symbols than a prose source, and a group without outliers loses no rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from purser.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    build_document_key,
    text_or_empty,
    row_as_struct,
)
from purser.operators.lookup import LookupTable
from purser.workspace import checkpoint

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Base rules for all groups: reject texts with too few words, or too many in repeated word 5-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Quartiles have a relative rank error of 1 / accuracy, which is small compared with the margins.
_SKETCH_ACCURACY = 100
# Each task emits one sketch per group, so this caps the number of sketches merged for a group.
_MAX_SKETCHING_TASKS = 10_000


class QualityRule(NamedTuple):
    """A per-group outlier check on the ratio of two counts, with a minimum margin."""

    name: str
    count: str
    per: str
    min_margin: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.25),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.4),
    QualityRule("word_length", "word_chars", "n_words", 3.0, two_sided=True),
)


@dataclass(frozen=True)
class RuleSettings:
    """Outlier settings: ``reach`` is the IQR multiplier, ``min_docs`` the minimum sample size."""

    rules: tuple[QualityRule, ...] = QUALITY_RULES
    reach: float = 3.0
    min_docs: int = 50


def assess_quality(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules`` per row.

    Thresholds are estimated from all rows that pass the base rules, including duplicates. A group
    with too few such rows falls back to its language's thresholds, then to the corpus thresholds.
    If the corpus is also too small, only the base rules apply. Documents shorter than their group's
    median get wider margins because their ratios have higher variance. Bounds are inclusive.

    Null or blank text has no words and fails. A null language or source is treated as a regular
    group. Ids are passed through, and other columns are ignored.
    """
    return _evaluate_rules(docs, settings).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    join_keys = [*KEY_COLUMNS, "group"]
    rejected = checkpoint(
        _evaluate_rules(docs, settings).filter("NOT kept").select(join_keys).distinct()
    )
    keyed_docs = docs.select(row_as_struct(), *build_document_key(), _group())
    return LookupTable(rejected, join_keys).join(keyed_docs, "anti").select("row.*")


def _evaluate_rules(docs: DataFrame, settings: RuleSettings) -> DataFrame:
    language = to_json(struct("lang")).alias("language")
    texts = docs.select(
        "doc_id", *build_document_key(), language, _group(), text_or_empty()
    )
    metrics = checkpoint(_compute_text_metrics(texts))
    bounds = LookupTable(
        checkpoint(_compute_outlier_bounds(metrics, settings)), ["group"]
    )
    margin_scale = sqrt(greatest(try_divide("median_words", "n_words"), lit(1.0)))

    def is_outlier(rule: QualityRule) -> Column:
        margin = col(f"{rule.name}_margin") * margin_scale
        too_low = lit(rule.two_sided) & (
            _compute_rule_ratio(rule) < col(f"{rule.name}_low") - margin
        )
        return too_low | (_compute_rule_ratio(rule) > col(f"{rule.name}_high") + margin)

    failed_rules = concat_ws(
        ",", *[when(is_outlier(rule), rule.name) for rule in settings.rules]
    )
    return (
        bounds.join(metrics)
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (col("failed_rules") == ""))
    )


def _compute_outlier_bounds(metrics: DataFrame, settings: RuleSettings) -> DataFrame:
    """Compute ``median_words`` and each rule's quartiles and margin per ``group``."""
    agg_exprs = [
        percentile_approx("n_words", 0.5, _SKETCH_ACCURACY).alias("median_words")
    ]
    for rule in settings.rules:
        quartiles = percentile_approx(
            _compute_rule_ratio(rule), [0.25, 0.75], _SKETCH_ACCURACY
        )
        margin = greatest(
            settings.reach * (quartiles[1] - quartiles[0]), lit(rule.min_margin)
        )
        rule_stats = {"low": quartiles[0], "high": quartiles[1], "margin": margin}
        agg_exprs += [
            expr.alias(f"{rule.name}_{name}") for name, expr in rule_stats.items()
        ]
    stats = checkpoint(
        metrics.filter(~col("base_failed"))
        .coalesce(_MAX_SKETCHING_TASKS)
        .rollup("language", "group")
        .agg(when(F.count("*") >= settings.min_docs, struct(*agg_exprs)).alias("own"))
    )
    language_stats = stats.filter(isnull("group")).select(
        "language", col("own").alias("wider")
    )
    corpus_stats = stats.filter(col("language").isNull()).select("own").scalar()
    return (
        stats.filter(col("group").isNotNull())
        .join(language_stats, "language", "left")
        .select("group", coalesce("own", "wider", corpus_stats).alias("fences"))
        .select("group", "fences.*")
    )


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its count columns and ``base_failed``.

    Each intermediate array is a separate column, so it is built once per row, not once per element.
    """
    # Zipping a few shifted arrays costs a third as much as slicing the words once per n-gram.
    n_ngrams = greatest(size("words") - (WINDOW_WORDS - 1), lit(0))
    fields = [str(i) for i in range(WINDOW_WORDS)]
    ngrams = transform(
        arrays_zip(
            *[F.slice("words", shift + 1, n_ngrams) for shift in range(WINDOW_WORDS)]
        ),
        lambda ngram: concat_ws(" ", *[ngram[field] for field in fields]),
    )
    sorted_ngrams = sort_array(
        transform(
            "windows", lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
        )
    )
    repeated_ngrams = F.filter(
        "ranked",
        lambda ngram, i: (ngram["words"] == get("ranked", i - 1)["words"])
        | (ngram["words"] == get("ranked", i + 1)["words"]),
    )
    newly_covered = transform(
        "starts",
        lambda start, i: least(start - get("starts", i - 1), lit(WINDOW_WORDS)),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": _count_duplicates("lines"),
        "n_repeat_words": zeroifnull(
            aggregate(newly_covered, lit(0), lambda acc, x: acc + x)
        ),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        texts.withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", ngrams)
        .withColumn("ranked", when(_count_duplicates("windows") > 0, sorted_ngrams))
        .withColumn("starts", sort_array(repeated_ngrams["start"]))
        .select(
            *[name for name in texts.columns if name != "text"],
            *[count.cast("long").alias(name) for name, count in counts.items()],
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _count_duplicates(array_col: str) -> Column:
    return size(array_col) - size(array_distinct(array_col))


def _compute_rule_ratio(rule: QualityRule) -> Column:
    return try_divide(rule.count, rule.per)


def _group() -> Column:
    """Combine language and source into a non-null grouping key."""
    return to_json(struct("lang", "source")).alias("group")
