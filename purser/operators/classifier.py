"""Classifiers over the feature table, as standard MLlib pipelines with sparse vectors."""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, compress
from threading import Lock
from typing import ClassVar, Protocol

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from purser.concurrency import run_concurrently
from purser.operators.cells import NO_CELL, Cells, FeatureGrid, deduplicate_by_cell
from purser.operators.counted_forest import chance_of, train_forests
from purser.operators.evaluation import evaluate
from purser.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    filter_valid_examples,
)
from purser.operators.lookup import LookupTable
from purser.settings import EXAMPLES_PER_CORE
from purser.workspace import checkpoint, release_checkpoints, repartition_if_small

# Each tree training task holds statistics for all active nodes, so partitions should be large.
_ROWS_PER_TASK = 250_000
_TASK_MULTIPLE = 8
_MAX_COPIES_PER_RUN = 1_000

# Declares two classes even if only one occurs, and saves MLlib a pass to count them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Prefix added to every category, because MLlib rejects empty category names.
_CATEGORY_MARKER = "="

# Each fit caches its own training data; concurrent large fits would evict each other's caches.
_LARGE_FIT_LOCK = Lock()

# Takes features and passthrough columns; returns those columns plus results for each scorable row.
EvaluationFn = Callable[[DataFrame, Sequence[str]], DataFrame]


class TrainingSettings(Protocol):
    """Training configuration for one family of classifiers."""

    scales_numbers: ClassVar[bool]
    counted_above: float

    def estimator(self) -> Estimator:
        """Build an MLlib classifier that predicts ``survived`` from ``features``."""


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline from a feature table to predictions, which plain Spark can load and run.

    ``thresholds``, if known, lists all split thresholds for each numeric feature.
    """

    pipeline: PipelineModel
    thresholds: dict[str, list[float]] | None = field(default=None, compare=False)

    @property
    def predictor(self) -> Model:
        """The final pipeline stage."""
        return self.pipeline.stages[-1]

    def entries(self) -> list[tuple[str, str | None]]:
        """Return (feature, category) for each vector index; numeric features have category None."""
        entries = []
        for stage in self.pipeline.stages:
            if isinstance(stage, StringIndexerModel):
                is_multi_column = stage.isSet("outputCols")
                columns = (
                    stage.getOutputCols() if is_multi_column else [stage.getOutputCol()]
                )
                for column, labels in zip(columns, stage.labelsArray):
                    feature = column.removesuffix("_index")
                    entries += [
                        (feature, label.removeprefix(_CATEGORY_MARKER))
                        for label in labels
                    ]
            elif isinstance(stage, VectorAssembler):
                entries += [
                    (name, None)
                    for name in stage.getInputCols()
                    if name in NUMERIC_FEATURES
                ]
        return entries

    def score(self, features: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, probability and prediction for rows with all numeric features.

        Random forests also return their votes. Scoring does not require a shuffle.
        """
        vote_cols = []
        probability = vector_to_array(col("probability"))[1]
        if isinstance(self.predictor, RandomForestClassificationModel):
            survived = vector_to_array(col("rawPrediction"))[1]
            num_trees = self.predictor.getNumTrees
            vote_cols = [
                (num_trees - survived).alias("votes_died"),
                survived.alias("votes_survived"),
            ]
            probability = survived / num_trees
            if not features.isStreaming:
                # Similar rows follow similar tree paths, so sorting improves CPU cache locality.
                sort_cols = [
                    name
                    for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
                    if name in features.columns
                ]
                features = features.sortWithinPartitions(*sort_cols)
        return (
            self.pipeline.transform(features)
            .select(*keep_cols, *vote_cols, probability.alias("probability"))
            .withColumn("prediction", (col("probability") > 0.5).cast("int"))
        )

    def score_by_cell(self, features: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the same rows as ``score``, scoring each feature grid cell only once."""
        return self.per_cell(self.score, features, keep_cols)

    def per_cell(
        self, evaluation_fn: EvaluationFn, features: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Apply ``evaluation_fn`` once per cell and join the results back to the input rows.

        The result for a row must depend only on its paths through the trees. Falls back to per-row
        evaluation if the thresholds are unknown or the cell IDs would overflow a long.
        """
        grid = None if self.thresholds is None or features.isStreaming else self._grid()
        if grid is None or grid.size >= 2**63:
            return evaluation_fn(features, keep_cols)
        binned_df = checkpoint(grid.locate(features, keep_cols)).filter(
            col("cell") != NO_CELL
        )
        num_tasks = _compute_num_scoring_tasks(binned_df)
        cells_df = grid.with_features(
            binned_df.select("cell").distinct().repartition(num_tasks)
        )
        result_lookup = LookupTable(
            checkpoint(evaluation_fn(cells_df, ["cell"])), ["cell"]
        )
        return result_lookup.join(binned_df, "inner").drop("cell")

    def score_counted(self, features: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score the valid rows, returning each score with ``survived`` and a ``copies`` weight.

        ``keep_cols`` lists features to return with their exact, unbinned values.
        """
        valid_df = filter_valid_examples(features)
        if self.thresholds is None:
            valid_df = valid_df.withColumn("copies", lit(1))
        else:
            bin_thresholds = {
                name: values
                for name, values in self.thresholds.items()
                if name not in keep_cols
            }
            valid_df = checkpoint(deduplicate_by_cell(valid_df, bin_thresholds))
        return self.score(
            repartition_if_small(valid_df), [*keep_cols, "survived", "copies"]
        )

    def evaluate(self, features: DataFrame) -> Row:
        """Compute confusion matrix counts and metrics over the valid rows."""
        if self.thresholds is None:
            return evaluate(
                self.score(
                    repartition_if_small(filter_valid_examples(features)), ["survived"]
                ),
                [],
            ).first()
        cells_df = checkpoint(
            deduplicate_by_cell(filter_valid_examples(features), self.thresholds)
        )
        scored_df = self.score(
            cells_df.repartition(_compute_num_scoring_tasks(cells_df)),
            ["survived", "copies"],
        )
        metrics = evaluate(scored_df, [], "copies").first()
        release_checkpoints(cells_df)
        return metrics

    def _grid(self) -> FeatureGrid:
        categories, thresholds = {}, {}
        for feature, category in self.entries():
            if category is None:
                thresholds[feature] = self.thresholds[feature]
            else:
                categories.setdefault(feature, []).append(category)
        return FeatureGrid(categories, thresholds)


@dataclass(frozen=True)
class TrainingSet:
    """Training examples, one per valid row, that can be reused across classifiers.

    ``counted`` holds the examples with a ``count`` column. The layouts that estimators need are
    aggregated from it, cached on first use, and shared with the sets returned by ``without``.
    """

    categorical: Sequence[str]
    numeric: Sequence[str]
    counted: DataFrame
    rows: int
    _layouts: dict = field(default_factory=dict, repr=False, compare=False)
    _laying_out: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def of(cls, features: DataFrame, rows: int | None = None) -> "TrainingSet":
        """Build a training set from the valid rows of a feature table.

        The table is scanned several times. Pass the valid row count as ``rows`` to skip one scan.
        """
        examples = filter_valid_examples(features).select(
            *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "survived"
        )
        rows = examples.count() if rows is None else rows
        if not rows:
            raise ValueError(
                "no row has both a label and all numeric features to train on"
            )
        counted = examples.withColumn("count", lit(1))
        return cls(
            _find_non_null_categoricals(examples), NUMERIC_FEATURES, counted, rows
        )

    @property
    def runs(self) -> DataFrame:
        """The run-length encoded examples, with each run's length in ``copies``."""
        return self._layout(_repartition_deterministically, self.rows).withMetadata(
            "survived", _BINARY_LABEL_METADATA
        )

    @property
    def examples(self) -> DataFrame:
        """The runs exploded to one row per example."""
        exploded_df = self.runs.withColumn("copy", explode(sequence(lit(1), "copies")))
        return exploded_df.drop("copy", "copies")

    @property
    def features(self) -> list[str]:
        """The feature names in vector order, excluding features that are null in every row."""
        return [*self.categorical, *self.numeric]

    @property
    def is_large(self) -> bool:
        """Whether a single fit saturates the cluster's cores and memory."""
        spark = self.runs.sparkSession
        return (
            self.rows
            > EXAMPLES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
        )

    def without(self, feature: str) -> "TrainingSet":
        """Return a copy that excludes one feature but has the same examples and bootstrap samples."""
        categorical = [name for name in self.categorical if name != feature]
        numeric = [name for name in self.numeric if name != feature]
        return replace(self, categorical=categorical, numeric=numeric)

    def fit(self, settings: TrainingSettings) -> Classifier:
        """Learn the categories and fit a classifier. Null and unseen categories encode as zeros.

        Large fits on unaggregated examples run one at a time, even when started concurrently.
        """
        estimator = settings.estimator()
        if self.rows > settings.counted_above:
            return self._fit_to_counts([estimator])[0]
        if self.is_large and estimator.hasParam("cacheNodeIds"):
            # The node ID cache holds one value per row and tree, and is rewritten at every level.
            estimator.setCacheNodeIds(False)
        stages = self._encoding_stages(settings.scales_numbers)
        with _LARGE_FIT_LOCK if self.is_large else nullcontext():
            encoder = Pipeline(stages=stages).fit(self.examples)
            predictor = estimator.fit(self._encoded_examples(encoder))
        # Copying a forest drops its training summary, which would add overhead to every scoring task.
        return Classifier(PipelineModel([*encoder.stages, predictor.copy()]))

    def fit_all(self, candidates: Sequence[TrainingSettings]) -> list[Classifier]:
        """Fit one classifier per candidate. Forests trained on counts share their common trees."""
        groups = {}
        for index, settings in enumerate(candidates):
            use_counts = self.rows > settings.counted_above
            key = chance_of(settings.estimator()) if use_counts else index
            groups.setdefault(key, []).append(index)

        def fit_group(indexes: list[int]) -> list[Classifier]:
            if len(indexes) == 1:
                return [self.fit(candidates[indexes[0]])]
            return self._fit_to_counts(
                [candidates[index].estimator() for index in indexes]
            )

        fit_fns = [partial(fit_group, indexes) for indexes in groups.values()]
        classifiers = run_concurrently(self.counted.sparkSession, *fit_fns)
        classifiers_by_index = dict(zip(chain(*groups.values()), chain(*classifiers)))
        return [classifiers_by_index[index] for index in range(len(candidates))]

    def _fit_to_counts(
        self, estimators: Sequence[RandomForestClassifier]
    ) -> list[Classifier]:
        cells = self._layout(Cells.of, estimators[0].getMaxBins())
        stages = self._encoding_stages(
            scales_numbers=False, categories=cells.categories
        )
        encoder = Pipeline(stages=stages).fit(self.counted)
        return [
            Classifier(PipelineModel([*encoder.stages, predictor]), cells.thresholds)
            for predictor in train_forests(
                cells, Classifier(encoder).entries(), estimators
            )
        ]

    def _layout(self, layout_fn: Callable, size: int):
        with self._laying_out:
            if (layout_fn, size) not in self._layouts:
                self._layouts[layout_fn, size] = layout_fn(self.counted, size)
            return self._layouts[layout_fn, size]

    def _encoded_examples(self, encoder: PipelineModel) -> DataFrame:
        """Return each example's label and vector, encoding each run once before exploding it."""
        encoded_df = encoder.transform(self.runs)
        exploded_features = explode(array_repeat("features", "copies")).alias(
            "features"
        )
        metadata = encoded_df.schema["features"].metadata
        return encoded_df.select("survived", exploded_features).withMetadata(
            "features", metadata
        )

    def _encoding_stages(
        self, scales_numbers: bool, categories: Mapping[str, list[str]] | None = None
    ) -> list:
        prefixed_cols, index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in self.categorical]
            for suffix in ("marked", "index", "vec")
        )
        stages, numeric_cols = [], list(self.numeric)
        if self.categorical:
            prefix_exprs = [
                f"concat('{_CATEGORY_MARKER}', {name}) AS {name}_marked"
                for name in self.categorical
            ]
            if categories:
                indexers = [
                    _build_string_indexer(name, categories[name])
                    for name in self.categorical
                ]
            else:
                indexers = [
                    StringIndexer(
                        inputCols=prefixed_cols,
                        outputCols=index_cols,
                        handleInvalid="keep",
                    )
                ]
            stages += [
                SQLTransformer(
                    statement=f"SELECT *, {', '.join(prefix_exprs)} FROM __THIS__"
                ),
                *indexers,
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            ]
        if scales_numbers:
            stages += [
                VectorAssembler(
                    inputCols=numeric_cols, outputCol="numbers", handleInvalid="skip"
                ),
                StandardScaler(
                    inputCol="numbers", outputCol="scaled_numbers", withMean=True
                ),
            ]
            numeric_cols = ["scaled_numbers"]
        input_cols = one_hot_cols + numeric_cols
        stages.append(
            VectorAssembler(
                inputCols=input_cols, outputCol="features", handleInvalid="skip"
            )
        )
        return stages


def _compute_num_scoring_tasks(checkpointed_df: DataFrame) -> int:
    """Return the number of tasks for scoring cells, as a multiple of the core count.

    Cells are small but expensive to score, so Spark would create too few partitions. Each task also
    loads the whole forest, and a partial final wave of tasks would leave the other cores idle.
    """
    num_cores = checkpointed_df.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, checkpointed_df.rdd.getNumPartitions() // num_cores)


def _find_non_null_categoricals(examples: DataFrame) -> list[str]:
    """Return categorical features with any non-null value, short-circuiting on a complete row."""
    if not examples.dropna(subset=CATEGORICAL_FEATURES).isEmpty():
        return list(CATEGORICAL_FEATURES)
    return list(
        compress(
            CATEGORICAL_FEATURES,
            examples.agg(*map(count, CATEGORICAL_FEATURES)).first(),
        )
    )


def _build_string_indexer(
    feature: str, categories: Sequence[str]
) -> StringIndexerModel:
    labels = [_CATEGORY_MARKER + category for category in categories]
    return StringIndexerModel.from_labels(
        labels, f"{feature}_marked", f"{feature}_index", "keep"
    )


def _repartition_deterministically(counted: DataFrame, rows: int) -> DataFrame:
    """Split each distinct row's ``count`` into runs of ``copies``, partitioned and sorted by value.

    MLlib samples by partition and position, so this makes the model reproducible on any cluster.
    Duplicate rows are shuffled as counts, and very frequent rows are salted across partitions.
    """
    columns = counted.drop("count").columns
    num_tasks = _TASK_MULTIPLE * math.ceil(rows / (_ROWS_PER_TASK * _TASK_MULTIPLE))
    run_starts = sequence(lit(1), "count", lit(_MAX_COPIES_PER_RUN))
    run_length = least(col("count") - col("first") + 1, lit(_MAX_COPIES_PER_RUN))
    return checkpoint(
        counted.groupBy(*columns)
        .agg(F.sum("count").alias("count"))
        .withColumn("first", explode(run_starts))
        .repartition(num_tasks, *columns, "first")
        .sortWithinPartitions(*columns)
        .select(*columns, run_length.cast("int").alias("copies"))
    )
