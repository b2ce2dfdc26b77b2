"""Encode features as plain arrays for external tools. The library's models use sparse vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    nullif,
)

from purser.operators.categories import rank_categories
from purser.operators.lookup import LookupTable
from purser.settings import INLINE_CATEGORIES
from purser.workspace import materialize


@dataclass(frozen=True)
class _InlineCategories:
    """A low-cardinality feature's categories in index order, inlined as an array literal."""

    categories: list[str]

    @property
    def size(self) -> int:
        return len(self.categories)

    def find(self, df: DataFrame, feature: str) -> tuple[DataFrame, Column]:
        position = array_position(
            lit(self.categories).cast("array<string>"), col(feature)
        )
        return df, nullif(position, lit(0)) - 1


@dataclass(frozen=True)
class _LookupCategories:
    """A feature's categories as a lookup table, which supports any cardinality."""

    lookup: LookupTable
    size: int

    def find(self, df: DataFrame, feature: str) -> tuple[DataFrame, Column]:
        return self.lookup.join(df), col(f"{feature}_index")


@dataclass(frozen=True)
class Encoder:
    """The layout of a feature vector: one-hot categorical features, then numeric features."""

    categorical: Mapping[str, _InlineCategories | _LookupCategories]
    numeric: tuple[str, ...]

    @classmethod
    def learn(
        cls, df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
    ) -> "Encoder":
        """Learn the categories and their order from the training data."""
        indexes_df = rank_categories(df, categorical)
        inline_limit = INLINE_CATEGORIES.of(df.sparkSession)
        top_categories = indexes_df.filter(
            col("category_index") <= inline_limit
        ).collect()
        top_categories.sort(key=lambda row: row.category_index)
        vocabularies = {}
        for feature in categorical:
            inlined = _InlineCategories(
                [row.category for row in top_categories if row.feature == feature]
            )
            vocabularies[feature] = (
                inlined
                if inlined.size <= inline_limit
                else _build_category_lookup(indexes_df, feature)
            )
        return cls(vocabularies, tuple(numeric))

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``{feature}_index``. Null and unseen categories get the index one past the last."""
        index_cols = {}
        for feature, vocabulary in self.categorical.items():
            df, index = vocabulary.find(df, feature)
            index_cols[f"{feature}_index"] = coalesce(index, lit(vocabulary.size)).cast(
                "int"
            )
        return df.withColumns(index_cols)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add indexes and one-hot ``{feature}_vec`` arrays. Unseen categories encode as zeros."""
        return self.index(df).withColumns(self._one_hot_arrays())

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the full vector as a ``features`` array, dropping rows missing a numeric feature."""
        complete_df = df.dropna(subset=self.numeric)
        return self.index(complete_df).select(
            *df.columns, self.vector().alias("features")
        )

    def vector(self) -> Column:
        """Build an array expression for the full feature vector of an indexed row."""
        numeric_array = array(*[col(name).cast("double") for name in self.numeric])
        return concat(*self._one_hot_arrays().values(), numeric_array)

    def _one_hot_arrays(self) -> dict[str, Column]:
        return {
            f"{feature}_vec": _one_hot_encode(col(f"{feature}_index"), vocabulary.size)
            for feature, vocabulary in self.categorical.items()
        }


def _build_category_lookup(indexes_df: DataFrame, feature: str) -> _LookupCategories:
    lookup_df = materialize(
        indexes_df.filter(col("feature") == feature).select(
            col("category").alias(feature),
            col("category_index").alias(f"{feature}_index"),
        )
    )
    return _LookupCategories(LookupTable(lookup_df, [feature]), lookup_df.count())


def _one_hot_encode(index: Column, size: int) -> Column:
    """One-hot encode ``index`` by slicing a constant array: a single 1.0 padded with zeros."""
    zeros = array_repeat(lit(0.0), size)
    return F.slice(concat(zeros, lit([1.0]), zeros), size + 1 - index, size)
