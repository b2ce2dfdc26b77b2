"""Vectorized tree traversal and leaf value averaging for tree ensembles."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tree(NamedTuple):
    """A decision tree stored as node arrays, root first, with its maximum ``depth``.

    A row goes to the first of a node's two ``children`` if its value in the node's column is within
    the node's inclusive bounds. Both children of a leaf point to the leaf itself. ``figures`` holds
    each node's output values.
    """

    depth: int
    columns: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    children: np.ndarray
    figures: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        row_offsets = np.arange(0, rows.size, rows.shape[1])
        node_ids = np.zeros_like(row_offsets)
        for _ in range(self.depth):
            values = rows.take(row_offsets + self.columns.take(node_ids))
            out_of_range = (values < self.lows.take(node_ids)) | (
                values > self.highs.take(node_ids)
            )
            node_ids = self.children.take(node_ids + node_ids + out_of_range)
        return node_ids


def average_leaf_values(
    trees: Sequence[Tree], input_columns: Sequence[str], output_fields: Sequence[str]
) -> Column:
    """Return a struct of ``output_fields`` holding each row's leaf values averaged across trees."""

    @arrow_udf(", ".join(f"{name} double" for name in output_fields))
    def compute_means(*arrays: pa.Array) -> pa.Array:
        rows = np.column_stack(
            [array.to_numpy(zero_copy_only=False) for array in arrays]
        )
        totals = np.zeros((len(rows), len(output_fields)))
        for tree in trees:
            totals += tree.figures.take(tree.leaves(rows), axis=0)
        return pa.StructArray.from_arrays(list(totals.T / len(trees)), output_fields)

    return compute_means(*[col(name).cast("double") for name in input_columns])
