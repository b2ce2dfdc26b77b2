"""Save and load fitted models so that one training run can be reused across corpora.

A model consists of bounded-size parameters and any tables that grow with the training data. All
are stored as plain Parquet and published together, so readers never see a mix of two versions.
"""

from collections.abc import Mapping
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from purser.sources.versions import VersionedFolder


def save_model(
    spark: SparkSession,
    folder: str,
    parameters: Mapping[str, object],
    **tables: DataFrame,
) -> None:
    """Save a model as the current version. Parameters are numbers, arrays or lists of strings."""
    params_table = pa.table(
        {name: _to_arrow_column(value) for name, value in parameters.items()}
    )
    with VersionedFolder(spark, folder).new_version() as version:
        for name, df in {
            "parameters": spark.createDataFrame(params_table),
            **tables,
        }.items():
            df.write.parquet(f"{version.path}/{name}")


def load_model(
    spark: SparkSession, folder: str, *table_names: str
) -> dict[str, object]:
    """Load the current model's parameters and the requested tables into a dict keyed by name."""
    path = VersionedFolder(spark, folder).current_path()
    (params,) = spark.read.parquet(f"{path}/parameters").toArrow().to_pylist()
    arrays = {
        name: np.load(BytesIO(value))
        for name, value in params.items()
        if type(value) is bytes
    }
    return (
        params
        | arrays
        | {name: spark.read.parquet(f"{path}/{name}") for name in table_names}
    )


def _to_arrow_column(value: object) -> pa.Array:
    if isinstance(value, np.ndarray):
        np.save(buffer := BytesIO(), value, allow_pickle=False)
        return pa.array([buffer.getvalue()])
    return pa.array([value], pa.list_(pa.string()) if isinstance(value, list) else None)
