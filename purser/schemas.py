"""Schemas for the input tables and CSV manifests."""

from collections.abc import Mapping

# Attribute columns common to all passenger records.
PASSENGER_ATTRIBUTES = {
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}

# Columns that replace the raw passenger attributes in a feature table.
FEATURE_COLUMNS = {
    "pclass": "int",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "fare": "double",
    "embarked": "string",
    "title": "string",
    "family_size": "int",
    "is_alone": "int",
    "age_group": "string",
    "fare_group": "string",
    "deck": "string",
}

# Schemas of the labelled (train) and unlabelled (test) manifests, in field order.
MANIFEST_SCHEMAS = {
    "train": {"passenger_id": "bigint", "survived": "int", **PASSENGER_ATTRIBUTES},
    "test": {"passenger_id": "bigint", **PASSENGER_ATTRIBUTES},
}

# Maps each column name to its CSV header.
CSV_HEADERS = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}

# Key columns that identify an update, excluding its attribute payload.
UPDATE_KEYS = {
    "update_id": "bigint",
    "passenger_id": "bigint",
    "changed_at": "timestamp",
}

TABLE_SCHEMAS = {
    "passengers_train": MANIFEST_SCHEMAS["train"],
    "passengers_test": MANIFEST_SCHEMAS["test"],
    "manifest_lines": {
        "line_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "passenger_updates": {**UPDATE_KEYS, **PASSENGER_ATTRIBUTES},
    "scored_history": {
        "score_id": "bigint",
        "model_name": "string",
        "passenger_id": "bigint",
        "scored_at": "timestamp",
        "pclass": "int",
        "sex": "string",
        "survived": "int",
        "probability": "double",
        "prediction": "double",
    },
    "cohort_filters": {
        "cohort_id": "bigint",
        "sex": "string",
        "pclass": "int",
        "ages": "array<double>",
        "sibsp": "int",
        "parch": "int",
    },
}

# Ordering columns for a passenger's updates; the highest values identify the latest record.
UPDATE_ORDER = ("changed_at", "update_id")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
