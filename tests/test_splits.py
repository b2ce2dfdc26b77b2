"""Test holdout splits and folds."""

import math
from purser.plans.models import holdout_split
from tests import made_up
from tests.support import assert_rows_equal, write_input_tables, to_sorted_tuples


def test_holdout_split_is_independent_of_row_order_and_file_layout(
    spark, odd_tables, tmp_path
):
    reversed_tables = {
        "passengers_train": made_up.odd_tables()["passengers_train"][::-1]
    }
    reversed_dir = write_input_tables(tmp_path, reversed_tables, files=5)
    assert_rows_equal(
        holdout_split(spark, reversed_dir),
        to_sorted_tuples(holdout_split(spark, odd_tables)),
    )
