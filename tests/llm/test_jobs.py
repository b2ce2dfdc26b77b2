"""Test every corpus job's output schema, physical plan and recovery from executor loss."""

import re
from types import FunctionType

import pytest
from pyspark import cloudpickle

from purser.catalog import get_module_jobs
from purser.llm import jobs
from purser.llm.__main__ import main
from purser.sources.versions import read_published
from tests.support import simulate_executor_loss, get_physical_plan, to_sorted_tuples

EXPECTED_SCHEMAS = {
    "near_duplicate_groups": "doc_id long, n_shingles long, component_id long, n_links long",
    "document_shards": "doc_id long, shard string, n_bytes long",
    "page_main_texts": "page_id long, url string, text string, n_chars long",
    "packed_pieces": "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long",
    "quality_verdicts": "doc_id long, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, failed_rules string",
    "quality_scores": "doc_id long, held_out boolean, score double, predicted int",
    "repeated_passages": "doc_id long, n_bytes long, n_removed long, n_spans long, "
    "kept_sha256 string",
    "source_mixture": "doc_id long, epoch int, domain string, lang string, source string, "
    "n_tokens long",
    "language_model_scores": "doc_id long, held_out boolean, n_tokens long, n_known long, "
    "train_tokens long, base_score double, score double",
    "nearest_neighbours": "query_id long, rank int, vec_id long, score double",
}


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Fail if purser code is pickled by reference, which would require executors to import it."""
    original_reducer = cloudpickle.CloudPickler.reducer_override

    def reduce_and_validate(pickler, value):
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(value, (type, FunctionType)):
            assert not value.__module__.startswith("purser"), value
        return reduced

    monkeypatch.setattr(
        cloudpickle.CloudPickler, "reducer_override", reduce_and_validate
    )


@pytest.mark.parametrize("name, job", get_module_jobs(jobs).items())
def test_result_is_unchanged_after_executor_loss(spark, supplied_tables, name, job):
    result = job(spark, supplied_tables)
    assert result.dtypes == spark.createDataFrame([], EXPECTED_SCHEMAS[name]).dtypes
    rows_before_loss = to_sorted_tuples(result)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    simulate_executor_loss(spark)
    assert to_sorted_tuples(result) == rows_before_loss


def test_cli_runs_named_job_then_prints_and_writes_result(
    spark, supplied_tables, tmp_path, capsys
):
    main(["document_shards", "--data", supplied_tables, "--output", str(tmp_path)])
    assert read_published(spark, f"{tmp_path}/results/document_shards").count() > 0
    assert (
        list(tmp_path.glob("shards/*/rows/shard=*"))
        and "n_bytes" in capsys.readouterr().out
    )
