"""Tests that LLM jobs match their reference SQL and produce the expected physical plans."""

import re
from pathlib import Path

import duckdb
import pytest

import filedocket
from filedocket.llm import queries
from filedocket.statements import render_statement
from tests.support import to_row_multiset


@pytest.mark.parametrize(
    "job",
    [queries.exact_duplicates, queries.near_duplicates, queries.deduplicated_lines],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = connection.sql(render_statement(job.__name__)).to_arrow_table()
    actual = job(spark, sample_dir("sf0.01")).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_row_multiset(actual) == to_row_multiset(expected)


@pytest.mark.parametrize(
    "job",
    [
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.license_report,
        queries.token_digests,
    ],
)
def test_scoring_scans_two_columns_once_without_shuffle(spark, sample_dir, capsys, job):
    job(spark, sample_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("EvalPython"), plan.count("Exchange")) == (1, 0)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "doc_id:bigint,text:string"
    ]


@pytest.mark.parametrize("job", [queries.exact_duplicates, queries.deduplicated_lines])
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, sample_dir, capsys, job):
    job(spark, sample_dir("sf0.001")).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_core_library_does_not_import_llm_package():
    core_modules = [
        path
        for path in Path(filedocket.__file__).parent.rglob("*.py")
        if path.parent.name != "llm"
    ]
    assert [
        path
        for path in core_modules
        if re.search(r"(?m)^\s*(from|import) .*\bllm\b", path.read_text())
    ] == []
