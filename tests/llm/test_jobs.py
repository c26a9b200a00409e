"""Test the corpus jobs against their SQL definitions and through the CLI."""

import pytest

from tests.llm.corpora import read_stored_rows
from tests.support import assert_matches_definition, job_name
from tillroll.definitions import load_sql_definition
from tillroll.llm.__main__ import main
from tillroll.llm.jobs import JOBS


@pytest.mark.parametrize(
    "job", [job for job in JOBS if load_sql_definition(job)], ids=job_name
)
def test_job_matches_sql_definition(spark, generated_small, job):
    assert_matches_definition(job(spark, generated_small), job, generated_small)


def test_cli_writes_results_and_archives(spark, generated_small, tmp_path):
    for job, table in [
        ("document_fingerprints", "documents"),
        ("archived_pages", "pages"),
    ]:
        main(
            [
                job.replace("_", "-"),
                "--input",
                generated_small,
                "--output",
                str(tmp_path),
            ]
        )
        result = spark.read.parquet(str(tmp_path / job))
        ids = read_stored_rows(generated_small, table, result.columns[0])
        assert sorted(row[:1] for row in result.collect()) == sorted(ids)
    assert list(tmp_path.glob("archives/*.wacz"))
