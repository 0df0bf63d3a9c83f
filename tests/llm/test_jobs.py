"""Tests for the corpus jobs CLI. The page is synthetic."""

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import PAGES_SCHEMA, table
from tidelog import cli
from tidelog.llm.jobs import JOBS


def test_every_job_prints_help(capsys):
    parser = cli.build_parser(JOBS, "tidelog.llm")
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert f"tidelog.llm {name}" in capsys.readouterr().out


def test_warc_round_trip_and_text_extraction(spark, tmp_path):
    def run_job(job, source, output):
        cli.main(
            [
                job,
                "--source",
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{output}",
            ],
            JOBS,
        )
        return f"{tmp_path}/{output}"

    table(spark, [(1, "urn:x", "<p>ebb &amp; flow")], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages"
    )
    run_job("write-warc", "pages", "archives")
    records_df = spark.read.parquet(run_job("read-warc", "archives", "records"))
    assert_same_rows(
        records_df.select("page_id", "payload"), [(1, b"<p>ebb &amp; flow")]
    )
    run_job("read-pages", "archives", "restored")
    texts_df = spark.read.parquet(run_job("extract-text", "restored", "texts"))
    assert_same_rows(texts_df, [(1, "urn:x", "ebb & flow")])
