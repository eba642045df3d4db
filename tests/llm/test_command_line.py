"""Test the CLI that runs corpus queries by name."""

import pytest

from shelfloom.llm import queries
from shelfloom.llm.__main__ import main
from tests.builders import collect_sorted_tuples


def test_writes_query_result_to_parquet(spark, tables, tmp_path):
    main(["benchmark_contamination", tables, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(output_df) == collect_sorted_tuples(
        queries.benchmark_contamination(spark, tables)
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "simhash_groups" in capsys.readouterr().out
