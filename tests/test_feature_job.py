"""End-to-end tests of the feature job against hand-computed results.

The input lines are synthetic, and some are intentionally malformed.
"""

import gzip
import json
import math
from datetime import date

import pytest

from shelfloom.cli import available_queries, main
from shelfloom.jobs.feature_datasets import (
    DATASETS,
    REPORT_FILE,
    RunFailed,
    build_feature_datasets,
)
from shelfloom.jobs.ingest import ingest_reviews
from shelfloom.settings import Settings
from tests.builders import collect_sorted_tuples

REVIEW_LINES = [
    '{"rating":5.0,"parent_asin":"P1","user_id":"U1","timestamp":1600000000001,"helpful_vote":3}',
    '{"rating":4.0,"asin":"A2","parent_asin":"P1","user_id":"U2","timestamp":1600000000000}',
    '{"rating":1.0,"parent_asin":"P2","user_id":"U1","timestamp":null,"helpful_vote":"many"}',
    '{"rating":3.0,"parent_asin":"P9","user_id":"U2","timestamp":-5}',
    '{"rating":null,"parent_asin":"P1","user_id":"U3"}',
    '{"rating":5.5,"parent_asin":"P1","user_id":"U3"}',
    '{"rating":4.0,"parent_asin":"P1"}',
    '{"rating":4.0,"user_id":"U3"}',
    "",
    '{"rating":',
]
CATALOG_LINES = [
    '{"parent_asin":"P1","main_category":"Care","title":"Red Soap","store":"S1","price":9.99,'
    '"average_rating":4.5,"rating_number":10,"features":["mild"],"description":["red","soap"]}',
    '{"parent_asin":"P2","title":"Blue Soap","store":null,"rating_number":12.7,"price":"10000",'
    '"features":[],"description":["oil",null]}',
    '{"parent_asin":"P3"}',
    '{"parent_asin":"P4","title":null,"price":-1}',
    '{"title":"No key"}',
    '{"parent_asin":"P5","price":"n/a"}',
    '{"parent_asin":"P6","rating_number":"12.5"}',
    "[1,2]",
    '{"parent_asin":',
]


def write_inputs(directory, review_lines=REVIEW_LINES, catalog_lines=CATALOG_LINES):
    (directory / "reviews.jsonl").write_text("\n".join(review_lines))
    (directory / "catalog.jsonl").write_text("\n".join(catalog_lines))
    return [str(directory / name) for name in ("reviews.jsonl", "catalog.jsonl", "out")]


def read_report(directory):
    return json.loads((directory / "out" / REPORT_FILE).read_text())


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Interrupt a run with stricter settings, then rerun to completion in the same directory."""
    directory = tmp_path_factory.mktemp("job")
    paths = write_inputs(directory)

    def interrupt_run(stage, n_rows):
        if stage == "product_features":
            raise InterruptedError("stopped")

    with pytest.raises(RunFailed):
        build_feature_datasets(
            spark, *paths, Settings(min_rating=4), on_stage=interrupt_run
        )
    failed_state = read_report(directory), {
        path.name for path in directory.glob("out/[a-z]*")
    }
    build_feature_datasets(spark, *paths, Settings(sample_fraction=1, sample_size=3))
    return directory, failed_state


@pytest.fixture
def dataset(spark, restarted):
    return lambda name: spark.read.parquet(str(restarted[0] / "out" / name))


def test_interrupted_run_reports_failure_and_leaves_partial_output(restarted):
    report, written_datasets = restarted[1]
    assert (report["status"], report["error"]) == (
        "failed",
        "InterruptedError: stopped",
    )
    assert report["row_counts"]["reviews"] == 2
    assert written_datasets == {"reviews", "metadata", "product_features"}


def test_report_row_counts_match_written_datasets(restarted, dataset):
    expected_counts = dict(zip(DATASETS, (4, 4, 4, 2, 3)))
    assert {name: dataset(name).count() for name in DATASETS} == expected_counts
    assert read_report(restarted[0]) == {
        "status": "succeeded",
        "error": None,
        "row_counts": {"reviews_loaded": 9, "metadata_loaded": 5, **expected_counts},
    }


def test_product_features(dataset):
    price = 9.989999771118164
    assert collect_sorted_tuples(
        dataset("product_features").drop("tfidf_features")
    ) == [
        ("P1", "Red Soap", "Care", "S1", 4.5, 10, price, 4.5, 2, 1.5, 0.75, 0.09),
        ("P2", "Blue Soap", "Unknown", None, 0, 12, 0, 1.0, 1, 0, 0.5, 0.01),
        ("P3", "Unknown Product", "Unknown", "Unknown Store", 0, 0, 0, 0, 0, 0, 0, 0),
        ("P4", None, "Unknown", "Unknown Store", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_stored_tfidf_vectors(dataset):
    shared_idf = math.log(5 / 3)
    rare_idf = math.log(5 / 2)
    vectors = [
        row.tfidf_features for row in sorted(dataset("product_features").collect())
    ]
    assert {vector.size for vector in vectors} == {1000}
    assert [dict(zip(vector.indices, vector.values)) for vector in vectors] == [
        pytest.approx({50: 2 * shared_idf, 52: 2 * rare_idf, 575: rare_idf}),
        pytest.approx({35: rare_idf, 50: shared_idf, 372: rare_idf, 768: rare_idf}),
        pytest.approx({115: rare_idf, 447: rare_idf}),
        {},
    ]


def test_user_stats_and_review_dates(dataset):
    assert collect_sorted_tuples(dataset("user_stats")) == [
        ("U1", 2, 3.0),
        ("U2", 2, 3.5),
    ]
    dates = [date(1970, 1, 1)] * 2 + [date(2020, 9, 13)] * 2
    assert collect_sorted_tuples(dataset("reviews"), "review_date") == [
        (day,) for day in dates
    ]


def test_empty_inputs_produce_empty_datasets_with_same_schema(spark, tmp_path, dataset):
    paths = write_inputs(tmp_path, [], [])
    report = build_feature_datasets(spark, *paths, max_files=dict.fromkeys(DATASETS, 1))
    assert set(report.row_counts.values()) == {0}
    for name in DATASETS:
        assert spark.read.parquet(f"{paths[2]}/{name}").dtypes == dataset(name).dtypes


def test_missing_input_writes_no_output(spark, tmp_path):
    reviews_path, _, output_dir = write_inputs(tmp_path)
    assert (
        main(["features", reviews_path, str(tmp_path / "absent.jsonl"), output_dir])
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "reviews").mkdir()
    reviews_path, _, _ = write_inputs(tmp_path / "reviews")
    with pytest.raises(FileExistsError):
        ingest_reviews(spark, reviews_path, str(tmp_path))
    assert (tmp_path / "reviews" / "reviews.jsonl").exists()


def test_ingest_supports_globs_gzip_crlf_and_max_files(spark, tmp_path):
    (tmp_path / "a.jsonl").write_bytes("\r\n".join(REVIEW_LINES).encode("utf-8-sig"))
    (tmp_path / "b.jsonl.gz").write_bytes(
        gzip.compress("\n".join(REVIEW_LINES).encode())
    )
    result = ingest_reviews(
        spark, f"{tmp_path}/*.jsonl*", str(tmp_path / "out"), max_files=1
    )
    assert (result.n_loaded, result.n_kept, result.n_removed) == (18, 8, 10)
    assert len(list(tmp_path.glob("out/reviews/*.parquet"))) == 1


def test_cli_forwards_settings_to_job(spark, tmp_path):
    _, catalog_path, output_dir = write_inputs(tmp_path)
    assert (
        main(["ingest-catalog", catalog_path, output_dir, "--max-price", "20000"]) == 0
    )
    assert (10000.0,) in collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/metadata"), "price_clean"
    )


def test_cli_lists_and_runs_queries(spark, tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(available_queries())
    assert main(["query", "user_stats", tables, "--output", str(tmp_path)]) == 0
    stored_df, result_df = (
        spark.read.parquet(f"{tmp_path}/{p}user_stats") for p in ("", "results/")
    )
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(result_df) != []
