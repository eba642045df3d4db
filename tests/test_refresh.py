"""Tests that incremental refreshes are order-independent, idempotent and safe to restart."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from shelfloom.cli import main
from shelfloom.jobs.refresh import (
    DocumentFrequencies,
    ExportStore,
    ProductStats,
    UserStats,
)
from shelfloom.operators.tfidf import TextWeights
from shelfloom.plans import incremental_sql
from shelfloom.plans.incremental import product_feature_changes
from shelfloom.plans.inputs import read_reviews
from shelfloom.sources.versioned import DELETED, VersionedTable
from tests.builders import (
    make_cleaned_catalog,
    make_catalog_record,
    make_review,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparison import assert_matches_sql

EARLY, LATE = date(2023, 7, 1), date(2023, 7, 8)

REVIEWS = [
    *[make_review("twice", "a", 1, timestamp=5, helpful_vote=9)] * 2,
    *[make_review("untouched", "b", 2)] * 2,
    make_review("undated", "a", 3),
    make_review("resent", "same", 4, timestamp=7),
]
REVIEW_UPDATES = [
    make_review("twice", "a", 4, timestamp=5, exported_on=LATE),
    make_review("twice", "a", 2, timestamp=5, exported_on=EARLY),
    make_review("undated", "a", 1, timestamp=0, exported_on=EARLY),
    make_review("undated", "a", 5, exported_on=EARLY),
    make_review("undated", "a", 9, exported_on=LATE),
    make_review("resent", "same", 4, timestamp=7, exported_on=EARLY),
    make_review("", "new", 5, timestamp=1700000000000, exported_on=LATE),
]
PRODUCTS = [
    make_catalog_record("a", "oil"),
    make_catalog_record("a", "red soap"),
    make_catalog_record("b", "soap"),
    make_catalog_record("same", "x"),
]
PRODUCT_UPDATES = [
    make_catalog_record("b", None, exported_on=LATE),
    make_catalog_record("b", "outdated", exported_on=EARLY),
    make_catalog_record("new", "blue soap", price=3.0, exported_on=EARLY),
    make_catalog_record("same", "x", description=["not tracked"], exported_on=LATE),
    make_catalog_record(None, "keyless", exported_on=LATE),
]


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path / "tables",
        reviews=REVIEWS,
        review_updates=REVIEW_UPDATES,
        products=PRODUCTS,
        product_updates=PRODUCT_UPDATES,
    )


@pytest.mark.parametrize(
    ("order", "broadcast_keys"), [((EARLY, LATE, EARLY), 100), ((LATE, EARLY, LATE), 0)]
)
def test_review_merges_are_order_independent_and_idempotent(
    spark, folder, tmp_path, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr(
        "shelfloom.operators.changes.MAX_BROADCAST_KEYS", broadcast_keys
    )
    store = ExportStore.of_reviews(spark, str(tmp_path / "reviews"))
    product_stats = ProductStats(store, str(tmp_path / "product_stats"))
    user_stats = UserStats(store, str(tmp_path / "user_stats"))
    store.initialize(read_reviews(spark, folder))
    user_stats.refresh()
    updates_df = read_reviews(spark, folder, "review_updates")
    for export_date in order:
        store.initialize(read_reviews(spark, folder))
        store.merge(updates_df.filter(col("exported_on") == export_date))
        product_stats.refresh()
    # The user stats missed every merge, as if each run had been interrupted before refreshing them.
    user_stats.refresh()
    user_stats.refresh()
    assert_matches_sql(
        store.read().drop("exported_on"), incremental_sql.MERGED_REVIEWS, folder
    )
    assert_matches_sql(
        product_stats.read(), incremental_sql.REFRESHED_PRODUCT_STATS, folder
    )
    assert_matches_sql(user_stats.read(), incremental_sql.REFRESHED_USER_STATS, folder)


def test_incremental_document_frequencies_match_full_refit(spark, folder, tmp_path):
    output_dir = str(tmp_path / "out")
    for export_date in (LATE, EARLY):
        rows = [row for row in PRODUCT_UPDATES if row["exported_on"] == export_date]
        updates_dir = write_tables(tmp_path / str(export_date), product_updates=rows)
        sources = [
            f"{folder}/products.parquet",
            f"{updates_dir}/product_updates.parquet",
        ]
        assert main(["refresh-catalog", *sources, output_dir]) == 0
    store = ExportStore.of_catalog(spark, f"{output_dir}/metadata")
    assert_matches_sql(store.read(), incremental_sql.MERGED_CATALOG, folder)
    refreshed = DocumentFrequencies(store, f"{output_dir}/document_frequencies").read()
    # Both records with the duplicate key are counted, as in a fit on the initial catalog.
    merged = [
        *PRODUCTS[:2],
        make_catalog_record("b"),
        make_catalog_record("new", "blue soap"),
    ]
    merged.append(make_catalog_record("same", "x", description=["not tracked"]))
    assert list(refreshed.idf) == list(
        TextWeights.fit(make_cleaned_catalog(spark, merged)).idf
    )


def test_review_refresh_keeps_stats_tables_in_sync(spark, folder, tmp_path):
    sources = [f"{folder}/reviews.parquet", f"{folder}/review_updates.parquet"]
    assert main(["refresh-reviews", *sources, str(tmp_path)]) == 0
    store = ExportStore.of_reviews(spark, f"{tmp_path}/reviews")
    product_stats_df = ProductStats(store, f"{tmp_path}/product_stats").read()
    user_stats_df = UserStats(store, f"{tmp_path}/user_stats").read()
    assert_matches_sql(
        product_stats_df, incremental_sql.REFRESHED_PRODUCT_STATS, folder
    )
    assert_matches_sql(user_stats_df, incremental_sql.REFRESHED_USER_STATS, folder)


def test_feature_changes_exclude_no_op_updates(spark, folder):
    changes_df = product_feature_changes(spark, folder)
    assert collect_sorted_tuples(changes_df, "parent_asin", "change_type") == [
        ("a", "update"),
        ("b", "update"),
        ("new", "insert"),
    ]
    assert_matches_sql(changes_df, incremental_sql.FEATURE_CHANGES, folder)


def numbers(spark, id_range, value):
    return spark.range(*id_range).withColumn("value", lit(value))


def test_versions_deletions_and_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], max_pending=2)
    table.upsert(numbers(spark, (0, 3), "first"))
    table.upsert(numbers(spark, (2, 4), "second"))
    table.upsert(numbers(spark, (0, 2), "third").withColumn(DELETED, col("id") == 0))
    table.upsert(numbers(spark, (3, 4), "fourth"))
    assert collect_sorted_tuples(table.read()) == [
        (1, "third"),
        (2, "second"),
        (3, "fourth"),
    ]
    assert collect_sorted_tuples(table.read(1)) == [
        (0, "first"),
        (1, "first"),
        (2, "second"),
        (3, "second"),
    ]
    assert collect_sorted_tuples(table.changes(1, 2)) == [
        (0, "first", -1),
        (1, "first", -1),
        (1, "third", 1),
    ]
    assert [path.removeprefix(str(tmp_path)) for path in table.superseded(3)] == [
        "/snapshots/version=0",
        "/changes/version=1",
        "/changes/version=2",
    ]


@pytest.mark.parametrize("clustered", [False, True])
def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, clustered):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], max_pending=2, clustered=clustered
    )
    table.upsert(numbers(spark, (0, 100_000), "first"))
    table.upsert(numbers(spark, (1, 3), "second"))
    table.upsert(numbers(spark, (0, 2), "third").withColumn(DELETED, col("id") == 0))
    table.upsert(numbers(spark, (3, 4), "fourth"))
    expected = [(1, "third"), (2, "second"), (3, "fourth"), (4, "first")]
    assert collect_sorted_tuples(table.read().filter("id < 5")) == expected
    assert collect_sorted_tuples(table.read_touched(spark.range(5), ["id"])) == expected
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["version=0"]
    assert table.superseded(3)[-1].endswith("/digests/version=2")


def test_upsert_rejects_schema_mismatch(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), ["id"]).upsert(numbers(spark, (0, 1), "text"))
    with pytest.raises(ValueError, match="value:string"):
        VersionedTable(spark, str(tmp_path), ["id"]).upsert(numbers(spark, (0, 1), 7))


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.upsert(numbers(spark, (0, 1), "first"))
    writer_without_success_marker = numbers(spark, (0, 5), "half").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_success_marker.parquet(str(tmp_path / "changes" / "version=1"))
    assert collect_sorted_tuples(table.read()) == [(0, "first")]
    table.upsert(numbers(spark, (1, 2), "second"))
    assert collect_sorted_tuples(table.read()) == [(0, "first"), (1, "second")]
