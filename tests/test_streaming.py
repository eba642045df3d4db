"""Streaming results match batch results across multiple micro-batches, restarts and a crash."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfloom import schemas
from shelfloom.cli import main
from shelfloom.operators.cleaning import clean_decoded_catalog, clean_decoded_reviews
from shelfloom.operators.tfidf import TextWeights, vectors_to_arrays
from shelfloom.plans import streams_sql
from shelfloom.plans.inputs import read_catalog, read_products
from shelfloom.session import configured
from shelfloom.streaming import statistics
from shelfloom.streaming.feeds import read_parquet_stream, read_table_stream
from shelfloom.streaming.ingest import append_deduplicated_reviews
from shelfloom.streaming.sessions import LiveSessions
from shelfloom.streaming.vectors import LiveCatalogVectors
from tests.builders import (
    DAY,
    MINUTE,
    make_arrow_table,
    make_catalog_record,
    make_review,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.effort import measured

NOON = 19_000 * DAY + 720 * MINUTE

# The second batch holds late-arriving data: it merges and extends sessions, cancels out a rating
# burst, restores a product to a user's recent products and includes duplicate rows.
REVIEW_BATCHES = [
    [
        make_review("sitter", "a", timestamp=NOON),
        make_review(
            "sitter", "b", 2, timestamp=NOON + 60 * MINUTE, verified_purchase=True
        ),
        make_review("sitter", "b", timestamp=NOON + 90 * MINUTE + 1),
        make_review("early", "a", timestamp=NOON),
        *[
            make_review(f"angry{n}", p, 1, timestamp=NOON)
            for n in range(5)
            for p in ("hit", "spared")
        ],
        *[make_review("busy", f"p{n}", timestamp=NOON + n * DAY) for n in range(12)],
        make_review("", "", timestamp=None),
        make_review(None, "a"),
    ],
    [
        make_review("sitter", "a", 3, timestamp=NOON + 30 * MINUTE),
        make_review("early", "b", timestamp=NOON - MINUTE),
        *[make_review("fan", "spared", timestamp=NOON + DAY)] * 6,
        make_review("busy", "p0", timestamp=NOON + 11 * DAY),
        make_review("busy", "p11", timestamp=NOON - 400 * DAY),
        make_review("", "", timestamp=0, title=""),
        make_review("", "", timestamp=-1),
    ],
]
PRODUCTS = [
    make_catalog_record("a", "oil", main_category="Old"),
    make_catalog_record("a", "red soap", main_category="Care"),
]


@pytest.fixture
def folder(tmp_path):
    reviews = [row for batch in REVIEW_BATCHES for row in batch]
    return write_tables(tmp_path / "tables", reviews=reviews, products=PRODUCTS)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a file to the landing directory and returns a new stream on it."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def add_file(rows, table="reviews"):
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table, rows), landing_dir / f"{file_index}.parquet"
        )
        return read_parquet_stream(spark, str(landing_dir), schemas.TABLES[table])

    return add_file


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (statistics.LiveProductStats, streams_sql.PRODUCT_STATS),
        (statistics.LiveUserFeatures, streams_sql.USER_FEATURES),
        (statistics.LiveCategoryDaily, streams_sql.CATEGORY_DAILY),
        (statistics.LiveRatingBursts, streams_sql.RATING_BURSTS),
        (LiveSessions, streams_sql.REVIEW_SESSIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_crash_after_upsert_does_not_lose_or_duplicate_rows(
    spark, folder, deliver, tmp_path, kind, statement
):
    extra_args = (
        [read_products(spark, folder)] if kind is statistics.LiveCategoryDaily else []
    )
    crashing = kind(spark, str(tmp_path / "out"), *extra_args)
    original_upsert = crashing.table.upsert

    def upsert_and_crash(df, version):
        original_upsert(df, version)
        raise InterruptedError("stopped before Spark recorded the batch")

    crashing.table.upsert = upsert_and_crash
    with pytest.raises(StreamingQueryException, match="stopped before"):
        crashing.catch_up(clean_decoded_reviews(deliver(REVIEW_BATCHES[0])))

    restarted = kind(spark, str(tmp_path / "out"), *extra_args)
    result = restarted.catch_up(clean_decoded_reviews(deliver(REVIEW_BATCHES[1])))
    assert restarted.table.version == 1
    assert_matches_sql(result, statement, folder)


@pytest.mark.parametrize("kind", [statistics.LiveUserFeatures, LiveSessions])
def test_small_late_batch_avoids_full_table_scan(spark, deliver, tmp_path, kind):
    table = kind(spark, str(tmp_path / "out"))
    history = [make_review(f"u{i}", "a", timestamp=NOON) for i in range(40_000)]
    # Parquet pages hold 20,000 rows by default, so this simulates a table 200 times as large.
    with configured(spark, {"parquet.page.row.count.limit": "100"}):
        table.catch_up(clean_decoded_reviews(deliver(history)))
    with measured(spark) as metrics:
        late_stream = deliver([make_review("u7", "b", timestamp=NOON - MINUTE)])
        result = table.catch_up(clean_decoded_reviews(late_stream))
    assert 0 < metrics.rows_read < len(history) / 10
    counts = result.withColumnRenamed("user_review_count", "review_count")
    assert collect_sorted_tuples(counts.groupBy("review_count").count()) == [
        (1, len(history) - 1),
        (2, 1),
    ]


def test_batches_do_not_read_raw_catalog(spark, folder, deliver, tmp_path):
    table = statistics.LiveCategoryDaily(
        spark, str(tmp_path / "out"), read_products(spark, folder)
    )
    # The catalog file is corrupted on purpose, so that any further read of it fails.
    (tmp_path / "tables" / "products.parquet").write_text("gone")
    totals = table.catch_up(clean_decoded_reviews(deliver([make_review("u", "a")])))
    assert collect_sorted_tuples(totals, "category", "review_count") == [("Care", 1)]


def test_deduplication_state_persists_across_restarts(spark, folder, deliver, tmp_path):
    output_dir = str(tmp_path / "out")
    for rows in (REVIEW_BATCHES[0], REVIEW_BATCHES[1] + REVIEW_BATCHES[0]):
        append_deduplicated_reviews(
            clean_decoded_reviews(deliver(rows)), output_dir
        ).awaitTermination()
    assert_matches_sql(
        spark.read.parquet(output_dir), streams_sql.DISTINCT_REVIEWS, folder
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stale_update_does_not_overwrite_vector(spark, deliver, tmp_path):
    older_date = date(2023, 7, 1)
    newer_date = date(2023, 7, 8)
    updates = [
        make_catalog_record("a", "blue soap", exported_on=newer_date, record_no=1),
        make_catalog_record("b", "oil", exported_on=older_date, record_no=2),
        make_catalog_record("a", "outdated", exported_on=older_date, record_no=3),
        make_catalog_record("b", None, exported_on=older_date, record_no=4),
    ]
    folder = write_tables(
        tmp_path / "tables", products=PRODUCTS, product_updates=updates
    )
    weights = TextWeights.fit(read_catalog(spark, folder))
    for rows in (updates[:2], updates[2:]):
        table = LiveCatalogVectors(spark, str(tmp_path / "out"), weights)
        stored_vectors = table.catch_up(
            clean_decoded_catalog(deliver(rows, "product_updates"))
        )
    vector_arrays = vectors_to_arrays(stored_vectors.drop("exported_on"))
    assert_matches_sql(vector_arrays, streams_sql.UPDATED_VECTORS, folder)


def test_multi_file_table_is_read_in_bounded_batches(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfloom.streaming.feeds.BYTES_PER_CORE", 1)
    reviews = spark.read.parquet(f"{folder}/reviews.parquet")
    reviews.repartition(3).write.parquet(str(tmp_path / "reviews.parquet"))
    table = LiveSessions(spark, str(tmp_path / "out"))
    result = table.catch_up(
        clean_decoded_reviews(read_table_stream(spark, str(tmp_path), "reviews"))
    )
    assert table.table.version == 2
    assert_matches_sql(result, streams_sql.REVIEW_SESSIONS, folder)


def test_each_jsonl_file_is_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    # The second line is truncated on purpose.
    content = json.dumps(make_review("u", "p")) + '\n{"rating":\n'
    for name in ("first", "second"):
        (landing_dir / f"{name}.jsonl").write_text(content)
        assert main(["stream-reviews", str(landing_dir), output_dir]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/reviews"), "user_id"
    ) == [("u",), ("u",)]
