"""Builders for small test datasets. All IDs, names and text are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfloom.operators.cleaning import clean_decoded_catalog, clean_decoded_reviews
from shelfloom.schemas import TABLES

MINUTE = 60_000
DAY = 24 * 60 * MINUTE


def make_review(
    user: str | None, product: str | None, rating: float | None = 5.0, **fields
) -> dict:
    return {"user_id": user, "parent_asin": product, "rating": rating, **fields}


def make_catalog_record(
    product: str | None, title: str | None = None, **fields
) -> dict:
    return {"parent_asin": product, "title": title, **fields}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an export table. Missing fields are null, and records are numbered in input order."""
    numbered = [{"record_no": n, "line_no": n, **row} for n, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(numbered, to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_lines_df(spark: SparkSession, values: Iterable[str]) -> DataFrame:
    return make_df(spark, "review_lines", [{"value": value} for value in values])


def make_cleaned_reviews(
    spark: SparkSession, rows: Iterable[dict], name: str = "reviews"
) -> DataFrame:
    return clean_decoded_reviews(make_df(spark, name, rows))


def make_cleaned_catalog(
    spark: SparkSession, rows: Iterable[dict], name: str = "products"
) -> DataFrame:
    return clean_decoded_catalog(make_df(spark, name, rows))


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write all export tables to ``directory`` and return its path. Omitted tables are empty."""
    directory.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def make_skewed_reviews(
    seed: int = 0, n_users: int = 60, n_products: int = 80
) -> list[dict]:
    """Generate random reviews with a hot product, heavy users, a review ring and edge cases."""
    rng = random.Random(seed)
    products = [f"p{i:02}" for i in range(n_products)]
    baskets = {"": products, "busy1": products[::2], "busy2": products[5:]}
    baskets |= {f"busy{n}": rng.sample(products, n_products // 2) for n in range(3, 8)}
    baskets |= {f"ring{n}": products[-7 + n % 2 :] for n in range(6)}
    for i in range(n_users):
        baskets[f"u{i}"] = ["p00", *rng.sample(products[:30], rng.randint(0, 7))]
    rows = [
        make_review(
            user, product, rng.randint(2, 10) / 2, timestamp=rng.randint(-2, 40) * DAY
        )
        for user, basket in baskets.items()
        for product in basket
    ]
    edge_cases = [
        make_review(None, "p01"),
        make_review("u1", None),
        make_review("u1", "p02", 0),
        make_review("p03", ""),
    ]
    return rows + rows[:20] + edge_cases
