"""Known-answer tests for tokenization, hash buckets and TF-IDF weights."""

import math

import numpy as np
import pytest

from shelfloom.operators.search import MAX_PHRASE_CHARACTERS, search_products
from shelfloom.operators.tfidf import (
    CatalogVectors,
    TextWeights,
    vectors_to_arrays,
    with_term_counts,
    with_terms,
)
from tests.builders import (
    make_cleaned_catalog,
    make_catalog_record,
    collect_sorted_tuples,
)


def test_tokenization(spark):
    cases = {
        "Red  Soap, red ": ["red", "", "soap,", "red"],
        " a": ["", "a"],
        "a\tb\nc\x0bd": ["a", "b", "c", "d"],
        "a\u00a0b CRÈME": ["a\u00a0b", "crème"],
        "": [],
        None: [],
    }
    catalog = make_cleaned_catalog(
        spark, [make_catalog_record("p", title) for title in cases]
    )
    assert dict(collect_sorted_tuples(with_terms(catalog), "title", "words")) == cases


def test_term_counts_per_hash_bucket(spark):
    catalog = make_cleaned_catalog(
        spark, [make_catalog_record("p", "red soap café red", description=["oil"])]
    )
    (counts,) = with_term_counts(catalog).select("term_counts").first()
    assert dict(zip(counts.indices, counts.values)) == {
        35: 1,
        50: 1,
        52: 2,
        61: 1,
        372: 1,
    }


def test_zero_idf_bucket_is_stored_but_omitted_from_arrays(spark):
    catalog = make_cleaned_catalog(
        spark, [make_catalog_record("a", "soap"), make_catalog_record("b", "red soap")]
    )
    vectors = CatalogVectors.fit(catalog).records
    assert list(vectors.orderBy("record_no").first().tfidf_features.indices) == [50]
    assert collect_sorted_tuples(
        vectors_to_arrays(vectors), "parent_asin", "tfidf_buckets", "tfidf_weights"
    ) == [
        ("a", [], []),
        ("b", [52], [pytest.approx(math.log(3 / 2))]),
    ]


def test_weights_save_load_round_trip(spark, tmp_path):
    fitted = TextWeights.fit(
        make_cleaned_catalog(
            spark, [make_catalog_record("a", "soap"), make_catalog_record("b")]
        ),
        16,
    )
    fitted.save(spark, str(tmp_path / "weights"))
    loaded = TextWeights.load(spark, str(tmp_path / "weights"))
    assert (loaded.n_records, loaded.num_buckets) == (2, 16)
    np.testing.assert_array_equal(loaded.idf, fitted.idf)


def test_search_uses_latest_record_and_ignores_case(spark):
    rows = [
        make_catalog_record("a", "red soap"),
        make_catalog_record("a", "oil"),
        make_catalog_record("b", "red soap"),
        make_catalog_record("c"),
    ]
    catalog = CatalogVectors.fit(make_cleaned_catalog(spark, rows))
    results = search_products(catalog, ["RED Soap", "RED Soap", "absent"])
    assert collect_sorted_tuples(results) == [("RED Soap", 1, "b", pytest.approx(1))]
    with pytest.raises(ValueError):
        search_products(catalog, ["x" * (MAX_PHRASE_CHARACTERS + 1)])
