"""Tests of holdout accuracy, data leakage, model persistence and degenerate inputs."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from shelfloom import skew
from shelfloom.cli import available_queries
from shelfloom.models.categories import predict_categories
from shelfloom.models.factors import AffinityModel, RatingModel
from shelfloom.models.imputation import estimate_prices, estimate_ratings
from shelfloom.models.least_squares import LeastSquares
from shelfloom.models.liking import LikingModel
from shelfloom.models.sentiment import SentimentModel
from shelfloom.models.text_structure import TextClusters, load_matrix
from shelfloom.models.topics import Topics
from shelfloom.operators.evaluation import ranking_metrics
from shelfloom.operators.review_stats import rating_totals, split_by_time
from shelfloom.plans import learning
from shelfloom.plans.features_sql import PRODUCT_FEATURES
from shelfloom.plans.inputs import read_catalog, read_products, read_reviews
from shelfloom.plans.recommendations_sql import POPULARITY_BACKTEST
from shelfloom.session import configured
from shelfloom.settings import HOLDOUT_START
from tests.builders import (
    make_cleaned_catalog,
    make_cleaned_reviews,
    make_catalog_record,
    make_review,
    make_skewed_reviews,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparison import assert_same_table, run_sql, to_normalized_matrix
from tests.effort import measured

USER_PRODUCT_KEYS = ["user_id", "parent_asin"]


@pytest.fixture(scope="module")
def split(spark, tables):
    return split_by_time(read_reviews(spark, tables))


@pytest.fixture(scope="module")
def past(split):
    return split[0].toPandas()


@pytest.fixture(scope="module")
def later(split):
    return split[1].toPandas()


@pytest.fixture(scope="module")
def unit_vectors(tables):
    records = (
        run_sql(PRODUCT_FEATURES, tables)
        .to_pandas()
        .set_index("record_no")
        .sort_index()
    )
    matrix = to_normalized_matrix(records.tfidf_buckets, records.tfidf_weights)
    return matrix[matrix.any(axis=1)]


def rmse(errors) -> float:
    return math.sqrt((errors**2).mean())


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def assert_full_unseen_recommendations(
    recs: pd.DataFrame, history: pd.DataFrame
) -> None:
    assert set(recs.user_id) == set(history.user_id)
    assert (
        recs.merge(history, on=USER_PRODUCT_KEYS).empty
        and not recs.duplicated(USER_PRODUCT_KEYS).any()
    )
    assert np.isfinite(recs.score).all()
    for _, user_recs in recs.sort_values("rank").groupby("user_id"):
        assert list(user_recs["rank"]) == list(range(1, 11))
        assert user_recs.score.is_monotonic_decreasing


def test_rating_model_beats_mean_baseline_with_salted_hot_keys(
    spark, tables, split, past, later, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 40)
    predictions = learning.rating_factor_model(
        spark, tables, output=str(tmp_path)
    ).toArrow()
    loaded_model = RatingModel.load(spark, f"{tmp_path}/rating_model")
    assert_same_table(loaded_model.predict(split[1]).toArrow(), predictions)
    scored = later.merge(
        predictions.to_pandas(), on=USER_PRODUCT_KEYS, validate="many_to_one"
    )
    assert len(scored) == len(later) and scored.predicted_rating.between(1, 5).all()
    seen_in_training = scored.user_id.isin(past.user_id) & scored.parent_asin.isin(
        past.parent_asin
    )
    assert scored.cold_start.equals(~seen_in_training)
    baseline_rmse = rmse(scored.rating - past.rating.mean())
    assert rmse(scored.rating - scored.predicted_rating) < 0.92 * baseline_rmse


@pytest.mark.parametrize(
    "query", [learning.rating_factor_model, learning.learned_ranking]
)
def test_holdout_ratings_do_not_leak_into_training(spark, tmp_path, query):
    def run_with_holdout_rating(rating):
        holdout = [
            make_review(f"u{n}", "p01", rating, timestamp=HOLDOUT_START)
            for n in range(70)
        ]
        tables_dir = write_tables(
            tmp_path / str(rating), reviews=make_skewed_reviews() + holdout
        )
        return query(spark, tables_dir).toArrow()

    assert_same_table(run_with_holdout_rating(1), run_with_holdout_rating(5))


def make_opposing_preference_groups(spark) -> tuple:
    """Return train and test reviews from two user groups with opposite preferences.

    The groups rate two product groups oppositely, so bias terms cannot explain the ratings.
    """
    rows = [
        make_review(f"u{user}", f"p{product}", 5 if (user + product) % 2 else 1)
        for user in range(60)
        for product in range(40)
    ]
    train_mask = np.random.default_rng(0).random(len(rows)) < 0.8
    subsets = (
        [row for row, is_train in zip(rows, train_mask) if is_train == flag]
        for flag in (True, False)
    )
    return tuple(make_cleaned_reviews(spark, subset) for subset in subsets)


def test_latent_factors_outperform_bias_only_model(spark):
    train_df, test_df = make_opposing_preference_groups(spark)
    model = RatingModel.fit(train_df)
    bias_only_model = replace(
        model, users=model.users.withColumn("factors", lit([0.0] * 8))
    )
    scored = [
        test_df.join(m.predict(test_df), USER_PRODUCT_KEYS).toPandas()
        for m in (model, bias_only_model)
    ]
    factor_rmse, bias_only_rmse = (
        rmse(pdf.rating - pdf.predicted_rating) for pdf in scored
    )
    assert factor_rmse < 0.7 and bias_only_rmse > 1.9


@pytest.mark.parametrize("confidence", [None, 40.0])
def test_salting_hot_keys_does_not_change_factors(spark, monkeypatch, confidence):
    pairs_df = rating_totals(
        make_cleaned_reviews(spark, make_skewed_reviews()), *USER_PRODUCT_KEYS
    )
    pairs_df = pairs_df.select(
        *USER_PRODUCT_KEYS, (col("rating_sum") - 3).alias("value")
    )
    solver = LeastSquares(4, 2, 0.1, confidence)
    unsalted_factors = [factors_df.toArrow() for factors_df in solver.fit(pairs_df)]
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(skew, "BYTES_PER_KEY", 0)
    monkeypatch.setattr("shelfloom.models.least_squares._CHUNK_ROWS", 5)
    assert all(skew.HotKeys.of_each(pairs_df, *USER_PRODUCT_KEYS))
    for salted_df, expected in zip(solver.fit(pairs_df), unsalted_factors):
        assert_same_table(salted_df.toArrow(), expected)


def test_factor_recommendations_are_personalized_and_beat_random(
    spark, tables, split, past
):
    recs_df = learning.factor_recommendations(spark, tables)
    recs = recs_df.toPandas()
    assert_full_unseen_recommendations(recs, past)
    assert recs.query("rank == 1").parent_asin.nunique() > 20
    random_recall = 10 / past.parent_asin.nunique()
    assert (
        ranking_metrics(recs_df, *split, [10]).first().mean_recall > 4 * random_recall
    )


def test_factor_recommendations_return_all_unseen_products_when_fewer_than_k(
    spark, tmp_path
):
    rows = [make_review("most", product) for product in "abc"] + [
        make_review("", "a"),
        make_review("", "a"),
    ]
    reviews_df = make_cleaned_reviews(spark, [*rows, make_review("loner", "d")])
    AffinityModel.fit(reviews_df, rank=3, iterations=3).save(str(tmp_path))
    model = AffinityModel.load(spark, str(tmp_path))
    user_factors = dict(collect_sorted_tuples(model.users))
    product_factors = dict(collect_sorted_tuples(model.products))
    unseen_pairs = [
        ("", "b"),
        ("", "c"),
        ("", "d"),
        *[("loner", p) for p in "abc"],
        ("most", "d"),
    ]
    assert collect_sorted_tuples(
        model.recommend(reviews_df), *USER_PRODUCT_KEYS, "score"
    ) == [
        (
            user,
            product,
            pytest.approx(
                np.dot(user_factors[user], product_factors[product]), abs=1e-9
            ),
        )
        for user, product in unseen_pairs
    ]


def test_liking_model_ranks_positive_holdout_reviews_higher(
    spark, tables, split, later, tmp_path
):
    result = learning.learned_ranking(spark, tables, output=str(tmp_path)).toArrow()
    loaded_model = LikingModel.load(spark, f"{tmp_path}/liking_model")
    assert_same_table(loaded_model.rank(split[1]).toArrow(), result)
    ranked = result.to_pandas()
    sorted_by_score = ranked.sort_values(
        ["score", "parent_asin"], ascending=[False, True]
    )
    assert (
        sorted_by_score.groupby("user_id").cumcount() + 1 == sorted_by_score["rank"]
    ).all()
    scored = later.merge(ranked, on=USER_PRODUCT_KEYS, validate="many_to_one")
    assert len(scored) == len(later) and scored.score.between(0, 1).all()
    assert roc_auc(scored.score, scored.rating >= 4) > 0.72


def test_hybrid_recommendations_are_complete_and_in_catalog(spark, tables):
    recs = learning.hybrid_recommendations(spark, tables).toPandas()
    assert_full_unseen_recommendations(recs, read_reviews(spark, tables).toPandas())
    assert recs.parent_asin.isin(
        read_products(spark, tables).toPandas().parent_asin
    ).all()


def test_sentiment_scores_positive_holdout_reviews_higher(spark, tables, later):
    scored = learning.review_sentiment(spark, tables).toPandas()
    assert len(scored) == len(later) and scored.sentiment.between(0, 1).all()
    assert roc_auc(scored.sentiment, scored.rating >= 4) > 0.88


def test_sentiment_depends_only_on_normalized_tokens(spark, tmp_path):
    train_rows = [
        make_review("u", "p", 5, text="süß straße"),
        make_review("u", "p", 1, title="awful"),
    ] * 5
    SentimentModel.fit(make_cleaned_reviews(spark, train_rows), 256).save(
        spark, str(tmp_path / "model")
    )
    rows = [
        make_review("a", "p", 1, text="süß, straße!"),
        make_review("b", "q", 5, title="SÜSS", text="STRASSE"),
        make_review("c", "p"),
    ]
    model = SentimentModel.load(spark, str(tmp_path / "model"))
    scores = dict(
        collect_sorted_tuples(
            model.score(make_cleaned_reviews(spark, rows)), "user_id", "sentiment"
        )
    )
    assert scores["a"] == scores["b"] > scores["c"] > 0


def test_estimated_ratings_beat_mean_baseline_without_target_leakage(
    spark, larger_tables
):
    estimates = learning.cold_start_ratings(spark, larger_tables).toPandas()
    estimates = estimates.set_index("parent_asin")
    assert estimates.estimated_rating.between(1, 5).all()
    rated = estimates.query("review_count > 0")
    assert (
        rmse(rated.avg_user_rating - rated.estimated_rating)
        < 0.93 * rated.avg_user_rating.std()
    )

    product = rated.avg_user_rating.idxmax()
    is_target = col("parent_asin") == product
    perturbed_df = read_reviews(spark, larger_tables).withColumn(
        "rating", when(is_target, 1).otherwise(col("rating"))
    )
    recomputed = (
        estimate_ratings(read_catalog(spark, larger_tables), perturbed_df)
        .where(is_target)
        .first()
    )
    assert recomputed.estimated_rating == pytest.approx(
        estimates.estimated_rating[product], rel=1e-9
    )


def test_estimated_prices_beat_mean_baseline(spark, larger_tables):
    estimates = learning.price_estimation(spark, larger_tables).toPandas()
    assert estimates.estimated_price.between(0, 10000, inclusive="neither").all()
    log_prices = np.log(
        estimates.query("price_clean > 0")[["price_clean", "estimated_price"]]
    )
    assert (
        rmse(log_prices.price_clean - log_prices.estimated_price)
        < 0.85 * log_prices.price_clean.std()
    )


def test_single_known_price_is_used_only_to_estimate_other_products(spark):
    rows = [
        make_catalog_record("a", price=1.0),
        make_catalog_record("a", price=8.0),
        make_catalog_record("b", average_rating=math.nan),
    ]
    estimates = collect_sorted_tuples(
        estimate_prices(make_cleaned_catalog(spark, rows))
    )
    assert estimates == [("a", 8.0, None), ("b", 0.0, pytest.approx(8.0))]


def test_categories_are_predicted_from_text(spark, tables):
    predictions = learning.category_prediction(spark, tables).toPandas()
    labelled = predictions[predictions.main_category.fillna("") != ""]
    assert predictions.predicted_category.isin(labelled.main_category).all()
    assert (labelled.main_category == labelled.predicted_category).mean() > 0.85


def test_category_prediction_handles_high_cardinality_labels(spark):
    rows = [
        make_catalog_record(
            f"p{n}",
            " ".join(f"{w}{n % 600}" for w in "wxyz"),
            main_category=f"c{n % 600}",
        )
        for n in range(3000)
    ]
    rows.append(make_catalog_record("only", "one of its kind", main_category="Own"))
    predictions = predict_categories(make_cleaned_catalog(spark, rows)).toPandas()
    assert (predictions.main_category == predictions.predicted_category).mean() > 0.95
    assert predictions.set_index("parent_asin").predicted_category["only"] != "Own"


def test_category_prediction_excludes_own_label(spark):
    rows = [
        make_catalog_record("a", "soap", main_category="Earlier"),
        make_catalog_record("a", "soap", main_category="Bath"),
        make_catalog_record("b", None, main_category=""),
    ]
    predictions = collect_sorted_tuples(
        predict_categories(make_cleaned_catalog(spark, rows))
    )
    assert predictions == [("a", "Bath", None), ("b", "", "Bath")]


def test_clusters_are_compact_and_distances_are_exact(
    spark, tables, unit_vectors, tmp_path
):
    clusters_df = learning.product_text_clusters(spark, tables, output=str(tmp_path))
    centroids = load_matrix(spark, f"{tmp_path}/cluster_centres")
    records = clusters_df.toPandas().set_index("record_no").sort_index()
    assert records.index.equals(unit_vectors.index)
    assert records.cluster_size.equals(
        records.groupby("cluster_id").distance.transform("size")
    )
    means = unit_vectors.groupby(records.cluster_id).mean()
    np.testing.assert_allclose(centroids[means.index], means, atol=1e-12)
    offsets = unit_vectors - means.loc[records.cluster_id].to_numpy()
    np.testing.assert_allclose(
        records.distance, np.linalg.norm(offsets, axis=1), atol=1e-9
    )
    nearest_cluster = (unit_vectors @ means.T - (means**2).sum(axis=1) / 2).idxmax(
        axis=1
    )
    assert (nearest_cluster == records.cluster_id).mean() > 0.97
    assert (records.distance**2).sum() < 0.8 * unit_vectors.var(ddof=0).sum() * len(
        records
    )


def test_clustering_handles_fewer_documents_than_clusters(spark):
    rows = [
        make_catalog_record("a", "soap"),
        make_catalog_record("a", "SOAP"),
        make_catalog_record("b", "oil"),
        make_catalog_record("blank"),
    ]
    records_df = TextClusters.fit(make_cleaned_catalog(spark, rows)).records
    assert collect_sorted_tuples(
        records_df, "parent_asin", "cluster_size", "distance"
    ) == [
        ("a", 2, 0.0),
        ("a", 2, 0.0),
        ("b", 1, 0.0),
    ]


def test_embeddings_match_truncated_svd(spark, tables, unit_vectors, tmp_path):
    records_df = learning.product_embeddings(spark, tables, output=str(tmp_path))
    components = load_matrix(spark, f"{tmp_path}/embedding_directions")
    np.testing.assert_allclose(components @ components.T, np.eye(32), atol=1e-9)
    embeddings = np.stack(records_df.toPandas().sort_values("record_no").embedding)
    np.testing.assert_allclose(embeddings, unit_vectors @ components.T, atol=1e-9)
    optimal_squared_norm = (np.linalg.svdvals(unit_vectors)[:32] ** 2).sum()
    assert (embeddings**2).sum() == pytest.approx(optimal_squared_norm)


@pytest.mark.parametrize(
    "name", [name for name in available_queries() if hasattr(learning, name)]
)
def test_empty_tables_produce_empty_results(spark, tmp_path, name):
    assert getattr(learning, name)(spark, write_tables(tmp_path)).isEmpty()


def test_unsupervised_topics_align_with_categories(spark, tables):
    products_df = read_products(spark, tables).select("parent_asin", "main_category")
    assignments = (
        learning.product_topics(spark, tables)
        .join(products_df, "parent_asin")
        .toPandas()
    )
    counts = pd.crosstab(assignments.main_topic, assignments.main_category)
    assert counts.max(axis=1).sum() > 1.5 * counts.sum().max()


def test_rare_term_topic_is_recovered_among_thousands_of_common_terms(spark):
    def make_word(index: int) -> str:
        return "".join("bcdfghjklm"[int(digit)] for digit in f"{index:04}")

    common_texts = [" ".join(map(make_word, range(n % 2, 5200, 2))) for n in range(80)]
    texts = common_texts + ["rare quaint odd scarce " * 60] * 30
    catalog_df = make_cleaned_catalog(
        spark, [make_catalog_record(f"p{n}", text) for n, text in enumerate(texts)]
    )
    topics = Topics.fit(catalog_df, k=6, n_terms=4, max_share=0.6)
    assert ["odd", "quaint", "rare", "scarce"] in map(sorted, topics.terms)


def test_topics_avoid_shuffling_individual_tokens_or_per_partition_matrices(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfloom.models.topics._MIN_TASK_PRODUCTS", 1)
    texts = [
        " ".join(f"w{(n * 20 + position) % 4000}" for position in range(200))
        for n in range(200)
    ]
    catalog_df = make_cleaned_catalog(
        spark, [make_catalog_record(f"p{n}", text) for n, text in enumerate(texts)]
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "100"}), measured(
        spark
    ) as metrics:
        topics = Topics.fit(catalog_df, k=2, iterations=2)
    assert metrics.rows_shuffled < 200 * len(texts)
    assert (
        topics.products.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    )


def test_overflow_terms_map_to_representative_term_of_their_bucket(spark):
    texts = (
        ["soap " * 9] * 30
        + ["razor " * 9] * 20
        + ["foam " * 9] * 3
        + ["blade " * 9] * 2
    )
    rows = [
        make_catalog_record(f"p{n}", f"the {text}")
        for n, text in enumerate([*texts, "unique"])
    ]
    topics = Topics.fit(
        make_cleaned_catalog(spark, rows), 2, 1, n_buckets=2, max_share=0.6
    )
    terms_by_product = {
        row.parent_asin: row.main_topic_terms for row in topics.products.collect()
    }
    assert [terms_by_product[f"p{n}"] for n in (0, 30, 50, 53, 55)] == [
        ["soap"],
        ["razor"],
    ] * 2 + [None]


def test_topics_recover_disjoint_vocabularies(spark):
    topic_texts = ["soap foam bath rinse", "blade razor shave trim"]
    rows = [
        make_catalog_record(
            f"p{n}", topic_texts[n % 2], features=[topic_texts[n % 2]] * 3
        )
        for n in range(60)
    ]
    topics = Topics.fit(
        make_cleaned_catalog(spark, [*rows, make_catalog_record("blank")]),
        2,
        4,
        max_share=0.6,
    )
    assert sorted(map(sorted, topics.terms)) == sorted(
        sorted(text.split()) for text in topic_texts
    )
    assignments = {row.parent_asin: row for row in topics.products.collect()}
    assert (assignments["blank"].topic_mix, assignments["blank"].main_topic) == (
        [0.5, 0.5],
        None,
    )
    for n in range(60):
        assert set(assignments[f"p{n}"].main_topic_terms) == set(
            topic_texts[n % 2].split()
        )
        assert sum(assignments[f"p{n}"].topic_mix) == pytest.approx(1)
