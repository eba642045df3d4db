"""Tests for the label model on simulated votes and the classifier on held-out documents.

The toxic texts and the slang they contain are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfloom.llm import queries
from shelfloom.llm.arrays import Texts
from shelfloom.llm.toxicity import voters
from shelfloom.llm.toxicity.classifier import ToxicityModel
from shelfloom.llm.toxicity.label_model import LabelModel
from shelfloom.llm.toxicity.voters import (
    CLEAN,
    TERM_LENGTHS,
    TOXIC,
    LABELING_FUNCTIONS,
    LabelingFunctionSet,
    Terms,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def generate_toxic_text(seed: int, words: list[str]) -> str:
    return f"{generate_text(seed, 60)} {' ka '.join(random.Random(seed).choices(words, k=3))}"


def test_counts_hits_per_labeling_function():
    lf_set = LabelingFunctionSet(dict.fromkeys(TERM_LENGTHS, np.empty(0, np.int64)))
    batch = Texts.of(
        pa.array(["You big idiot, GET OUT NOW!!! f**k… scum", "for you", "moron", ""])
    )
    hits = [
        dict(zip(LABELING_FUNCTIONS, row))
        for row in lf_set.hits(batch, Terms.of(batch)).tolist()
    ]
    lf_names = [
        "insults",
        "contempt",
        "direct_address",
        "masked_spelling",
        "shouting",
        "exclamations",
    ]
    assert [{lf_name: n for lf_name, n in row.items() if n} for row in hits] == [
        dict.fromkeys(lf_names, 1) | {"any_lexicon": 2},
        {},
        {"insults": 1, "any_lexicon": 1},
        {},
    ]


def test_label_model_estimates_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    y_true = rng.random(20_000) < 0.3
    votes = np.where(
        (rng.random((len(y_true), 5)) < accuracies) == y_true[:, None], TOXIC, CLEAN
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares[1] == pytest.approx(0.3, abs=0.02)


def test_correlated_weak_labeling_functions_do_not_outvote_accurate_ones():
    rng = np.random.default_rng(1)
    y_true = rng.random(4000) < 0.3
    is_correct = rng.random((len(y_true), 3)) < [0.9, 0.9, 0.7]
    votes = np.where(is_correct == y_true[:, None], TOXIC, CLEAN)[
        :, [0, 1, 2, 2, 2, 2, 2, 2]
    ]
    known_labels = np.where(np.arange(len(y_true)) < 400, y_true, np.nan)
    model = LabelModel.fit(votes, np.ones(len(y_true)), known_labels)
    assert model.correlations[2, 7] > 0.95 and abs(model.correlations[0, 2]) < 0.15
    assert model.posterior(np.array([[CLEAN] * 2 + [TOXIC] * 6]))[0] < 0.2


def test_learns_slang_from_labels_and_scores_edge_case_rows(spark):
    slang = [f"zorgl{suffix}" for suffix in ("a", "ed", "ing", "ous")]
    training_rows = [
        (n, generate_toxic_text(n, slang) if n % 8 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    training_df = make_documents_df(spark, training_rows + make_edge_case_rows())
    model = ToxicityModel.fit(
        training_df, spark.createDataFrame(labels, "doc_id long, toxic int"), 250
    )

    unseen_df = make_documents_df(
        spark,
        [
            (1, generate_toxic_text(1000, ["zorglesque"])),
            (2, generate_text(2, 9)),
            *make_edge_case_rows(),
        ],
    )
    scores = collect_sorted_tuples(model.score(unseen_df))
    assert len(scores) == unseen_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [1]
    non_toxic_df = model.drop_toxic(unseen_df)
    assert non_toxic_df.dtypes == unseen_df.dtypes
    assert collect_sorted_tuples(non_toxic_df, "doc_id", "text") == sort_rows(
        [(2, generate_text(2, 9)), *make_edge_case_rows()]
    )


def test_builtin_labeling_functions_detect_toxicity_without_labels(spark):
    insults = ["idiot", "moron", "scum", "trash"]
    rows = [
        (n, generate_toxic_text(n, insults) if n % 8 == 0 else generate_text(n, 60))
        for n in range(200)
    ]
    docs_df = make_documents_df(spark, rows)
    scores = collect_sorted_tuples(ToxicityModel.fit(docs_df).score(docs_df))
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(0, 200, 8))


@pytest.mark.parametrize(
    "sign, voter", [("idiot", "any_lexicon"), ("f**k", "masked_spelling")]
)
def test_labeling_function_distinguishes_dense_from_sparse_hits(sign, voter):
    lf_set = LabelingFunctionSet(dict.fromkeys(TERM_LENGTHS, np.empty(0, np.int64)))
    dense_text = "İİ " * 9_999 + f"{sign} ka " * 20 + "lo " * 10_000
    batch = Texts.of(pa.array([dense_text, f"{sign} {'ka ' * 1000}" * 20]))
    terms = Terms.of(batch)
    votes = voters.compute_votes(lf_set.hits(batch, terms), terms.counts)[
        :, LABELING_FUNCTIONS.index(voter)
    ]
    assert (votes == TOXIC).tolist() == [True, False]


def test_detects_toxic_passage_anywhere_in_long_document(spark):
    insults = ["idiot", "moron", "scum", "trash"]
    rows = [
        (n, generate_toxic_text(n, insults) if n % 8 == 0 else generate_text(n, 60))
        for n in range(200)
    ]
    words = generate_text(500, 20_000).split()
    passage = " ka lo ".join(insults * 37)
    texts = [
        " ".join([*words[:pos], passage, *words[pos:]])
        for pos in (0, 9_876, len(words))
    ]
    docs_df = make_documents_df(spark, list(enumerate([*texts, " ".join(words)])))
    scores = collect_sorted_tuples(
        ToxicityModel.fit(make_documents_df(spark, rows)).score(docs_df)
    )
    assert [score >= 0.5 for _, score in scores] == [True, True, True, False]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_model_fit_on_empty_corpus_predicts_non_toxic(spark, rows):
    model = ToxicityModel.fit(make_documents_df(spark, rows))
    assert model.score(make_documents_df(spark, [])).count() == 0
    assert model.score(make_documents_df(spark, [(1, "fine")])).first().score < 0.5


def test_query_precision_and_recall_on_held_out_documents(spark, larger_tables):
    labels_df = spark.read.parquet(f"{larger_tables}/labels.parquet")
    scores_df = (
        queries.toxicity_scores(spark, larger_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, toxic, is_prose = np.array(
        collect_sorted_tuples(scores_df, "predicted", "toxic", "quality"), bool
    ).T
    assert toxic[predicted].mean() > 0.95
    # Some low-quality documents are labeled toxic but contain no abusive words.
    assert predicted[toxic & is_prose].mean() > 0.98 and predicted[toxic].mean() > 0.9
