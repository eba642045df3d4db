"""Train a linear toxicity classifier on the label model's posteriors and score documents with it.

The full corpus text is never shuffled: only texts in the bounded labeled sample are.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from shelfloom.llm.arrays import Texts, concat_ranges, to_list_array
from shelfloom.llm.corpus import (
    Columns,
    doc_id,
    map_texts,
    iter_text_batches,
    valid_text,
)
from shelfloom.llm.toxicity.label_model import N_VOTES, LabelModel
from shelfloom.llm.toxicity.mining import mine_lexicons
from shelfloom.llm.toxicity.regression import fit_soft_labels, sigmoid
from shelfloom.llm.toxicity.voters import (
    ABSTAIN,
    TOXIC,
    LABELING_FUNCTIONS,
    WINDOW_WORDS,
    LabelingFunctionSet,
    Terms,
    compute_votes,
)

_STEM_LENGTH = 5
_STEM_BUCKETS = 1 << 16
_N_FEATURES = _STEM_BUCKETS + 3 * len(LABELING_FUNCTIONS)
# Relative term frequency that corresponds to a feature value of 1.
_UNIT_FREQUENCY = 0.1
_PLACE_VALUES = N_VOTES ** np.arange(len(LABELING_FUNCTIONS))


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over hashed stem frequencies and each labeling function's vote and hit density.

    Votes and densities come from a text's densest window. Stem frequencies are averaged between the
    whole text and its most abusive window, so surrounding clean text cannot mask a toxic passage.
    """

    panel: LabelingFunctionSet
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        max_training_rows: int = 50_000,
        max_terms: int = 10_000,
    ) -> "ToxicityModel":
        """Fit the model on ``documents`` and optional ``labels`` (``doc_id``, ``toxic``).

        Up to ``max_terms`` lexicon terms are mined from up to ``max_training_rows`` labels. The
        label model is fitted to the votes on all documents, using all labels. The classifier is
        fitted to its posteriors on a sample of about ``max_training_rows`` documents.

        Labels with a null in either column or no matching document are ignored. Conflicting labels
        resolve to toxic. Without labels, only the built-in labeling functions are used.
        """
        texts_df = documents.select(doc_id(), valid_text())
        if labels is None:
            labels = texts_df.limit(0).withColumn("toxic", lit(0))
        valid_labels = labels.select(
            doc_id(), col("toxic").cast("boolean").alias("toxic")
        ).dropna()
        deduped_labels = valid_labels.groupBy("doc_id").agg(
            F.max("toxic").alias("toxic")
        )
        sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_training_rows
        )
        lf_set = LabelingFunctionSet(
            mine_lexicons(texts_df.join(broadcast(sampled_labels), "doc_id"), max_terms)
        )

        votes, counts, pattern_labels = _collect_vote_patterns(
            texts_df, deduped_labels, lf_set
        )
        label_model = LabelModel.fit(votes, counts, pattern_labels)
        n_texts = max(int(counts.sum()), 1)
        sample_df = texts_df.withColumn("draw", xxhash64("doc_id", "text")).filter(
            pmod("draw", lit(n_texts)) < max_training_rows
        )
        examples_df = _build_training_examples(sample_df, lf_set, label_model)
        p_clean, p_toxic = label_model.class_shares
        n_examples = min(n_texts, max_training_rows)
        prior_log_odds = np.log(p_toxic / p_clean)
        return cls(
            lf_set,
            label_model,
            *fit_soft_labels(examples_df, n_examples, _N_FEATURES, prior_log_odds),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and toxicity ``score`` in [0, 1], based only on its text.

        Null and empty texts score as having no toxicity signals, and long texts are not truncated.
        Ids may be null or duplicated, other columns are ignored, and empty input yields no rows.
        """

        def score_batch(texts: Texts, batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], self._scores(texts)

        texts_df = documents.select(doc_id(), valid_text())
        return map_texts(texts_df, score_batch, "doc_id long, score double")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""

        @arrow_udf("double")
        def score_toxicity(strings: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(list(map(self._scores, iter_text_batches(strings))))
            )

        return documents.filter(score_toxicity(valid_text()) < threshold)

    def _scores(self, texts: Texts) -> np.ndarray:
        _, text_indices, feature_indices, values = _extract_features(texts, self.panel)
        weighted_sums = np.bincount(
            text_indices, self.weights[feature_indices] * values, len(texts)
        )
        return sigmoid(weighted_sums + self.intercept)


def _collect_vote_patterns(
    texts_df: DataFrame, labels: DataFrame, lf_set: LabelingFunctionSet
) -> tuple[np.ndarray, ...]:
    """Count texts by vote pattern and label. The labeling function count bounds the result size."""

    def encode_vote_patterns(texts: Texts, batch: pa.RecordBatch) -> Columns:
        terms = Terms.of(texts)
        return (
            batch["doc_id"],
            compute_votes(lf_set.hits(texts, terms), terms.counts) @ _PLACE_VALUES,
        )

    votes_df = map_texts(
        texts_df, encode_vote_patterns, "doc_id long, pattern long"
    ).join(labels, "doc_id", "left")
    table = (
        votes_df.groupBy("pattern", col("toxic").cast("double").alias("toxic"))
        .count()
        .toArrow()
    )
    table = table.sort_by([("pattern", "ascending"), ("toxic", "ascending")])
    patterns, pattern_labels, counts = (column.to_numpy() for column in table.columns)
    return patterns[:, None] // _PLACE_VALUES % N_VOTES, counts, pattern_labels


def _extract_features(
    texts: Texts, lf_set: LabelingFunctionSet
) -> tuple[np.ndarray, ...]:
    """Return votes and COO-format features (text, feature, value). Duplicates must be summed."""
    terms = Terms.of(texts)
    hits = lf_set.hits(texts, terms)
    votes, (starts, sizes) = compute_votes(hits, terms.counts), lf_set.passages(terms)
    densities = np.tanh(
        hits * _length_norm(np.minimum(terms.counts, WINDOW_WORDS))[:, None]
    )
    lf_features = np.hstack([votes == TOXIC, votes == ABSTAIN, densities])
    stem_values = _length_norm(terms.counts)[terms.owners] / 2
    stem_values[concat_ranges(starts, sizes)] += np.repeat(
        _length_norm(sizes) / 2, sizes
    )
    text_indices, feature_indices = np.nonzero(lf_features)
    return (
        votes,
        np.concatenate([terms.owners, text_indices]),
        np.concatenate(
            [
                terms.hashes[_STEM_LENGTH] & _STEM_BUCKETS - 1,
                _STEM_BUCKETS + feature_indices,
            ]
        ),
        np.concatenate([stem_values, lf_features[text_indices, feature_indices]]),
    )


def _length_norm(n_words: np.ndarray) -> np.ndarray:
    return 1 / (1 + _UNIT_FREQUENCY * n_words)


def _build_training_examples(
    texts_df: DataFrame, lf_set: LabelingFunctionSet, label_model: LabelModel
) -> DataFrame:
    """Build sparse features for each text, with its posterior toxicity probability as ``label``."""

    def featurize_batch(texts: Texts, batch: pa.RecordBatch) -> Columns:
        votes, text_indices, feature_indices, values = _extract_features(texts, lf_set)
        flat_indices, inverse = np.unique(
            text_indices * _N_FEATURES + feature_indices, return_inverse=True
        )
        offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * _N_FEATURES)
        buckets = to_list_array(offsets, (flat_indices % _N_FEATURES).astype(np.int32))
        weights = to_list_array(
            offsets, np.bincount(inverse, values).astype(np.float32)
        )
        return batch["draw"], buckets, weights, label_model.posterior(votes)

    schema = "draw long, buckets array<int>, weights array<float>, label double"
    return map_texts(texts_df, featurize_batch, schema)
