"""A corpus language model: byte-level context mixing with a word unigram baseline."""

import gc
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfloom.llm.arrays import Texts
from shelfloom.llm.corpus import arrow_schema, doc_id, text_bytes
from shelfloom.llm.scoring.lookup import with_contexts
from shelfloom.llm.scoring.mixer import ContextMixer
from shelfloom.llm.scoring.training import train_mixer
from shelfloom.llm.scoring.unigrams import (
    LOOKUP_COLUMNS,
    WORD_BATCH_BYTES,
    FrequentWords,
    Unigrams,
)
from shelfloom.session import configured

# Keep Arrow batches small: the executor and its Python worker both hold each batch, partly in
# several copies. A batch includes the row that reaches this limit, so the headroom usually lets it
# fit in a single word-counting batch.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(WORD_BATCH_BYTES * 31 // 32)
}


@dataclass(frozen=True)
class LanguageModel:
    """A context mixer and a unigram baseline trained on the same documents.

    Fitting shuffles no text. Scoring shuffles it once if there are too many contexts to broadcast.
    """

    mixer: ContextMixer
    unigrams: Unigrams

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_slot_bits: int = 23,
        n_frequent_words: int = 500_000,
    ) -> "LanguageModel":
        """Fit both models on the full ``text`` of every row.

        Nulls are treated as empty text, and rows are not deduplicated.

        The parameters only limit broadcast sizes and do not affect results. ``max_slot_bits`` caps
        the mixer's tables at two bytes per slot (see ``train_mixer``), and ``n_frequent_words``
        caps the vocabulary that is looked up without a join.
        """
        texts = documents.select(text_bytes())
        with configured(documents.sparkSession, _SMALL_BATCH_CONF):
            model = cls(
                train_mixer(texts, max_slot_bits), Unigrams.fit(texts, n_frequent_words)
            )
        # Spark only deletes the shuffle files from counting once their plans are garbage-collected.
        gc.collect()
        documents.sparkSession._jvm.System.gc()
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and both models' scores, including the end-of-text symbol.

        The mixer outputs ``bits`` (the code length of the text's ``n_bytes``), ``score`` (the same
        value as a log10 probability) and ``bits_per_byte`` (counting end-of-text as one byte). The
        baseline outputs ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (its
        log10 probability).

        Null or empty text is scored as end-of-text alone, and long texts are not truncated. Rows
        are scored independently, so ids may be null or duplicated. Other columns are ignored, and
        empty input returns no rows. A model fitted on no rows has an empty vocabulary and a
        ``base_score`` of 0.
        """
        texts, shared = with_contexts(
            documents.select(doc_id(), text_bytes()), self.mixer
        )
        words_broadcast = documents.sparkSession.sparkContext.broadcast(
            self.unigrams.frequent
        )
        weights = self.mixer.weights
        schema = f"doc_id long, n_bytes long, bits double, {LOOKUP_COLUMNS}"
        batch_schema = arrow_schema(schema)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            mixer = shared.mixer(weights)
            frequent_words = FrequentWords(words_broadcast.value)
            for batch, predictors in shared.runs(batches):
                batch_texts = Texts.of(batch["text"])
                bits = mixer.bits(batch_texts, predictors)
                columns = [
                    batch["doc_id"],
                    batch_texts.lengths,
                    bits,
                    *frequent_words.look_up(batch_texts),
                ]
                yield pa.record_batch(columns, schema=batch_schema)

        with configured(documents.sparkSession, _SMALL_BATCH_CONF):
            scored = self.unigrams.complete(texts.mapInArrow(score_partition, schema))
        # The scores are already materialized, so both broadcasts can be destroyed.
        shared.frequent.destroy()
        words_broadcast.destroy()
        bits = col("bits")
        return scored.withColumns(
            {
                "score": -math.log10(2) * bits,
                "bits_per_byte": bits / (col("n_bytes") + 1),
            }
        )
