"""Tests for context mixing normalization and training, and for the unigram baseline."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfloom.llm import queries
from shelfloom.llm.arrays import Texts
from shelfloom.llm.corpus import is_held_out, text_bytes
from shelfloom.llm.scoring import lookup, predictors, training, unigrams
from shelfloom.llm.scoring.contexts import Sequences
from shelfloom.llm.scoring.index import Index
from shelfloom.llm.scoring.mixer import PRIOR_WEIGHTS
from shelfloom.llm.scoring.model import LanguageModel
from shelfloom.session import configured
from tests.builders import collect_sorted_tuples
from tests.effort import measured
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

CORPUS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(60)]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        make_documents_df(spark, CORPUS + make_edge_case_rows()), n_frequent_words=50
    )


@pytest.fixture(scope="module")
def model_without_broadcast(spark) -> LanguageModel:
    return LanguageModel.fit(
        make_documents_df(spark, CORPUS + make_edge_case_rows()), max_slot_bits=0
    )


def bits(mixer, texts: list) -> np.ndarray:
    return mixer.bits(Texts.of(pa.array(texts)))


def assert_matches_baseline(
    scores, training_rows: list[tuple], rows: list[tuple]
) -> int:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total, expected = counts.total() + 0.1 * (len(counts) + 1), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), score)
        )
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores]
    actual, expected = (
        sorted(records, key=lambda r: (str(r[0]), r[3]))
        for records in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    return counts.total()


def test_text_probabilities_sum_to_one(spark):
    rows = [(doc_id, ["", "a", "b", "ab"][doc_id % 4]) for doc_id in range(4000)]
    mixer = training.train_mixer(
        make_documents_df(spark, rows).select(text_bytes()), 16
    )
    single_bytes = [bytes([byte]) for byte in range(256)]
    texts = [
        b"",
        *single_bytes,
        *(first + second for first in single_bytes for second in single_bytes),
    ]
    assert 0.99 < np.exp2(-bits(mixer, texts)).sum() <= 1 + 1e-5


def test_scores_are_independent_of_batching(model):
    texts = [
        generate_text(100, 900),
        "",
        generate_text(100, 900),
        "ka",
        generate_text(101, 50),
    ]
    unbatched_bits = [bits(model.mixer, [text])[0] for text in texts]
    assert bits(model.mixer, texts) == pytest.approx(unbatched_bits, rel=1e-6)


def test_model_learns_corpus_and_adapts_to_input(model):
    in_domain = generate_text(100, 300).encode()
    noise = np.random.default_rng(0).bytes(2000)
    in_domain_bits, noise_bits, repeated_bits = bits(
        model.mixer, [in_domain, noise, noise * 10]
    )
    assert in_domain_bits / len(in_domain) < 2.2 and 7.9 < noise_bits / len(noise) < 16
    assert repeated_bits < 2 * noise_bits


def test_partial_count_aggregation_produces_same_tables(spark, model, monkeypatch):
    monkeypatch.setattr(training, "_BYTES_PER_TEAM", 200_000)
    mixer = training.train_mixer(
        make_documents_df(spark, CORPUS + make_edge_case_rows(), 8).select(
            text_bytes()
        ),
        23,
    )
    assert all(map(np.array_equal, mixer.tables, model.mixer.tables))


@pytest.mark.parametrize("max_slot_bits", [0, 12])
def test_scores_are_independent_of_broadcast_limit(spark, model, max_slot_bits):
    capped_model = LanguageModel.fit(
        make_documents_df(spark, CORPUS + make_edge_case_rows()), max_slot_bits
    )
    docs_df = make_documents_df(
        spark,
        [
            *CORPUS[:5],
            (70, generate_text(70, 300)),
            (71, "qxzj"),
            *make_edge_case_rows(),
        ],
    )
    actual, expected = (
        collect_sorted_tuples(lm.score(docs_df), "doc_id", "bits")
        for lm in (capped_model, model)
    )
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1] for row in actual] == pytest.approx(
        [row[1] for row in expected], rel=1e-6
    )
    assert capped_model.mixer.rare.count() > 0
    assert capped_model.score(make_documents_df(spark, [])).count() == 0


def test_rare_contexts_are_not_shuffled_per_document(spark, model_without_broadcast):
    def count_shuffled_rows(n_texts: int) -> int:
        docs_df = make_documents_df(
            spark, [(n, generate_text(n, 50)) for n in range(n_texts)], 1
        )
        with measured(spark) as metrics:
            texts_df = docs_df.select("doc_id", text_bytes())
            joined_df, _ = lookup.with_contexts(texts_df, model_without_broadcast.mixer)
            joined_df.write.format("noop").mode("overwrite").save()
        return metrics.rows_shuffled

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(300) - count_shuffled_rows(60) < 2 * (300 - 60)


def test_scores_are_independent_of_bundle_and_batch_size(
    spark, model, model_without_broadcast, monkeypatch
):
    # Synthetic strings that share almost no contexts with the training data.
    rows = [
        *CORPUS[:9],
        (70, "QXZJ"),
        (71, "\x01\x02"),
        *make_edge_case_rows(),
        *make_edge_case_rows()[:3],
    ]
    expected = collect_sorted_tuples(
        model.score(make_documents_df(spark, rows)), "doc_id", "bits"
    )
    monkeypatch.setattr(lookup, "_BUNDLE_BYTES", 50_000)
    monkeypatch.setattr(lookup, "_RECORDS_AT_ONCE", 20)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_sorted_tuples(
            model_without_broadcast.score(make_documents_df(spark, rows)),
            "doc_id",
            "bits",
        )
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1] for row in actual] == pytest.approx(
        [row[1] for row in expected], rel=1e-6
    )


def test_scores_bundle_without_rare_contexts(spark):
    docs_df = make_documents_df(
        spark, [*((n, "ka lo") for n in range(100, 200)), *CORPUS[:1]]
    )
    capped_model = LanguageModel.fit(docs_df, 10)
    full_model = LanguageModel.fit(docs_df)
    (row,) = capped_model.score(make_documents_df(spark, [(1, "ka lo")])).collect()
    assert capped_model.mixer.rare.count() > 0
    assert row.bits == pytest.approx(bits(full_model.mixer, ["ka lo"])[0], rel=1e-6)


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    def get_max_batch_bytes(texts_df, _) -> int:
        sizes_df = texts_df.mapInArrow(
            lambda batches: (
                pa.record_batch({"size": [batch.nbytes]}) for batch in batches
            ),
            "size long",
        )
        return sizes_df.agg(F.max("size")).first()[0]

    monkeypatch.setattr("shelfloom.llm.scoring.model.train_mixer", get_max_batch_bytes)
    docs_df = spark.range(0, 2000, 1, 1).select(lit("ka lo " * 2000).alias("text"))
    assert LanguageModel.fit(docs_df).mixer < 5 << 20


def test_symbol_counts_are_exact_per_context(spark, monkeypatch):
    monkeypatch.setattr(training, "_EVENTS_AT_ONCE", 500)
    # Random text, so most contexts occur only once.
    rows = [(n, np.random.default_rng(n).bytes(300).hex(" ", 3)) for n in range(20)]
    counts_by_context = defaultdict(Counter)
    for _, text in rows:
        for pos, symbol in enumerate([*text.encode(), 256]):
            word = text[:pos].rpartition(" ")[2] or text[:pos][-1:]
            for context in enumerate([text[:pos][-2:], text[:pos][-4:], word]):
                counts_by_context[context][symbol] += 1
    rare_contexts = training.train_mixer(
        make_documents_df(spark, rows).select(text_bytes()), 0
    ).rare.collect()
    actual = [np.frombuffer(row.followers, "<i8").tolist() for row in rare_contexts]
    actual = [[divmod(value, 512)[::-1] for value in packed] for packed in actual]
    assert sorted(actual) == sorted(
        sorted(counts.items()) for counts in counts_by_context.values()
    )


def test_collecting_tables_has_low_memory_overhead(spark, model):
    # Random text, to produce many distinct contexts.
    rows = [(n, np.random.default_rng(n).bytes(5000).hex(" ", 4)) for n in range(40)]
    texts_df = make_documents_df(spark, rows).select(text_bytes())
    trees = model.mixer.trees
    contexts_df = training._count_contexts(texts_df, trees, 450_000).localCheckpoint()
    tracemalloc.start()
    tables = training._build_mixer(trees, contexts_df, PRIOR_WEIGHTS, 23).tables
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (np.diff(tables.contexts.astype(object)) > 0).all()
    assert peak < 1.35 * sum(array.nbytes for array in tables)


def test_initial_weights_are_learned_from_training_data(spark, tables, model):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    mixer = training.train_mixer(
        docs_df.filter(~is_held_out(10)).select(text_bytes()), 23
    )
    held_out = [row.text for row in docs_df.filter(is_held_out(10)).collect()]
    for other_weights in (PRIOR_WEIGHTS, model.mixer.weights):
        assert (
            bits(mixer, held_out).sum()
            < bits(replace(mixer, weights=other_weights), held_out).sum()
        )


def test_model_adapts_within_100_bytes(model):
    texts = Texts.of(pa.array([generate_text(100, 50)[:100][::-1]]))
    assert model.mixer.bits(texts)[0] < 0.999 * model.mixer.derivatives(texts)[
        0
    ] / math.log(2)


@pytest.mark.parametrize("n_shared", [8, 16, 100])
def test_word_context_covers_entire_word(n_shared):
    texts = Texts.of(
        pa.array([prefix + "x" * n_shared for prefix in ("a", "b", "ka lo a")])
    )
    sequences = Sequences(texts)
    word_key, other_word_key, same_word_key = sequences.contexts()[
        -1, sequences.offsets[1:] - 1
    ]
    assert word_key == same_word_key != other_word_key


def test_table_lookups_are_cached_across_batches(model):
    reads = []

    class ReadTrackingArray(np.ndarray):
        def take(self, indices, **kwargs):
            reads.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    tables = model.mixer.tables._replace(
        entries=model.mixer.tables.entries.view(ReadTrackingArray)
    )
    shared_tables = lookup.SharedTables(
        model.mixer.trees, SimpleNamespace(value=tables), is_whole=True
    )
    batches = (
        pa.record_batch({"text": [generate_text(seed, 20_000)]})
        for seed in range(100, 110)
    )
    reads_per_batch = []
    for batch, contexts in shared_tables.runs(batches):
        reads.clear()
        shared_tables.mixer(PRIOR_WEIGHTS).bits(Texts.of(batch["text"]), contexts)
        reads_per_batch.append(sum(reads))
    assert 0 < reads_per_batch[-1] < reads_per_batch[0] / 3


def test_cache_eviction_and_collisions_do_not_change_scores(model, monkeypatch):
    texts = [generate_text(seed, 400) for seed in range(100, 104)]
    expected = [bits(model.mixer, [text])[0] for text in texts]
    monkeypatch.setattr(predictors, "_SLOT_BITS", 6)
    monkeypatch.setattr(predictors, "_KEPT_BYTES", 30_000)
    monkeypatch.setattr(predictors, "_SYMBOLS_AT_ONCE", 100)
    cache = predictors.Predictors(model.mixer.trees, model.mixer.tables)
    assert [
        model.mixer.bits(Texts.of(pa.array([text])), cache)[0] for text in texts
    ] == expected


@pytest.mark.parametrize("slot_bits", [1, 8, 19])
def test_counts_ngrams_despite_hash_slot_collisions(monkeypatch, slot_bits):
    monkeypatch.setattr(training, "_GRAM_SLOT_BITS", slot_bits)
    batches = [
        Texts.of(pa.array([text for _, text in rows]))
        for rows in (CORPUS, make_edge_case_rows())
    ]
    events = [
        sequences.contexts() | sequences.symbols
        for sequences in map(Sequences, batches)
    ]
    expected = np.unique(np.concatenate(events, axis=None), return_counts=True)
    (actual,) = training._sums(training._tallies(batches))
    assert all(map(np.array_equal, actual, expected))


def test_match_model_uses_latest_12_byte_match_in_same_text():
    texts = [
        generate_text(1, 30) * 3,
        "",
        generate_text(1, 30),
        "x" * 100,
        generate_text(2, 12_000),
        "ka",
    ]
    sequences = Sequences(Texts.of(pa.array(texts)))
    expected = []
    for text in map(str.encode, texts):
        last_transitions = {}
        for pos in range(len(text) + 1):
            context = text[max(pos - 12, 0) : pos]
            expected.append(last_transitions.get(context, -1))
            last_transitions[context] = sequences.transitions[len(expected) - 1]
    assert sequences.recalled().tolist() == expected


@pytest.mark.parametrize("n_spread", [0, 1, 1000])
def test_index_finds_uniform_and_clustered_keys(n_spread):
    uniform_keys = np.random.default_rng(0).integers(-(2**63), 2**63, n_spread)
    keys = np.unique(np.append(uniform_keys, [-(2**63), *range(-60, 60, 3), 2**63 - 1]))
    lookup_keys = np.concatenate([keys, keys ^ 1, keys ^ 1 << 62])
    positions = {key: pos for pos, key in enumerate(keys.tolist())}
    assert Index(keys).find(lookup_keys).tolist() == [
        positions.get(key, -1) for key in lookup_keys.tolist()
    ]
    assert (Index(keys[:0]).find(lookup_keys) == -1).all()


def test_word_hash_collision_falls_back_to_join(monkeypatch):
    monkeypatch.setattr(unigrams, "_hashes", lambda words: Texts.of(words).lengths)
    frequent = unigrams.FrequentWords(
        pa.table({"word": [b"kalomirute", b"ka"], "count": [3, 5]})
    )
    n_words, gain, rare = frequent.look_up(
        Texts.of(pa.array(["kalomirute kalomiruka Ka van"]))
    )
    assert (n_words.tolist(), rare.to_pylist()) == ([4], [[b"kalomiruka", b"van"]])
    assert gain == pytest.approx([math.log10(31) + math.log10(51)])


def test_both_models_score_edge_case_rows(spark, model):
    rows = [(1, " KA\x0bLo  unseen É\x1c \n"), (2, "x" * 3000), *make_edge_case_rows()]
    scores = model.score(make_documents_df(spark, rows)).collect()
    assert (
        assert_matches_baseline(scores, CORPUS + make_edge_case_rows(), rows)
        == model.unigrams.n_tokens
    )
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in scores)
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_model_fit_on_empty_corpus_can_score(spark):
    scores = (
        LanguageModel.fit(make_documents_df(spark, []))
        .score(make_documents_df(spark, CORPUS[:2]))
        .collect()
    )
    assert_matches_baseline(scores, [], CORPUS[:2])
    assert all(5 < row.bits_per_byte < 8.1 for row in scores)


def test_query_matches_baseline_and_compresses_held_out_texts(spark, tables):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text"
    )
    held_out = {
        doc_id: text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    scores = queries.context_mixing_scores(spark, tables).collect()
    n_tokens = assert_matches_baseline(
        scores, [row for row in rows if row[0] not in held_out], rows
    )
    assert {row.train_tokens for row in scores} == {n_tokens}
    assert {row.doc_id for row in scores if row.held_out} == set(held_out)
    n_bits = -sum(row.score for row in scores if row.held_out) / math.log10(2)
    assert n_bits < 0.85 * 8 * len(
        zlib.compress("".join(held_out.values()).encode(), 9)
    )
