"""Tests for context-mixing probabilities and training, and for the exact unigram baseline."""

import random
import tracemalloc
from collections import Counter
from math import isfinite, log
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import run_reference_sql, documents, prose
from tippool.llm import queries
from tippool.llm.bit_predictors import Tile, iter_events, batch_texts_by_length
from tippool.llm.context_counts import (
    Counts,
    Predictions,
    _merge_counts,
    count_contexts,
)
from tippool.llm.context_mixing import (
    _sample_distinct_texts,
    _Mixers,
    compute_code_lengths,
    score_with_context_model,
    train_context_model,
)
from tippool.llm.corpus import in_fold, read_corpus
from tippool.llm.unigrams import count_unigrams, score_with_unigrams

TRAINING_TEXTS = [prose(seed, 150) for seed in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    trained = train_context_model(documents(spark, TRAINING_TEXTS).repartition(5))
    counts = _merge_counts(trained.counts.stored.toArrow())
    return SimpleNamespace(trained=trained, weights=trained.weights, counts=counts)


def encode_texts(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def bits_per_byte(model, *texts):
    bits, sizes = compute_code_lengths(
        encode_texts(texts), model.weights, model.counts.predict
    )
    return bits / sizes


def assert_same_scores(actual_rows, expected_rows):
    def sort_key(row):
        return str(row[:-1]), row[-1]

    for actual, expected in zip(
        sorted(actual_rows, key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=True,
    ):
        assert actual[:-1] == expected[:-1] and actual[-1] == pytest.approx(
            expected[-1], rel=1e-9
        )


def test_merged_partition_counts_match_global_counts(model):
    counts = Counts.of(encode_texts(TRAINING_TEXTS))
    assert np.array_equal(model.counts.events, counts.events)
    assert np.array_equal(model.counts.times, counts.times)


def test_counts_do_not_collide_across_millions_of_contexts(spark):
    # Use random letters so that nearly every 5-byte context is unique.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000)) for _ in range(500)
    ]
    counts = _merge_counts(count_contexts(documents(spark, texts)).stored.toArrow())
    assert np.count_nonzero(np.diff(counts.events >> 8)) > 2**21

    def extract_ngrams(text):
        padded = f"\n\n\n\n\n{text}\n".encode()
        return [
            int.from_bytes(padded[i : i + 6], "big") for i in range(len(padded) - 5)
        ]

    def smoothed_count(prefix, shift):
        return (
            sum(
                ngram_counts[ngram]
                for ngram in range(prefix << shift, prefix + 1 << shift)
            )
            + 0.2
        )

    ngram_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    probe = texts[0][:99] + prose(1)
    expected = [
        round(
            8
            * log(
                smoothed_count(ngram >> shift, shift)
                / smoothed_count(ngram >> shift ^ 1, shift)
            )
        )
        for ngram in extract_ngrams(" ".join(probe.lower().split()))
        for shift in range(7, -1, -1)
    ]
    _, order5_events, _ = iter_events(encode_texts([probe]))
    assert counts.predict(order5_events).view(np.int8).tolist() == expected


@pytest.mark.parametrize("common_events", [0, 2000, 2**20])
def test_joined_and_broadcast_contexts_give_same_scores(spark, model, common_events):
    texts = [
        "",
        TRAINING_TEXTS[0],
        prose(500)[::-1],
        *(prose(seed, seed) for seed in range(300, 320)),
    ]
    scored_df = score_with_context_model(
        documents(spark, texts), model.trained, common_events
    )
    actual = [row.bits_per_byte for row in sorted(scored_df.collect())]
    assert actual == pytest.approx(bits_per_byte(model, *texts), rel=1e-9)


@pytest.mark.parametrize("text", ["", prose(500, 60), prose(500, 30) * 3])
def test_next_byte_probabilities_sum_to_one(model, text):
    ((_, (tile,)),) = batch_texts_by_length(encode_texts([text]))
    data = tile.data.repeat(256, axis=0)
    length = tile.lengths[0]
    Tile(data, tile.lengths).symbols[:, length - 1] = np.arange(256)
    guesses = tile.guesses.repeat(256, axis=0)
    predict = model.counts.predict
    prefix_bits, total_bits = (
        _Mixers(model.weights, 256).read(
            Tile(data, np.full(256, size), guesses), predict
        )
        for size in (length - 1, length)
    )
    assert np.exp2(prefix_bits - total_bits).sum() == pytest.approx(1)


def test_unseen_text_bits_per_byte_is_between_repeated_and_reversed(model):
    unseen_bpb, reversed_bpb, repeated_bpb = bits_per_byte(
        model, prose(500), prose(500)[::-1], prose(500) * 9
    )
    assert 3 * repeated_bpb < unseen_bpb < 2.5 < reversed_bpb / 2


@pytest.mark.parametrize(
    "passage",
    [prose(500, 3000) + " ", "".join(prose(500).split())],
    ids=["far", "unspaced"],
)
def test_long_range_and_unspaced_repeats_compress_well(model, passage):
    single_bpb, repeated_bpb = bits_per_byte(model, passage, passage * 9)
    assert 3 * repeated_bpb < single_bpb


def test_match_model_predicts_from_latest_12_byte_match():
    text = "".join(random.Random(0).choices("ab", k=40_000))
    padded = "\n" * 12 + text + "\n"
    next_byte_by_context = {}
    expected = []
    for i in range(len(text) + 1):
        expected.append(next_byte_by_context.get(padded[i : i + 12], 256))
        next_byte_by_context[padded[i : i + 12]] = ord(padded[i + 12])
    ((_, tiles),) = batch_texts_by_length(encode_texts([text]))
    assert [guess for tile in tiles for guess in tile.guesses[tile.live]] == expected


def test_mixer_and_probability_map_adapt_to_out_of_distribution_text(
    model, monkeypatch
):
    reversed_text = prose(500, 6000)[::-1]
    fully_adaptive_bpb = bits_per_byte(model, reversed_text)
    monkeypatch.setattr("tippool.llm.context_mixing._MAP_PRIOR_BITS", 1e30)
    mixer_only_bpb = bits_per_byte(model, reversed_text)
    monkeypatch.setattr("tippool.llm.context_mixing._LEARNING_RATE", 0)
    assert fully_adaptive_bpb < mixer_only_bpb < bits_per_byte(model, reversed_text)


def test_mixer_warms_up_when_all_texts_are_long(spark):
    weights = train_context_model(
        documents(spark, [prose(n, 3000) for n in range(3)])
    ).weights
    assert not np.allclose(weights, 0.3)


def test_warmup_sample_ignores_duplicates(spark):
    baseline, with_duplicates = (
        _sample_distinct_texts(documents(spark, TRAINING_TEXTS * n), 20)
        for n in (1, 30)
    )
    assert baseline == with_duplicates and len(with_duplicates.unique()) == 20


def test_scores_are_independent_of_batching(model):
    texts = [
        "",
        prose(1, 6000),
        "x" * 2**14,
        *(prose(seed, seed) for seed in range(100)),
    ]
    unbatched_scores = [bits_per_byte(model, text)[0] for text in texts]
    assert bits_per_byte(model, *texts) == pytest.approx(unbatched_scores, rel=1e-9)


def test_edge_case_rows_have_exact_unigram_and_finite_context_scores(spark, odd_corpus):
    columns, expected = run_reference_sql(odd_corpus, "unigram_scores")
    rows = queries.language_model_scores(spark, odd_corpus).collect()
    assert_same_scores([row[: len(columns)] for row in rows], expected)
    assert all(
        isfinite(row.score) and row.score < 0 < row.bits_per_byte for row in rows
    )


def test_joined_and_broadcast_unigrams_give_same_scores(spark, odd_corpus):
    docs = read_corpus(spark, odd_corpus)
    scored_df = score_with_unigrams(
        docs, count_unigrams(docs.filter(~in_fold(0, 10))), common_words=50
    )
    expected = [
        (row[0], row[3], row[5])
        for row in run_reference_sql(odd_corpus, "unigram_scores")[1]
    ]
    assert_same_scores(
        scored_df.select("doc_id", "n_known", "base_score").collect(), expected
    )


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert queries.language_model_scores(spark, empty_corpus).isEmpty()


def test_summing_counts_uses_less_memory_than_input_size():
    events = np.unique(
        np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    )
    parts = [Counts(events, np.full(len(events), n)) for n in range(10)]
    tracemalloc.start()
    total = Counts.total(parts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(total.events, events) and set(total.times) == {45}
    assert (
        peak_bytes < sum(part.events.nbytes + part.times.nbytes for part in parts) / 2
    )


def test_predict_returns_stored_logits_and_zero_for_unknown_events():
    events = np.unique(
        np.random.default_rng(0).integers(2**64, size=300_000, dtype=np.uint64)
    )
    logits = np.arange(len(events), dtype=np.uint64)
    logits[::2] = 0
    assert np.array_equal(
        Predictions(events[1::2], logits[1::2]).predict(events), logits
    )


def test_prediction_lookups_are_cached(model):
    lookup_sizes = []

    def predict(events):
        lookup_sizes.append(len(events))
        return model.counts.predict(events)

    _, sizes = compute_code_lengths(
        encode_texts(prose(n, 500) for n in range(400)), model.weights, predict
    )
    assert sum(lookup_sizes) < sizes.sum() / 2


def test_unigram_lookup_and_context_mixing_run_in_separate_tasks(
    spark, odd_corpus, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    queries.language_model_scores(spark, odd_corpus)
    (lookup_plan,) = (plan for plan in plans if "ArrowEvalPython" in plan)
    assert "InArrow" not in lookup_plan
