"""Tests for quality counts, the label model, and verdicts against SQL and known ground truth."""

import random
from collections import Counter

import pytest

from tests.llm.support import run_reference_sql, documents, prose, write_corpus
from tests.support import row_multiset
from tippool.llm import queries
from tippool.llm.corpus import read_corpus
from tippool.llm.label_model import BAD, fit_label_model
from tippool.llm.quality import drop_low_quality, evaluate_quality


def test_edge_case_counts_match_reference_sql(spark, odd_corpus):
    columns, expected = run_reference_sql(odd_corpus, "quality_counts")
    assert row_multiset(
        queries.quality_verdicts(spark, odd_corpus), *columns
    ) == Counter(expected)


def test_overlapping_repeats_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n"], [4, 3, 1], k=n % 40))
        for n in range(200)
    ]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts))
    columns, expected = run_reference_sql(corpus_dir, "quality_counts")
    assert row_multiset(
        queries.quality_verdicts(spark, corpus_dir), *columns
    ) == Counter(expected)


def test_label_model_recovers_accuracies_from_unlabelled_votes(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = rng.choices([1, -1], [0.7, 0.3], k=20_000)
    votes = [
        [
            label * rng.choices([1, -1, 0], [accuracy, 1 - accuracy, 0.5])[0]
            for accuracy in accuracies
        ]
        for label in true_labels
    ]
    model = fit_label_model(
        spark.createDataFrame(zip(votes), "votes array<int>"), len(accuracies)
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_filter_tolerates_one_rule_failure_but_not_multiple(spark):
    # Synthetic low-quality text: every word is followed by symbols.
    noisy_text, text_with_separator = (
        prose(1).replace(" ", "### "),
        prose(2, 200) + "\n" + "*" * 25,
    )
    docs = documents(
        spark, [noisy_text, text_with_separator, None, *map(prose, range(3, 30))]
    )
    verdicts = evaluate_quality(docs).verdicts.orderBy("doc_id").collect()
    assert BAD in verdicts[1].votes
    assert [row.doc_id for row in verdicts if not row.kept] == [0, 2]
    assert row_multiset(drop_low_quality(docs)) == row_multiset(
        docs.filter("doc_id NOT IN (0, 2)")
    )


def test_verdicts_agree_with_held_out_labels(spark, medium_data):
    verdicts = queries.quality_verdicts(spark, medium_data.path).filter(
        "NOT base_failed"
    )
    labelled_df = verdicts.join(
        read_corpus(spark, medium_data.path, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(labelled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_empty_corpus_returns_no_verdicts(spark, empty_corpus):
    assert queries.quality_verdicts(spark, empty_corpus).isEmpty()
