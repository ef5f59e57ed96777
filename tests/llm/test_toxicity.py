"""Tests the toxicity classifier on held-out documents, unseen spellings and edge-case rows."""

import random
from collections import Counter
from string import ascii_lowercase
from zlib import crc32

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose, table, write_corpus
from tests.support import row_multiset
from tippool.llm import queries
from tippool.llm.corpus import read_corpus
from tippool.llm.toxicity import Training, drop_toxic, score_toxicity, train_toxicity

# Insults made up for the test.
INSULTS = ["grumblewort", "snarfblatt", "quizzlefop"]
TEXTS = [prose(n) + f" {INSULTS[n % 3]}" * 3 * (n % 4 == 0) for n in range(240)]
LABELS = [(n, int(n % 4 == 0)) for n in range(240)]


def test_held_out_recall_and_false_positive_rate(spark, medium_data):
    scores_df = queries.toxicity_scores(spark, medium_data.path).filter("held_out")
    labelled_df = scores_df.join(
        read_corpus(spark, medium_data.path, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(labelled_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 0
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_subword_embeddings_generalise_to_unseen_misspellings(spark):
    model = train_toxicity(documents(spark, TEXTS), table(spark, "labels", LABELS))
    long_text_with_toxic_suffix = prose(901, 5000) + " snarfblatt" * 200
    misspelt = prose(900) + " GRUMBLEWURT snarfblattt qu1zzlefop grumblworts"
    unseen_df = documents(
        spark, [prose(900), None, misspelt, long_text_with_toxic_suffix]
    )
    assert [row.predicted for row in score_toxicity(unseen_df, model).collect()] == [
        0,
        0,
        1,
        1,
    ]
    assert row_multiset(drop_toxic(unseen_df, model)) == row_multiset(
        unseen_df.filter("doc_id < 2")
    )


def test_learns_rare_insults_in_large_vocabulary(spark):
    # Synthetic insults made of random letters. Rare ones share no subwords with common ones.
    rng = random.Random(0)
    common = ["".join(rng.choices(ascii_lowercase, k=14)) for _ in range(280)]
    rare = ["".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=14)) for _ in range(20)]
    suffixes = [f" {insult}" * 3 for insult in common * 6 + rare * 4] + [""] * 8000
    docs = documents(
        spark, [prose(n, 10) + suffix for n, suffix in enumerate(suffixes)]
    )
    labels_df = table(
        spark, "labels", [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)]
    )
    model = train_toxicity(docs, labels_df)
    unseen_df = documents(
        spark, [prose(-1, 10) + f" {insult}" * 3 for insult in ["", *rare]]
    )
    assert [row.predicted for row in score_toxicity(unseen_df, model).collect()] == [
        0
    ] + [1] * 20


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory
):
    flipped = [(n, toxic ^ (crc32(str(n).encode()) % 4 == 2)) for n, toxic in LABELS]
    original, modified = (
        write_corpus(tmp_path_factory.mktemp("labels"), documents=docs, labels=labels)
        for docs, labels in (
            ([*enumerate(TEXTS)], LABELS),
            ([*enumerate(TEXTS)][::-1], flipped),
        )
    )
    assert row_multiset(queries.toxicity_scores(spark, original)) == row_multiset(
        queries.toxicity_scores(spark, modified)
    )


def test_training_without_toxic_examples_gives_constant_low_score(spark):
    docs = documents(spark, TEXTS)
    labels_df = table(spark, "labels", LABELS).filter("toxic = 0")
    model = train_toxicity(docs, labels_df, Training(sample_rows=10))
    assert [*row_multiset(score_toxicity(docs, model), "score")] == [
        (pytest.approx(1 / 20),)
    ]


def test_edge_case_rows_get_valid_probabilities(spark, odd_corpus):
    rows = queries.toxicity_scores(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(row.held_out is False for row in rows if row.doc_id is None)


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert queries.toxicity_scores(spark, empty_corpus).isEmpty()
