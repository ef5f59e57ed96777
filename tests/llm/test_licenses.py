"""Tests for license notices: exact matches against SQL, fuzzy matches against edit distance."""

import random
from collections import Counter

from tests.llm.support import run_reference_sql, documents, prose
from tests.support import row_multiset
from tippool.llm import queries
from tippool.llm.licenses import Notice, scan_licenses


def edit_distance(source, target):
    prev_row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def test_exact_notices_in_edge_case_rows_match_reference_sql(spark, odd_corpus):
    columns, expected = run_reference_sql(odd_corpus, "exact_notices")
    assert row_multiset(
        queries.license_notices(spark, odd_corpus), *columns
    ) == Counter(expected)
    assert (39, 91, 3, 81, 88, "cc-by-nc,mit") in expected


def test_finds_minimum_edit_distance_regardless_of_edit_position(spark):
    # Deliberately corrupt the phrase with random edits.
    notice = Notice("own", "free to share and adapt", max_edits=3)
    rng, texts = random.Random(0), []
    for seed in range(300):
        chars = [*notice.phrase]
        for i in rng.sample(range(len(chars)), rng.randrange(6)):
            chars[i] = rng.choice(["", "x", "é", " ", chars[i] * 2])
        texts.append(
            f"{prose(seed, seed % 3)} {''.join(chars)} {prose(seed, seed % 2)}"
        )

    for row in scan_licenses(documents(spark, texts), [notice]).collect():
        words = row.text.lower().replace(".", "").split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(edit_distance(notice.phrase, span) for span in spans)
        assert [match.edits for match in row.notices] == [min_edits] * (
            min_edits <= 3
        ), row.text


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic notices with intentional misspellings.
    notices = "😀 Licensed under the\nApahce  License, Version 2.0; ALL rigts reserved"
    text = f"{prose(1, 30_000)} {notices}"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert [
        (text[match.start : match.end], match.first_word, match.edits)
        for match in row.notices
    ] == [
        ("Apahce  License, Version 2", 30_004, 2),
        ("ALL rigts reserved", 30_009, 1),
    ]
    assert (row.labels, row.score) == ("all-rights-reserved,apache-2", 1 - 1 / 19)


def test_similar_license_is_not_treated_as_misspelling(spark):
    texts = [
        "under the MPL license",
        "Apache License, Version 1.1",
        "CC BY-ND",
        "acc by ncc",
        None,
    ]
    scanned_df = scan_licenses(documents(spark, texts)).orderBy("doc_id")
    assert [row.labels for row in scanned_df.collect()] == ["", "", "cc-by-nd", "", ""]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.license_notices(spark, empty_corpus).isEmpty()
