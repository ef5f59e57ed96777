"""Phrase and proximity matches against SQL and a plain scan."""

import random
from collections import Counter

import pytest
from pyspark import Broadcast

from tests.llm.support import run_reference_sql, documents, table, write_corpus
from tests.support import row_multiset
from tippool.llm import queries
from tippool.llm.corpus import read_corpus
from tippool.llm.decontamination import find_benchmark_matches, drop_contaminated
from tippool.llm.postings import Phrases, PositionalIndex


def reference_matches(words, item, size, slop):
    """Each word in an occurrence of a window of the item, and whether that occurrence is exact."""
    for first in range(max(len(item) - size + 1, 1) if item else 0):
        window = item[first : first + size]
        for start in (at for at, word in enumerate(words) if word == window[0]):
            wanted = [*window]
            for end, word in enumerate(
                words[start : start + len(window) + slop], start + 1
            ):
                wanted = wanted[word == wanted[0] :]
                if not wanted:
                    yield from (
                        (at, end - start == len(window)) for at in range(start, end)
                    )
                    break


def test_odd_rows_equal_their_sql(spark, odd_corpus):
    columns, expected = run_reference_sql(odd_corpus, "benchmark_hits")
    assert row_multiset(
        queries.benchmark_contamination(spark, odd_corpus), *columns
    ) == Counter(expected)
    assert {row[0] for row in expected if row[-1]} == {3, 34, 37, 43, None}


def test_generated_documents_equal_their_sql(spark, small_data):
    columns, expected = run_reference_sql(small_data.path, "benchmark_hits")
    report = queries.benchmark_contamination(spark, small_data.path)
    assert row_multiset(report, *columns) == Counter(expected)


def test_a_passage_with_inserted_words_is_only_a_near_hit(spark, tmp_path):
    texts = [
        "a b c d e f g h i j",
        "a b x c d e f g x h i j",
        "a x b x c x d e f g h i j",
    ]
    corpus = write_corpus(
        tmp_path, documents=enumerate(texts), benchmark=[(1, texts[0])]
    )
    report = queries.benchmark_contamination(spark, corpus)
    expected = {(0, 10, 10, True), (1, 0, 12, False), (2, 0, 0, False)}
    assert (
        set(row_multiset(report, "doc_id", "n_hit", "n_near_hit", "contaminated"))
        == expected
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_depend_on_neither_segments_nor_blocks(spark, tmp_path, slop):
    pick = random.Random(slop)
    texts, items = (
        [
            pick.choices("abcde", [9, 5, 3, 2, 1], k=pick.randrange(longest))
            for _ in range(count)
        ]
        for count, longest in ((80, 30), (25, 9))
    )
    index = PositionalIndex.build(
        documents(spark, map(" ".join, texts)), f"{tmp_path}/index", 200
    )
    benchmark = table(spark, "benchmark", enumerate(map(" ".join, items)))
    matches = find_benchmark_matches(
        index, benchmark, window_words=4, slop=slop, block_bytes=100
    )
    assert {
        (row.doc_key.doc_id, int(row.item_id), (at, row.exact))
        for row in matches.collect()
        for at in range(row.start, row.end)
    } == {
        (doc_id, item_id, match)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for match in reference_matches(words, item, 4, slop)
    }


def test_blocks_are_made_by_tasks_and_broadcast_one_at_a_time(
    spark, tmp_path, monkeypatch
):
    texts = [f"passage number {n}" for n in range(3)]
    index = PositionalIndex.build(documents(spark, texts), f"{tmp_path}/index")
    calls = []

    def noted(method):
        return lambda *arguments: calls.append(method.__name__) or method(*arguments)

    monkeypatch.setattr(
        spark.sparkContext, "broadcast", noted(spark.sparkContext.broadcast)
    )
    monkeypatch.setattr(Broadcast, "destroy", noted(Broadcast.destroy))
    monkeypatch.setattr(Phrases, "windows_of", noted(Phrases.windows_of))
    matches = find_benchmark_matches(
        index, table(spark, "benchmark", enumerate(texts)), block_bytes=20
    )
    assert row_multiset(matches, "doc_key.doc_id", "item_id") == Counter(
        (n, str(n)) for n in range(3)
    )
    assert calls == ["broadcast", "destroy"] * 3


def test_a_small_benchmark_takes_one_scan_however_many_partitions(
    spark, tmp_path, monkeypatch
):
    texts = [f"passage number {n}" for n in range(12)]
    index = PositionalIndex.build(documents(spark, texts), f"{tmp_path}/index")
    benchmark = table(spark, "benchmark", enumerate(texts))
    scans = []
    scan = PositionalIndex._append_matches
    repartition = type(benchmark).repartition

    def spread_widely(rows, _, *keys):
        return repartition(rows, 16, *keys)

    monkeypatch.setattr(type(benchmark), "repartition", spread_widely)
    monkeypatch.setattr(
        PositionalIndex, "_append_matches", lambda *own: scans.append(scan(*own))
    )
    matches = find_benchmark_matches(index, benchmark)
    assert row_multiset(matches, "doc_key.doc_id", "item_id") == Counter(
        (n, str(n)) for n in range(12)
    )
    assert len(scans) == 1


def test_only_the_contaminated_one_of_two_rows_without_an_id_goes(spark, odd_corpus):
    docs = read_corpus(spark, odd_corpus)
    kept = drop_contaminated(docs, read_corpus(spark, odd_corpus, "benchmark"))
    assert row_multiset(kept) == row_multiset(
        docs.filter("doc_id NOT IN (3, 34, 37, 43) OR text IS NULL")
    )


def test_empty_tables_match_nothing(spark, empty_corpus):
    assert queries.benchmark_contamination(spark, empty_corpus).isEmpty()
    docs = documents(spark, ["a", ""])
    assert row_multiset(
        drop_contaminated(docs, table(spark, "benchmark", []))
    ) == row_multiset(docs)
