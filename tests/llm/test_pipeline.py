"""Tests that each filter stage drops only the documents it targets. All texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import prose, write_corpus
from tests.support import row_multiset
from tippool.llm.corpus import read_corpus
from tippool.storage.scratch import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_file")

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    clean_texts = {n: prose(n) for n in range(100)}
    expected_drops = {
        "quality_rules": {100: "too short", 101: prose(101).replace(" ", "$$$ ")},
        "toxicity": {
            n: prose(n) + " Grumblewort and grumblewort." for n in range(110, 140)
        },
        "simhash_near_dedup": {140: prose(1), 141: prose(2).replace(" the ", "  The ")},
        "benchmark_decontamination": {142: f"{prose(142)} {prose(999, 12)}"},
    }
    texts = clean_texts | {
        n: text
        for stage_texts in expected_drops.values()
        for n, text in stage_texts.items()
    }
    labels = [(n, int(n in expected_drops["toxicity"])) for n in range(130)]
    benchmark = [(0, prose(999))]
    corpus_dir = write_corpus(
        tmp_path, documents=texts.items(), labels=labels, benchmark=benchmark
    )

    docs = read_corpus(spark, corpus_dir)
    for name, stage in FILTERS.items():
        filtered_df = materialize(stage(spark, docs, corpus_dir), name)
        assert filtered_df.columns == docs.columns
        assert row_multiset(filtered_df) == row_multiset(
            docs.filter(~docs.doc_id.isin(*expected_drops[name]))
        )
        docs = filtered_df
    assert row_multiset(corpus_pipeline.pack(spark, docs, corpus_dir), "doc_id") == {
        (n,): 1 for n in clean_texts
    }


@pytest.mark.parametrize("name", FILTERS)
def test_filter_returns_unmodified_subset_of_edge_case_rows(spark, odd_corpus, name):
    docs = read_corpus(spark, odd_corpus)
    filtered_rows = row_multiset(FILTERS[name](spark, docs, odd_corpus))
    assert filtered_rows <= row_multiset(docs) and filtered_rows.total() >= 30


def test_empty_corpus_returns_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
