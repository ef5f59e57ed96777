"""Queries that run each operator on the full tables in a data directory and return compact rows.

Large outputs such as token ids and payloads are reported as digests of the actual values.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    to_json,
)

from tippool.llm.context_mixing import score_with_context_model, train_context_model
from tippool.llm.corpus import in_fold, read_corpus, text_bytes
from tippool.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from tippool.llm.licenses import format_labels, scan_licenses
from tippool.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from tippool.llm.postings import PositionalIndex
from tippool.llm.quality import evaluate_quality
from tippool.llm.sharding import write_shards
from tippool.llm.simhash import find_near_duplicate_groups
from tippool.llm.toxicity import score_toxicity, train_toxicity
from tippool.llm.unigrams import count_unigrams, score_with_unigrams
from tippool.llm.warc import WarcArchive
from tippool.storage.scratch import create_scratch_folder

NUM_SHARDS = 8
EOS_TOKEN_ID = 1
# A benchmark passage with up to this many words inserted is reported as a near match.
NEAR_MATCH_SLOP = 2
TOKENIZER_NAME = "byte_bpe_50k.json"

# The licence report counts exact matches of these phrases separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a quarter from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with context-mixing and unigram models, holding out a tenth from training."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", in_fold(0, 10).alias("held_out"), "text"
    )
    train_df = docs.filter("NOT held_out")
    unigrams = count_unigrams(train_df)
    # Chaining the models would need two Python workers per core, so each scans the text separately
    # and only the scores are joined. Rows with the same id and text get the same scores.
    join_key = struct("doc_id", sha2("text", 256).alias("digest")).alias("key")
    unigram_df = score_with_unigrams(docs.select("*", join_key), unigrams)
    context_df = score_with_context_model(docs, train_context_model(train_df))
    context_df = context_df.groupBy(join_key).agg(
        *(F.min(c).alias(c) for c in ("score", "bits_per_byte"))
    )
    return unigram_df.join(context_df, "key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence notices and its exact matches of ``BASE_PHRASES``."""
    base_matches = F.filter(
        "notices", lambda x: x["phrase"].isin(*BASE_PHRASES) & (x["edits"] == 0)
    )
    scanned_df = scan_licenses(read_corpus(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        "labels",
        "score",
        to_json("notices").alias("notices"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    index_dir = f"{create_scratch_folder(spark, 'index')}/segments"
    index = PositionalIndex.build(read_corpus(spark, data_dir), index_dir)
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    matches_df = find_benchmark_matches(index, benchmark_df, slop=NEAR_MATCH_SLOP)
    return build_contamination_report(index, matches_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near_hit",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards of equal row counts and return their assignments."""
    output_dir = f"{create_scratch_folder(spark, 'shards')}/documents"
    return write_shards(read_corpus(spark, data_dir), output_dir, NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and main text signals."""
    return evaluate_quality(read_corpus(spark, data_dir)).verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's packed sequence, offset and token id checksum."""
    pieces = tokenize_and_split(
        read_corpus(spark, data_dir), tokenizer_file(tokenizer_dir), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return each record's metadata."""
    pages = read_corpus(spark, data_dir, "pages")
    archive = WarcArchive.write(pages, create_scratch_folder(spark, "warc"))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return archive.records().select(*columns)
