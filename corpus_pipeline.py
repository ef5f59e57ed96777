"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
materialized as Parquet on shared storage to avoid recomputation. The four filter stages preserve
the input schema and leave retained rows unchanged. Null and empty texts are dropped in the first
stage and duplicate rows in the third. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tippool.llm.corpus import in_fold, read_corpus
from tippool.llm.decontamination import drop_contaminated
from tippool.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from tippool.llm.quality import drop_low_quality
from tippool.llm.queries import EOS_TOKEN_ID, tokenizer_file
from tippool.llm.simhash import drop_near_duplicates
from tippool.llm.toxicity import drop_toxic, train_toxicity
from tippool.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass a weighted vote of the quality rules."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic.

    The classifier is trained on the labelled documents in ``sf_dir``, so upstream filters do not
    affect its training set. The same 25% of labels is held out as in ``toxicity_scores``.
    """
    train_labels = read_corpus(spark, sf_dir, "labels").filter(~in_fold(2, 4))
    return drop_toxic(docs, train_toxicity(read_corpus(spark, sf_dir), train_labels))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, linked by Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def filter_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with their token ids, CRC32 checksum, and sequence position."""
    packed_df = assign_pieces_to_sequences(
        tokenize_and_split(docs, tokenizer_file(), EOS_TOKEN_ID)
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", filter_near_duplicates),
    ("benchmark_decontamination", filter_contamination),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
