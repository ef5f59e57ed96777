"""Corpus table reader, plus column expressions and joins shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from tippool.operators.skew.joins import broadcast_if_small
from tippool.storage.scratch import materialize


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def text_bytes(column: Column | str = "text") -> Column:
    """Return the text as non-null UTF-8 bytes, the format passed to Python tasks."""
    return text_or_empty(column).cast("binary")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. False for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would recompute it per element."""
    return transform(array(value), body)[0]


def document_key(docs: DataFrame) -> Column:
    """Build an (ID, text hash) key that identifies a document even with a null or duplicate ID."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def drop_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``doc_key`` column of ``doc_keys``."""
    return _join_on_doc_key(docs, doc_keys, "left_anti")


def keep_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the ``doc_key`` column of ``doc_keys``."""
    return _join_on_doc_key(docs, doc_keys, "left_semi")


def _join_on_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join on the document key. Texts are shuffled only if the keys are too large to broadcast."""
    keys = broadcast_if_small(
        materialize(doc_keys.select("doc_key").distinct(), "document-keys")
    )
    return docs.join(keys, document_key(docs) == keys["doc_key"], how)
