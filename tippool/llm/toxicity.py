"""A toxicity classifier over bags of subwords (Joulin et al. 2017; Bojanowski et al. 2017).

A word's embedding is the sum of the embeddings of its hashed character n-grams and of the word
itself, so an unseen misspelling shares most of its features with the correct spelling. A text's
embedding is the mean of its word embeddings, which a linear softmax layer maps to a probability.
The embeddings and the softmax layer are trained jointly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, log, min_by, xxhash64

from tippool.llm.corpus import text_bytes
from tippool.llm.words import (
    NON_ALPHANUMERIC,
    SPACE,
    Words,
    chunk_by_bytes,
    lengths_to_offsets,
    to_list_array,
    hash_keys,
    concat_ranges,
)
from tippool.llm.workers import ship_package
from tippool.storage.scratch import materialize

THRESHOLD = 0.3

_NGRAM_LENGTHS = range(3, 8)
_BUCKET_BITS = 22
_BLOCK_BYTES = 2**21
# A subword gets an embedding only if its toxic odds ratio and log-likelihood ratio exceed these.
_LEAST_ODDS_RATIO, _LEAST_EVIDENCE = 1.5, 3.0
# Averages include this many zero vectors, so that one ambiguous word cannot dominate a short text.
_PADDING_WORDS = 100
# Pseudo-counts of clean and toxic empty texts, which stabilise training when labels are scarce.
_PRIOR_CLASS_COUNTS = np.array([9.0, 1.0])


@dataclass(frozen=True)
class Training:
    """Training hyperparameters for the classifier.

    ``sample_rows`` limits the labelled documents used, and thus the features collected to the
    driver; the texts stay on the executors. Feature selection determines the number of embeddings.
    """

    sample_rows: int = 30_000
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.05
    sparsity: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the subword ``buckets`` (all others are zero), and the softmax parameters."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        bags = _Bags.of(texts, self.buckets)
        return _softmax(bags.average(self.embeddings) @ self.weights + self.bias)[:, 1]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train the classifier on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored, and a document with conflicting labels is toxic. Identical
    texts are deduplicated. With no toxic examples, the model scores every text 0.1 or less.
    """
    ship_package(docs.sparkSession)
    sample = materialize(_sample_labelled_docs(docs, labels, config), "toxicity-sample")
    buckets = _select_toxic_subwords(sample)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in chunk_by_bytes(batch["text"], _BLOCK_BYTES):
                bags = _Bags.of(batch["text"][block], buckets)
                rows = batch[block].drop_columns("text")
                rows = rows.append_column(
                    "subwords", to_list_array(bags.subwords, bags.bounds)
                )
                yield rows.append_column(
                    "shares", to_list_array(bags.shares, bags.bounds)
                )

    schema = "draw bigint, toxic int, subwords array<int>, shares array<float>"
    table = sample.mapInArrow(extract_features, schema).toArrow().sort_by("draw")
    bags = _Bags(
        pc.list_flatten(table["subwords"]).to_numpy(),
        pc.list_flatten(table["shares"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(table["subwords"]).to_numpy()),
    )
    return _fit(bags, table["toxic"].to_numpy(), buckets, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, 1 if ``score >= threshold``.

    A text with no words is scored as the zero vector. Does not trigger a shuffle.
    """
    scored = docs.withColumn("score", _predict_probability(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_predict_probability(docs.sparkSession, model) < threshold)


def _predict_probability(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_package(spark)

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(texts[block])
            for block in chunk_by_bytes(texts, _BLOCK_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    return probability(text_bytes())


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: Training
) -> DataFrame:
    """Sample at most ``sample_rows`` distinct labelled texts.

    Ids are sampled first, so only the selected texts are shuffled.
    """
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64(lit(config.seed), "doc_id"))
        .limit(config.sample_rows)
    )
    text_hash = xxhash64(lit(config.seed), text_bytes())
    texts = docs.select("doc_id", text_hash.alias("draw"), text_bytes().alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("draw").alias("draw"), min_by("text", "draw").alias("text"))
        .groupBy("draw")
        .agg(F.max("toxic").alias("toxic"), F.min("text").alias("text"))
    )


def _select_toxic_subwords(sample: DataFrame) -> np.ndarray:
    """Select the buckets significantly more frequent in toxic texts, by a likelihood-ratio test."""

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_counts = np.zeros((2, 2**_BUCKET_BITS), np.int32)
        for batch in batches:
            for block in chunk_by_bytes(batch["text"], _BLOCK_BYTES):
                _update_subword_counts(
                    batch["text"][block], batch["toxic"][block].to_numpy(), class_counts
                )
        nonzero = np.flatnonzero(class_counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": class_counts[0, nonzero],
                "toxic": class_counts[1, nonzero],
            }
        )

    grouped = sample.mapInArrow(
        count_subwords, "bucket bigint, clean int, toxic int"
    ).groupBy("bucket")
    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counts = materialize(grouped.agg(*sums), "subword-counts")
    totals = counts.agg(*sums).first()
    if not (totals.clean and totals.toxic):
        return np.empty(0, np.int64)

    base_rate = totals.toxic / (totals.clean + totals.toxic)
    clean, toxic = col("clean"), col("toxic")
    toxic_rate = (toxic + base_rate) / (clean + toxic + 1)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    odds_ratio = toxic_rate / (1 - toxic_rate) * ((1 - base_rate) / base_rate)
    selected = counts.filter(
        (odds_ratio > _LEAST_ODDS_RATIO) & (log_likelihood_ratio > _LEAST_EVIDENCE)
    )
    return np.sort(selected.select("bucket").toArrow()["bucket"].to_numpy())


def _update_subword_counts(
    texts: pa.Array, labels: np.ndarray, class_counts: np.ndarray
) -> None:
    """Increment ``class_counts[label, bucket]`` in place, counting each word once per text."""
    words = Words.of(texts, NON_ALPHANUMERIC)
    encoded = words.terms.dictionary_encode()
    vocab_size = len(encoded.dictionary)
    pairs = pc.unique(words.owners * vocab_size + encoded.indices.to_numpy()).to_numpy()
    text_indices, term_ids = np.divmod(pairs, vocab_size)
    word_indices, bucket_ids = _hash_subwords(encoded.dictionary)
    for label in (0, 1):
        doc_freqs = np.bincount(
            term_ids[labels[text_indices] == label], minlength=vocab_size
        )
        np.add.at(
            class_counts[label],
            bucket_ids,
            doc_freqs.astype(class_counts.dtype)[word_indices],
        )


def _hash_subwords(terms: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hash buckets for each word and its space-padded character n-grams."""
    joined = pc.binary_join(to_list_array(terms, [0, len(terms)]), b" ")[0].as_py()
    padded = f" {joined.decode(errors='replace').lower()} " if joined else " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    spaces = np.flatnonzero(code_points == SPACE)
    char_to_word = np.repeat(np.arange(len(terms), dtype=np.int32), np.diff(spaces))
    distance_to_space = spaces[1:][char_to_word] - np.arange(len(char_to_word))

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)

    ngram_hashes = hash_keys(code_points)
    positional_hashes = hash_keys(
        hash_keys(ngram_hashes[:-1] + distance_to_space.astype(np.uint64))
    )
    word_indices = [char_to_word[spaces[:-1]]]
    buckets = [to_buckets(np.add.reduceat(positional_hashes, spaces[:-1]))]
    for length in range(2, _NGRAM_LENGTHS.stop):
        ngram_hashes = hash_keys(ngram_hashes[:-1] + code_points[length - 1 :])
        if length in _NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(distance_to_space >= length - 1)
            word_indices.append(char_to_word[valid_starts])
            buckets.append(to_buckets(ngram_hashes[valid_starts]))
    return np.concatenate(word_indices), np.concatenate(buckets)


@dataclass(frozen=True)
class _Bags:
    """A CSR matrix of selected subword counts per text, normalised by the padded word count."""

    subwords: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, buckets: np.ndarray) -> "_Bags":
        words = Words.of(texts, NON_ALPHANUMERIC)
        encoded = words.terms.dictionary_encode()
        word_indices, bucket_ids = _hash_subwords(encoded.dictionary)
        selected = np.flatnonzero(np.isin(bucket_ids, buckets, kind="table"))
        selected = selected[np.argsort(word_indices[selected])]
        features_per_word = np.bincount(
            word_indices[selected], minlength=len(encoded.dictionary)
        )
        embedding_rows = np.searchsorted(buckets, bucket_ids[selected])

        term_ids = encoded.indices.to_numpy()
        subword_ids = embedding_rows[
            concat_ranges(
                lengths_to_offsets(features_per_word)[term_ids],
                features_per_word[term_ids],
            )
        ]
        text_indices = np.repeat(words.owners, features_per_word[term_ids])
        flat_indices, counts = np.unique(
            text_indices * len(buckets) + subword_ids, return_counts=True
        )
        text_indices, subword_ids = np.divmod(flat_indices, len(buckets))
        frequencies = counts / (words.counts[text_indices] + _PADDING_WORDS)
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return cls(
            subword_ids.astype(np.int32), frequencies.astype(np.float32), offsets
        )

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Return each text's mean word vector, given a vector for each subword."""
        averages = np.zeros((len(self.bounds) - 1, vectors.shape[1]))
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        for dim, values in enumerate(vectors.T):
            weighted = values.take(self.subwords) * self.shares
            averages[nonempty_rows, dim] = np.add.reduceat(
                weighted, self.bounds[nonempty_rows]
            )
        return averages

    def blame(self, errors: np.ndarray, num_subwords: int) -> np.ndarray:
        """Backpropagate each text's error to its subwords (the transpose of ``average``)."""
        weighted = np.repeat(errors, np.diff(self.bounds)) * self.shares
        return np.bincount(self.subwords, weighted, minlength=num_subwords)


def _fit(
    bags: _Bags, labels: np.ndarray, buckets: np.ndarray, config: Training
) -> ToxicityModel:
    """Minimise cross-entropy with Adam and a group lasso penalty that suppresses most subwords.

    Averages are scaled by ``_PADDING_WORDS`` during training, so a word in a short text has a
    weight of about 1.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.001, (len(buckets), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + _PRIOR_CLASS_COUNTS)
    parameters = embeddings, weights, bias
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]

    for step in range(1, config.steps + 1 if len(buckets) else 0):
        # The mean of projected vectors equals the projected mean, and is much cheaper.
        logits = _PADDING_WORDS * bags.average(embeddings @ weights) + bias
        errors = _softmax(logits)[:, 1] - labels
        subword_grads = np.outer(
            _PADDING_WORDS * bags.blame(errors, len(buckets)), [-1, 1]
        )
        norms = np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-3
        gradients = (
            subword_grads @ weights.T + config.sparsity * embeddings / norms,
            embeddings.T @ subword_grads
            + config.sparsity * np.sqrt(len(labels)) * weights,
            errors.sum() * np.array([-1, 1])
            + _PRIOR_CLASS_COUNTS.sum() * _softmax(bias)
            - _PRIOR_CLASS_COUNTS,
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return ToxicityModel(
        buckets, (_PADDING_WORDS * embeddings).astype(np.float32), weights, bias
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
