"""Judging the quality of documents by rules that vote, in built-in expressions only.

A document need not pass every rule. Each rule votes good or bad, or abstains; a label model learns
from their agreement how accurate each is; and the posterior probability decides.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tippool.llm.corpus import document_key, drop_documents, let, text_or_empty
from tippool.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tippool.storage.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 5

# Too short or too repetitive to keep, whatever the rules say.
_BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for with as was on be by this are from or".split(),
    *"der die und den von zu das mit sich des auf für ist im nicht ein eine als".split(),
    *"de la le et les un une du en que qui dans pour est pas sur au".split(),
    *"el y los las del se por con no una su para es al lo".split(),
)


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the columns of ``text_signals``. A rule that meets neither abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


# Only evidence of prose is a vote for a document. The mere absence of one fault is not.
RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.5 * word_chars"),
    Rule("punctuation_runs", bad="n_punctuation_runs > 0.1 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.15 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(
        "vocabulary", bad="n_distinct_words < least(0.3 * n_words, 3 * sqrt(n_words))"
    ),
    Rule(
        "letters",
        bad="n_non_letters > 0.12 * word_chars",
        good="n_non_letters < 0.07 * word_chars",
    ),
    Rule(
        "stop_words",
        bad="n_words >= 30 AND n_stop_words < 0.03 * n_words",
        good="n_stop_words > 0.1 * n_words AND n_stop_words < 0.7 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentences > 0.5 * n_words OR n_words > 100 * (n_sentences + 1)",
        good="n_sentences > 0 AND n_words BETWEEN 5 * n_sentences AND 25 * n_sentences",
    ),
)


@dataclass(frozen=True)
class QualityResult:
    """A row of ``verdicts`` per document, and the ``model`` that was learned for the rules."""

    verdicts: DataFrame
    model: LabelModel


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> QualityResult:
    """Add to ``text_signals`` the ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    A text of under ten words, or with over a fifth of its words in repeated passages, fails
    outright, as a null or empty one therefore does. Any other is kept from ``min_probability``.
    The texts are read once and never shuffled.
    """
    signals = materialize(compute_text_signals(docs), "quality-signals")
    voted = signals.withColumn("votes", array(*(rule.vote() for rule in rules)))
    model = fit_label_model(voted, len(rules))
    judged = voted.withColumns(
        {
            "quality_probability": model.posterior(col("votes")),
            "base_failed": expr(_BASE_FAILURE_CONDITION),
        }
    )
    kept = ~col("base_failed") & (col("quality_probability") >= min_probability)
    return QualityResult(judged.withColumn("kept", kept), model)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their columns unchanged."""
    verdicts = evaluate_quality(docs, rules, min_probability).verdicts
    return drop_documents(docs, verdicts.filter("NOT kept"))


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id`` and ``doc_key`` with the counts that rules vote on.

    Words are separated by ASCII white space, and only lines with a word count as lines. All counts
    of a null or empty text are zero.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split = docs.select(
        "doc_id", document_key(docs).alias("doc_key"), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_words_in_repeated_windows),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(*STOP_WORDS))),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_punctuation_runs": regexp_count(text, lit(r"\p{Punct}\p{Punct}+")),
        "n_sentences": regexp_count(text, lit(r"[.!?](?!\S)")),
    }
    columns = (count.cast("bigint").alias(name) for name, count in counts.items())
    return split.select("doc_id", "doc_key", *columns)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window that the text holds more than once.

    Only the windows that share their hash with another are spelt out and compared.
    """

    def spelt(hashed: Column) -> Column:
        start = hashed.bitwiseAND(2**32 - 1).cast("int")
        text = concat_ws(" ", *(words[start + step] for step in range(_WINDOW_WORDS)))
        return struct(text.alias("text"), start.alias("start"))

    hashed = let(transform(words, lambda word: F.hash(word)), _hash_windows)
    suspects = transform(
        _keep_duplicates_by_key(hashed, lambda own: shiftright(own, 32)), spelt
    )
    starts = sort_array(
        _keep_duplicates_by_key(suspects, lambda own: own["text"])["start"]
    )
    return when(
        size(words) > _WINDOW_WORDS, let(starts, _count_covered_words)
    ).otherwise(0)


def _hash_windows(word_hashes: Column) -> Column:
    """Each window as a number with its hash in the high half and its start in the low half."""

    def hashed(start: Column) -> Column:
        window = F.hash(*(word_hashes[start + step] for step in range(_WINDOW_WORDS)))
        return shiftleft(window.cast("bigint"), 32) + start

    return transform(sequence(lit(0), size(word_hashes) - _WINDOW_WORDS), hashed)


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their ``key`` with another. The key must lead their sort order."""

    def twins(ordered: Column) -> Column:
        def has_twin(value: Column, rank: Column) -> Column:
            before, after = (key(get(ordered, rank + step)) for step in (-1, 1))
            return (key(value) == before) | (key(value) == after)

        return F.filter(ordered, has_twin)

    return let(sort_array(values), twins)


def _count_covered_words(starts: Column) -> Column:
    def new_words(start: Column, rank: Column) -> Column:
        return least(lit(_WINDOW_WORDS), start - get(starts, rank - 1))

    return aggregate(
        transform(starts, new_words), lit(0), lambda total, more: total + more
    )
