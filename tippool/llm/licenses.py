"""Detect short licence notices in text, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match
contains at least one exact seed. A single Aho-Corasick pass finds the seeds of all notices, and
fuzzy matching runs only around those hits to determine the edit count and span.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
)

from tippool.llm.corpus import text_bytes
from tippool.llm.words import NON_ALPHANUMERIC, Words, chunk_by_bytes
from tippool.llm.workers import ship_package

_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BLOCK_BYTES = 2**20

_NOTICES_SCHEMA = (
    "array<struct<label: string, phrase: string, first_word: bigint, words: bigint,"
    " start: bigint, end: bigint, edits: bigint, similarity: double>>"
)
_NOTICE_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(["label", "phrase"], pa.string()),
        **dict.fromkeys(["first_word", "words", "start", "end", "edits"], pa.int64()),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class Notice:
    """A licence ``phrase`` of lower-case, single-spaced words and its maximum edit distance.

    The words in ``intact`` distinguish this licence from similar ones and must match exactly.
    """

    label: str
    phrase: str
    max_edits: int = 0
    intact: tuple[str, ...] = ()

    def __post_init__(self):
        if self.phrase != " ".join(
            _WORD.findall(self.phrase.encode().lower().decode())
        ):
            raise ValueError(
                f"{self.phrase!r} is not lower-case words with single spaces."
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} is too short for {self.max_edits} edits."
            )

    def seeds(self) -> list[tuple[str, int]]:
        """Split the phrase into ``max_edits + 1`` seeds, each paired with its end offset."""
        num_seeds = self.max_edits + 1
        offsets = (len(self.phrase) * i // num_seeds for i in range(num_seeds + 1))
        return [(self.phrase[start:end], end) for start, end in pairwise(offsets)]


NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("apache-2", "spdx license identifier apache 2", 2, ("2",)),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl-2", "mozilla public license version 2", 3, ("2",)),
    Notice("mpl-2", "mozilla public license v 2", 2, ("2",)),
    Notice("gpl-2", "gnu general public license version 2", 3, ("2",)),
    Notice("gpl-3", "gnu general public license version 3", 3, ("3",)),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0", 3, ("4",)),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words``, the matched ``notices``, their ``labels`` and the best similarity ``score``.

    Text is normalised to single-spaced words with A to Z lower-cased; any non-alphanumeric ASCII
    character is a word separator. Matches span whole words and report a zero-based ``first_word``,
    ``start`` and ``end`` code point offsets in the original text, and the number of ``edits``.
    All exact matches are returned. A fuzzy match is dropped if it overlaps a better match of the
    same phrase. A document with no matches has no labels and a score of 0. No shuffle is
    required.
    """
    if not notices:
        raise ValueError("There must be at least one notice to look for.")
    ship_package(docs.sparkSession)

    @arrow_udf(f"n_words bigint, notices {_NOTICES_SCHEMA}")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(notices)
        for texts in batches:
            results = [
                scanner.scan(texts[chunk])
                for chunk in chunk_by_bytes(texts, _BLOCK_BYTES)
            ]
            yield pa.concat_arrays(results)

    scanned = scan(text_bytes())
    scanned_df = docs.withColumns(
        {"n_words": scanned["n_words"], "notices": scanned["notices"]}
    )
    best_score = coalesce(array_max("notices.similarity"), lit(0.0))
    return scanned_df.withColumns(
        {"labels": format_labels(col("notices")), "score": best_score}
    )


def format_labels(notices: Column) -> Column:
    """Return the distinct labels of the matched notices as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(notices["label"])), ",")


class _LicenseScanner:
    def __init__(self, notices: Sequence[Notice]):
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            for seed, end in notice.seeds():
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
            self._patterns[notice] = [
                regex.compile(
                    rf"(?<= )(?:{regex.escape(notice.phrase)}){{e<={edits}}}(?= )"
                )
                for edits in range(notice.max_edits + 1)
            ]
        self._seeds.make_automaton()

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, NON_ALPHANUMERIC)
        notices_per_doc = []
        for row, normalized in enumerate(words.joined().to_pylist()):
            matches = [*self._matches(f" {normalized.decode(errors='replace')} ")]
            text = texts[row].as_py().decode(errors="replace") if matches else ""
            notices_per_doc.append(_described(matches, text))
        columns = [
            words.counts,
            pa.array(notices_per_doc, pa.list_(_NOTICE_ARROW_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "notices"])

    def _matches(self, text: str) -> Iterator[tuple[Notice, int, int, int]]:
        """Yield ``(notice, edits, start, end)`` for each match in the normalised text."""
        anchors = defaultdict(set)
        for last_index, seed_entries in self._seeds.iter(text):
            for notice, seed_end in seed_entries:
                anchors[notice].add(last_index + 1 - seed_end)
        for notice, starts in anchors.items():
            covered = set()
            verified = {
                match for start in starts for match in self._verify(notice, text, start)
            }
            for edits, start, end in sorted(verified):
                if edits == 0 or covered.isdisjoint(range(start, end)):
                    covered.update(range(start, end))
                    yield notice, edits, start, end

    def _verify(
        self, notice: Notice, text: str, anchor: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start, end)`` near the expected start, with decreasing edit limits."""
        if anchor > 0 and text.startswith(f" {notice.phrase} ", anchor - 1):
            yield 0, anchor, anchor + len(notice.phrase)
            return
        max_edits = notice.max_edits
        for edits in range(max_edits, 0, -1):
            pattern = self._patterns[notice][edits]
            end = anchor + len(notice.phrase) + max_edits + 1
            match = pattern.search(text, max(anchor - max_edits, 0), end)
            if match is None:
                return
            if set(notice.intact) <= set(match[0].split(" ")):
                yield sum(match.fuzzy_counts), *match.span()


def _described(matches: list[tuple[Notice, int, int, int]], text: str) -> list[dict]:
    """Convert matches to notice records with offsets in the original text, sorted by position."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    normalized_starts = [
        *accumulate((end - start + 1 for start, end in word_spans), initial=1)
    ]
    notices = []
    for notice, edits, start, end in matches:
        first, last = (
            bisect_right(normalized_starts, offset) - 1 for offset in (start, end - 1)
        )
        notices.append(
            {
                "label": notice.label,
                "phrase": notice.phrase,
                "first_word": first,
                "words": last - first + 1,
                "start": word_spans[first][0],
                "end": word_spans[last][1],
                "edits": edits,
                "similarity": 1 - edits / len(notice.phrase),
            }
        )
    return sorted(notices, key=lambda record: (record["start"], record["phrase"]))
