"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import create_arrow_table, create_df
from tippool.statements import load_statement

SCHEMAS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "bucket",
        "component_id",
        "count",
        "doc_key",
        "draw",
        "fingerprint",
        "held_out",
        "ids",
    ),
    *(
        "kept",
        "labels",
        "length",
        "n_words",
        "notices",
        "offset",
        "original",
        "payload",
        "rank",
    ),
    *(
        "record",
        "row",
        "score",
        "sha1",
        "shard",
        "size",
        "slot",
        "start",
        "toxic",
        "votes",
    ),
    "words",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ché".split()
_FUNCTION_WORDS = "the of and to in".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate deterministic synthetic text with three sentences per line."""
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudoword

    tokens = [generate_word() for _ in range(words)]
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_DOCUMENTS = [
    *((doc_id, prose(doc_id)) for doc_id in range(30)),
    (30, None),
    (31, ""),
    (32, " \t\r\n\v\f"),
    (33, "One"),
    (34, "two  WORDS"),
    (35, "İstanbul ÉCOLE Straße K \xa0 no break 😀😀 \x00 é it's #1 <b>&</b>"),
    (36, prose(36, 40_000)),
    (37, "again and " * 200),
    (38, "a line\n\n \na line\r\na line\n" + prose(38)),
    (39, prose(39) + "\nReleased UNDER the MIT-License; CC BY-NC, cc by nc"),
    (40, prose(1)),
    (-5, prose(2).upper().replace("É", "é")),
    (None, prose(41)),
    (None, None),
    (7, prose(42)),
    *[(43, prose(43))] * 3,
]


def table(spark, name: str, rows):
    return create_df(spark, SCHEMAS[name], rows)


def documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "documents", [*enumerate(texts)])


def write_corpus(corpus_dir: Path, **rows_by_table) -> str:
    """Write all corpus tables as Parquet, adding extra columns to test name collisions."""
    for name, schema in SCHEMAS.items():
        extra_columns = {
            column: "string"
            for column in CONFLICTING_COLUMN_NAMES
            if column not in schema
        }
        rows = [(*row, *extra_columns) for row in rows_by_table.get(name, [])]
        pq.write_table(
            create_arrow_table(schema | extra_columns, rows),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def run_reference_sql(corpus_dir: str, name: str):
    """Run the named SQL statement on a corpus in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name, schema in SCHEMAS.items():
            columns = ", ".join(schema)
            select_sql = f"SELECT {columns} FROM '{corpus_dir}/{table_name}.parquet'"
            conn.sql(f"CREATE VIEW {table_name} AS {select_sql}")
        result = conn.sql(load_statement(name))
        return result.columns, result.fetchall()
