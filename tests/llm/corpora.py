"""Small test corpora. All text, labels and PII are synthetic."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

TOXIC_WORDS = ["blorgus", "vexmump", "quazzle", "jubwick", "frumpox"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "ONE two",
    "İstanbul ΟΔΟΣ Straße ǅ É é é",
    "no break space\u0085and\x1cmore\x00nul",
    "你好，世界。 😀😀 👩‍👩‍👧",
    "a b c a b c\n\n \na b c a b c\n \nlast",
    "<|endoftext|>it's 'll #1 *$%&|<>",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "_row",
    "_results",
    "size",
    "score",
    "position",
    "n_words",
    "spans",
    "a.b",
]

_SYLLABLES = "an ar ble con de en er es ing ion is le ly ment nd on or ou re st te th ti un".split()
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: Random, n: int) -> list[str]:
    """Generate words of one to four syllables, so short words repeat often and long ones rarely."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def insert_toxic_words(rng: Random, text: str) -> str:
    words = text.split()
    for _ in range(3 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def create_edge_case_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame with duplicate rows, null IDs and conflicting column names.

    Each text appears twice with its index as the ID and once with a null ID.
    """
    rows = [*enumerate(texts), *enumerate(texts), *((None, text) for text in texts)]
    df = create_df(spark, "doc_id bigint, text string", rows)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def get_preserved_columns(result_df: DataFrame) -> set[str]:
    """Return the conflicting columns that still hold the value set by :func:`create_edge_case_df`."""
    row = result_df.first().asDict()
    return {name for name in CONFLICTING_COLUMN_NAMES if row[name] == "mine"}


def write_corpus(output_dir: Path) -> str:
    """Write the documents, labels and benchmark tables as Parquet and return their directory.

    Documents with IDs below 40 are toxic, 100 to 109 are exact or near duplicates of 50,
    and 110 to 114 each contain a benchmark item.
    """
    rng = Random(1)
    items = [generate_text(rng, 25) for _ in range(5)] + ["Zyx-Wvu", None, "?!"]
    texts = [generate_text(rng, rng.randint(60, 300)) for _ in range(100)]
    texts[:40] = [insert_toxic_words(rng, text) for text in texts[:40]]
    texts[50] = generate_text(rng, 300)
    texts += [apply_random_edits(rng, texts[50], n_edits % 3) for n_edits in range(10)]
    texts += [f"{generate_text(rng, 70)}\n{item.upper()}" for item in items[1:6]]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 6000), "spam and eggs " * 200]
    texts += [generate_text(rng, rng.randint(60, 300)) for _ in range(100)]
    sources = ["web", "web", "books", "Web", None, "código", "web"]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": rng.choice(["en", "de", None]),
            "source": sources[doc_id % len(sources)],
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": n, "toxic": None if n == 45 else int(n < 40)} for n in range(5, 200)
    ]
    benchmark = [
        {"item_id": 7 + index, "text": text} for index, text in enumerate(items)
    ]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_matches_corpus_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result matches a DuckDB query, comparing only the query's columns.

    Registers a ``crc32`` UDF for the query to use.
    """
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert_rows_equal(result_df.select(expected.columns), expected.fetchall())
