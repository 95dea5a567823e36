"""Synthetic documents and helpers for comparing results with pure-Python reference implementations."""

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = (
    StructType().add("doc_id", "long").add("text", "string").add("source", "string")
)
LABELS_SCHEMA = (
    StructType().add("doc_id", "long").add("quality", "integer").add("toxic", "integer")
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "text_hash",
        "digest",
        "word",
        "bits",
        "score",
        "judged",
        "size",
        "lot",
        "copies",
        "weight",
        "cuts",
    ),
    *(
        "first",
        "count",
        "block",
        "bit",
        "kept",
        "n_words",
        "quotes",
        "parsed",
        "encoded",
        "_salt",
        "a.b",
        "c`d",
    ),
)

_SYLLABLES = ("ka", "lo", "mi", "né", "ru", "so", "ta", "vü")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts with different seeds rarely share a word 5-gram."""
    rng = Random(seed)
    separators = [*[" "] * 12, ", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


LONG_TEXT = generate_text(1, 180_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "one"),
    (4, "one"),
    (4, generate_text(2, 30)),
    (None, None),
    (None, generate_text(3, 40)),
    (None, generate_text(4, 40)),
    (-(2**63), "İK ß   é \0 \x1c\x85 📄 漢字。"),
    (2**63 - 1, generate_text(3, 40)),
    (5, LONG_TEXT),
    (6, "x" * 70_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return create_df(
        spark, [(*row, None)[:3] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def texts_of(result: DataFrame) -> Counter:
    """Count ``(doc_id, text)`` pairs, asserting that the columns from :func:`with_conflicting_columns` are intact."""
    table = result.toArrow()
    assert table.column_names == [*DOCUMENTS_SCHEMA.names, *CONFLICTING_COLUMN_NAMES]
    assert all(
        set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMN_NAMES
    )
    return Counter(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_corpus(
    data_dir: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    pq.write_table(
        create_arrow_table([(*row, None)[:3] for row in rows], DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_sample_column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read one column of a sample table into a dict keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def null_last(value: object) -> tuple:
    return value is None, value
