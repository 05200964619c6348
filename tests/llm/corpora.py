"""Test documents and helpers. All text is synthetic, including the malformed and edge cases."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = """doc doc_hash row data start spans size group origin kept count copy fingerprint
    bucket new_text epoch host path verdict digest shard score fold words a.b `q` _salt""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int, letters: int = 5) -> str:
    """Generate random words averaging `letters` characters, twelve words per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=letters + rng.randint(-2, 2)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicates and reused ids."""
    return [
        (1, generate_text(1, 60), "en", "a"),
        (1, generate_text(1, 60), "en", "a"),
        (2, generate_text(1, 60), "en", "b"),
        (3, generate_text(3, 40), None, None),
        (3, generate_text(4, 40), "en", None),
        (None, generate_text(3, 40), "en", "a"),
        (None, None, None, None),
        (4, None, "en", "a"),
        (5, "", "en", "c"),
        (6, " \t\r\n\x0b\x0c ", "en", "a"),
        (7, "One", "en", "b"),
        (8, "ÀB\u00a0c  İ\x00 🙂\x1c日本語\u2028x ", "ja", "é"),
        (-(2**40), generate_text(9, 30_000), "en", "a"),
        (2**62, "a" * 20_000 + " b" * 5_000, "en", "b"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "a")[:4] for row in rows]
    return create_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_duckdb_query(query: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).fetchall()


def write_tables(folder, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
