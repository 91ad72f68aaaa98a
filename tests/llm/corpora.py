"""Helpers for building and reading small synthetic test corpora."""

import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamlens.llm.tables import SCHEMAS
from streamlens.sinks.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    text_hash count kept node score words tokens values shapes place key spans start end host
    language evidence stratum quality item_id rule verdict ranges component_id n_words ids seed
""".split()


def generate_text(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(n_words)
    )


def edit_words(text: str, positions: Iterable[int], seed: object = "") -> str:
    words = text.split()
    for pos in positions:
        words[pos] = generate_text((seed, pos), 1)
    return " ".join(words)


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def edge_case_texts(
    long_text_length: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, duplicate and very long texts, plus null and conflicting ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, generate_text("twice", 80)),
        (5, generate_text("twice", 80)),
        (6, generate_text("first of two", 70)),
        (6, generate_text("second of two", 70)),
        (None, generate_text("unnamed", 60)),
        (None, None),
        (-(2**63), "naïve 日本語 🌐 \0 İ \N{NO-BREAK SPACE}end \N{LINE SEPARATOR}"),
        (2**63 - 1, generate_text("long", long_text_length)),
        (7, "x" * long_text_length),
    ]


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return pa.table(conn.sql(sql))


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}
