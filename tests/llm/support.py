"""Helpers for generating synthetic text and for reading and writing corpus tables."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, frame

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words. Texts with different seeds are unlikely to share a trigram."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique words."""
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return frame(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def write_corpus(folder: Path, **rows_by_table) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name, schema_ddl in TABLES.items():
        table = make_arrow_table(
            StructType.fromDDL(schema_ddl), rows_by_table.get(name, [])
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read all rows of a corpus table as dictionaries."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


EDGE_CASE_DOCUMENTS = [
    (1, random_text(1, 120), "en", "a", 1),
    (2, random_text(1, 120), None, None, None),
    (3, None, "de", "a", 0),
    (4, "", "en", "a", 0),
    (5, random_text(2, 30_000), "en", "b", 1),
    (6, " \t\n\x0b\x0c\r ", "fr", "b", 1),
    (7, "É  x y\x1cz \x00 😀 <|endoftext|>\n\n É", "fr", "b", 1),
    (8, "la " * 300, "fr", "b", 1),
    (-9, "la " * 60 + "z" * 5000, "fr", "b", 1),
    (2**40, "1234 !!", "en", "b", 1),
]
