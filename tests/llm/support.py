"""Helpers for building small test corpora. All texts in this module are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from hopstrata.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from hopstrata.sources.tables import RawTable
from tests.support import to_arrow_table, data_dir, make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "at bytes code copies draw end findings fingerprint first found grams host ids key length "
    "part path piece rank root row rule score size start toxic words"
).split()

PYTHON_UDF_PATTERN = "Python|Pandas|Arrow"


def generate_text(seed: object, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add unused columns with clashing names, as maps that cannot be hashed, compared or sorted."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, create_map(lit("k"), lit("v"))))


def make_documents_df(spark, rows: list[dict | str | None]) -> DataFrame:
    """Build a documents DataFrame with clashing columns. Non-dict rows use their index as id."""
    records = [
        row if isinstance(row, dict) else {"doc_id": index, "text": row}
        for index, row in enumerate(rows)
    ]
    return with_clashing_columns(make_df(spark, DOCUMENTS, records))


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in every column, empty and very long texts, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\n",
        "123 !?",
        "a",
        "Two words",
        "İ🍺 e\u0301\x00\xa0ß",
        "x" * 70_000,
    ]
    texts += [
        generate_text("long", 70_000),
        *(generate_text(seed, 40) for seed in (1, 1, 2, 3)),
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": [None, "en"][doc_id % 2],
            "source": [None, "", "b"][doc_id % 3],
        }
        for doc_id, text in enumerate(texts, -2)
    ]
    invalid_id_rows = [
        {"doc_id": None, "text": generate_text(4, 30)},
        {"doc_id": 3, "text": generate_text(5, 30)},
        {},
    ]
    return [
        dict.fromkeys(("doc_id", "text", "lang", "source")) | row
        for row in rows + rows[-2:] * 2 + invalid_id_rows
    ]


def load_sample_rows(table: RawTable, scale: str) -> list[dict]:
    return pq.read_table(table.path(data_dir(scale))).to_pylist()


def write_corpus(output_dir: Path, rows_by_table: dict[RawTable, list[dict]]) -> str:
    """Write all corpus tables to ``output_dir``. Tables not in ``rows_by_table`` are empty."""
    for table in (DOCUMENTS, LABELS, CONVERSATIONS, EMBEDDINGS, PAGES):
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            table.path(str(output_dir)),
        )
    return str(output_dir)
