"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "address row size length fingerprint spans keep good total copies content offset rank "
    "_block _salt a.b"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from synthetic words, a few of them frequent and most rare."""
    syllables = "an ber ço den é for gu hi ß ka lo mi ne ti".split()
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def generate_edge_case_rows(long_words: int = 30_000) -> Rows:
    """Generate nulls, blanks, unusual characters, duplicate texts and rows, and a very long text."""
    rng = random.Random(1)
    passage = generate_text(rng, 70)
    other_passage = generate_text(rng, 120)
    return [
        (None, other_passage),
        (-5, None),
        (0, ""),
        (1, " \t\n\r\x0b\x0c"),
        (2, "one"),
        (3, "Two WORDS\x1cÄ 😀 \x00 é ́J̌ <|endoftext|> it's 12,5"),
        (4, passage),
        (5, passage),
        (6, passage.replace(" ", "\n  ")),
        (7, other_passage),
        (7, other_passage),
        (8, "\x00" * 120 + " ab" * 200),
        (9, "ab " * 300 + "\x00" * 60),
        (2**62, f"{generate_text(rng, long_words)} {passage} {generate_text(rng, 9)}"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text[, source]) rows plus conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def normalize_rows(rows: Rows) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
