"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """blocks case class content contaminated counts demand fences fingerprint findings group
identity ids kept labels n_words original paragraphs payload quality row score share spans start
term text_hash token_ids""".split()

_SYLLABLES = "ba ke di mo lu ran tes vil por shu né ñi".split()


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering null, empty, blank, very long, duplicate and tied values."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two  WORDS"),
        (
            6,
            "ÉCOLE İstanbul ΟΔΟΣ 日本語 😀😀 e\u0301 no\u00a0break\u2003em \x1c\x85 \ufeffmark \x00nul",
        ),
        (7, "it's 'quoted', isn't it?!  <|endoftext|>. 12 345 \n\n end "),
        (8, prose(8, 70_000)),
        (9, "x" * 20_000),
        (10, prose(10, 40)),
        (10, prose(10, 40)),
        (11, prose(11, 30)),
        (11, prose(12, 30)),
        (None, prose(13, 50)),
        (None, None),
        (-(2**63), prose(14, 25)),
        (2**63 - 1, prose(15, 25)),
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows. Omitted fields are null."""
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
