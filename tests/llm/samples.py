"""Synthetic data and shared reference implementations for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "block bucket candidate cell class_id component copies copy count digest draw fingerprint id "
    "ids keep_id kept length links loss offset origin p payload pool rank row run score size slice "
    "start state taken target texts vector winner"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "x",
    "  two  spaces,\ttabs\r\nand   a tail  ",
    "It's they'LL 1234567 3.14 don't",
    "é à   no  break   em \nspace \u0085 x　 語 語 🙂 🙂",
    "é ́ ΟΔΟΣ İ \x00 \x1c \x1f nul",
    "before <|endoftext|> after<|startoftext|>",
]

_SYLLABLES = {
    "aa": "ka ta na mi ro su ke yo".split(),
    "bb": "sch ung ei ber lich tz ö keit".split(),
    "cc": "eau oi que ment é aux ille ç".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    word_syllables = (
        rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``CONFLICTING_COLUMN_NAMES`` as string columns."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(data, schema_ddl).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def summarize_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node to its degree and the smallest ID in its connected component, using DFS."""
    adjacency = {node: set() for node in node_ids}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    summary = {}
    for component_id in sorted(adjacency):
        stack = [component_id]
        while stack:
            if (node := stack.pop()) not in summary:
                summary[node] = len(adjacency[node]), component_id
                stack += adjacency[node]
    return summary
