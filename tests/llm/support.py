"""Small test corpora and pure-Python reference implementations of shared steps."""

import re
from collections.abc import Callable, Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic texts covering null, empty, whitespace-only, duplicate, non-Latin, control-character and very long inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One  two\tTHREE",
    "one two three",
    "one two three",
    "Ünïcode İstanbul ß 漢字、かな。 😀 e\u0301 no\u00a0break\u2028line\x1cfield\x00nul",
    "a a a a a a a a a a a a\n\na a\r\na a\r\n",
    " ".join(f"w{i * i % 7919}" for i in range(40_000)),
]


def frame(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts), "doc_id long, text string")


def read_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_sentence(rng: Random, length: int) -> str:
    """Generate a random sentence of stop words and pseudo-words."""
    pseudo_words = (
        "".join(rng.choices(["ka", "lo", "mir", "ne", "sun", "ta", "vel"], k=3))
        for _ in range(length)
    )
    return (
        " ".join(
            rng.choice([word, word, rng.choice(["the", "of", "and", "to"])])
            for word in pseudo_words
        )
        + "."
    )


def brute_force_component_ids(
    ids: Sequence[int], is_linked: Callable[[int, int], bool]
) -> list[int]:
    """Return the minimum id in each row's connected component, computed by comparing all pairs."""
    labels = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if labels[a] != labels[b] and is_linked(a, b):
                labels = [
                    labels[b] if label == labels[a] else label for label in labels
                ]
    return [
        min(member_id for member_id, label in zip(ids, labels) if label == component)
        for component in labels
    ]
