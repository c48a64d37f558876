"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

# Column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "score",
    "kept",
    "doc",
    "shard",
    "line",
    "slot",
    "label",
    "text_key",
    "a.b",
)

LONG_TEXT = "\n".join(
    " ".join(f"w{n * k % 1009}" for k in range(400)) for n in range(1, 80)
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "two Words"),
    (6, "The same row, twice over."),
    (6, "The same row, twice over."),
    (7, "The same  row,\ttwice over."),
    (-8, "ÄÖ äö x y\x1fz\x85 😀 é İ <|endoftext|> nul\x00byte"),
    (2**62, LONG_TEXT),
    (None, "A row that has lost its id."),
]


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding null metadata and `CLASHING_COLUMNS`."""
    clashing_ddl = ", ".join(f"`{name}` int" for name in CLASHING_COLUMNS)
    schema = f"doc_id long, text string, source string, lang string, n_chars long, {clashing_ddl}"
    padded_rows = [
        (*row, *[None] * (5 - len(row)), *[7] * len(CLASHING_COLUMNS)) for row in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, parts), schema
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ke li mo nu ra se ti"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return sort_rows(connection.sql(sql).fetchall())
