"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "aa": ["tho", "ing", "er", "an", "wh", "ly"],
    "bb": ["sch", "ü", "keit", "pf", "ß", "ung"],
    "cc": ["да", "но", "сть", "жи", "ё", "ми"],
}


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate a text of random synthetic words, determined by the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "?!… 123",
    "x",
    "Tie",
    "Tie",
    "ÉCOLE İstanbul ΟΔΟΣ. K 日本語のテキスト 🙂   end\x00\x1f",
    "it's  two  spaces\n\n\nand <|endoftext|> they'll\r\nend  ",
    "y" * 20_000,
    prose(0, 60_000),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extra_cols: list,
) -> DataFrame:
    """Create a DataFrame of documents with optional extra string columns. IDs are sequential from 0 unless given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(list(range(len(texts)) if ids is None else ids), pa.int64())
    extra_cols = {
        name: pa.array(values, pa.string()) for name, values in extra_cols.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts, **extra_cols}))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own names, a column with a dotted name and an unhashable map."""
    return df.withColumns(
        dict.fromkeys([*names, "a.b"], lit("own"))
        | {"tags": create_map(lit(1), lit(2))}
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, computed by merging sets."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
