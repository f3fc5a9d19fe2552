"""Small test corpora. All text, including insults and benchmark items, is synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "line",
    "position",
    "key",
    "count",
    "term",
    "start",
    "_salt",
    "__",
    "original",
    "shard",
    "Score",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, blanks, unusual characters, a very long text, and duplicate ids and rows."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (9003, "One"),
        (9004, "İ K É é x\x1fy \x00 😀 ▁ a\u0085b\r\nend\n"),
        (9005, generate_text(5, 30_000, 100_000)),
        (9006, generate_text(6, 60)),
        (9006, generate_text(6, 60)),
        (9007, generate_text(7, 50)),
        (9007, generate_text(8, 50)),
        (None, generate_text(9, 50)),
        (None, None),
        (-3, "la " * 300),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with up to three partitions, plus ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def check_rows_equal(
    result: DataFrame, expected: Iterable[tuple], *columns: str
) -> bool:
    actual = Counter(map(tuple, result.select(*columns or result.columns).collect()))
    expected = Counter(expected)
    assert actual == expected, (
        list(actual - expected)[:3],
        list(expected - actual)[:3],
    )
    return True


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node, computed by brute force over all pairs."""
    components = [{node} for node in range(num_nodes)]
    for left in range(num_nodes):
        for right in range(left):
            if components[left] is not components[right] and has_edge(left, right):
                merged = components[left] | components[right]
                for member in merged:
                    components[member] = merged
    return components
