"""Helpers for generating synthetic text and small corpus tables."""

import random

import pyarrow as pa

from tests.comparison import records

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu än ço".split()
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id key node label count found lane _key_hash _carried_0 a.b".split()
)
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "İß\u00a0\u2003𝒳 \x00 é", "y" * 70_000]


def words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(n_words: int, seed) -> str:
    """Generate ``n_words`` random words, grouped into sentences of up to eight words."""
    tokens = words(n_words, seed)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def table(spark, rows, **types):
    """Create a three-partition DataFrame from ``rows`` with the given column types."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(types)}
    return spark.createDataFrame(pa.table(columns, pa.schema(types))).repartition(3)


def documents(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def labels(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), label=pa.int32())


def with_conflicting_columns(df, columns=CONFLICTING_COLUMNS):
    return df.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in columns))


def collect_and_check_passthrough(df, columns=CONFLICTING_COLUMNS) -> list[dict]:
    """Assert that ``columns`` passed through unchanged and return the rows without them."""
    rows = records(df)
    assert all(row.pop(name) == f"own {name}" for row in rows for name in columns)
    return rows


def component_ids(ids, has_edge) -> list:
    """Return the minimum id in each row's connected component. ``has_edge`` takes row indices."""
    components = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if components[a] != components[b] and has_edge(a, b):
                components = [
                    components[b] if label == components[a] else label
                    for label in components
                ]
    labelled_ids = [
        (label, id_) for label, id_ in zip(components, ids) if id_ is not None
    ]
    return [
        min((id_ for other, id_ in labelled_ids if other == label), default=None)
        for label in components
    ]
