"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopsignal.llm.queries import tokenizer_file

SYLLABLES = "ka lo mi ru te sa no vé qui zu bar den ß fo hi pa".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key doc id node content data anchor owner start end spans words word window length hash count "
    "group block kept label parts position index bytes threshold n_hit contaminated"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that is deterministic for a seed and dissimilar across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace up to `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType | str
) -> DataFrame:
    """Create a DataFrame from tuples, using the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(2)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs and add all `CONFLICTING_COLUMNS`."""
    docs_df = make_dataframe(spark, rows, doc_id="int64", text="string")
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples for order-insensitive comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_preserves_columns(df: DataFrame) -> None:
    """Assert that `df` has exactly the `make_documents` columns, with the extra ones unchanged."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert set(to_multiset(df, *CONFLICTING_COLUMNS)) == {tuple(CONFLICTING_COLUMNS)}


def get_component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. Edges use row indices."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for index in merged:
            components[index] = merged
    return [
        min({ids[index] for index in component} - {None}, default=None)
        for component in components
    ]


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.fspath(tokenizer_file(name))
