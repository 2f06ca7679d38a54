"""Synthetic text and small DataFrames for the corpus tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key score component kept names kind start length count id host span place"
).split()


def table(spark, rows, fields, clashing=False):
    """Create a three-partition DataFrame from tuples, optionally adding conflicting columns."""
    schema = to_arrow_schema(StructType.fromDDL(fields))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    df = spark.createDataFrame(arrow_table).repartition(3)
    extra_columns = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if clashing and name not in schema.names
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def make_words(count, seed):
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def make_text(count, seed):
    """Return the output of `make_words` as a space-separated string."""
    return " ".join(make_words(count, seed))


def brute_force_components(nodes, edges):
    """Find each node's connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def connect_corpus_db(folder):
    """Open a DuckDB connection with the corpus tables in `folder` registered as views."""
    connection = duckdb.connect()
    for name in (
        "documents",
        "benchmark",
        "pages",
        "labels",
        "embeddings",
        "conversations",
    ):
        connection.read_parquet(f"{folder}/{name}.parquet").to_view(name)
    return connection
