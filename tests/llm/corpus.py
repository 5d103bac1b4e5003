"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import collect_rows, sorted_rows

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Column names used by the operators themselves, for testing collisions with input columns.
CLASHING_NAMES = """row text_hash hash node band key start end words word position label score predicted n_words n_rows
    removed_lines removed_spans n_tokens token_tree edited piece_ids decoded segment term shard weight kept
    component document rejected_id dotted.name""".split()


def random_words(seed, n_words, vocab_size=5000):
    return [f"w{i}" for i in random.Random(seed).choices(range(vocab_size), k=n_words)]


def edge_case_rows():
    """Return null, empty, blank, Unicode and very long texts, plus a null id, a duplicate row and a duplicate id."""
    long_text = "\n".join(
        " ".join(random_words(f"line {line}", 60)) for line in range(2500)
    )
    texts = [
        None,
        "",
        " \t\r\n\n ",
        "one",
        "Ünï cödé 日本語 🙂 x \0 İ K",
        "z" * 100_000,
        "spam " * 30_000,
        long_text,
    ]
    duplicates = [
        (9100, "same row twice"),
        (9100, "same row twice"),
        (9101, "one id"),
        (9101, "two texts"),
    ]
    return [*enumerate(texts, 9000), (None, "a text without an id"), *duplicates]


def documents(spark, rows, clashing=False):
    ids, texts = ([row[i] for row in rows] for i in range(2))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(3)
    return (
        docs.withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine")))
        if clashing
        else docs
    )


def sample_rows(spark, sf_dir):
    return collect_rows(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"
    )


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def shingle_set(words, size):
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def least_connected(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if components[edge[0]] != components[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def assert_matches_corpus_sql(df, sf_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert collect_rows(df) == sorted_rows(expected.fetchall()) != []
