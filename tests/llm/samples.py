"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Prevent AQE from coalescing small tables into a single partition.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Names that collide with operators' output or temporary columns (with different types and casing), plus a few edge cases.
CONFLICTING_COLUMNS = """row key size id range rank origin lane shard SLOT draw score kept reason n_words n_tokens n_chars counts
    member copies target cut epoch before group named fingerprint start ids _key_hash count a.b""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words, seed=0):
    """Generate random pseudo-words, punctuated into sentences and lines."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren su ta vé ol un drä pe ni go sha".split()
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    parts = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(parts).strip().capitalize()


def make_edge_case_rows():
    """Return typical documents plus nulls, blanks, duplicate rows and IDs, boundary IDs, non-Latin and very long texts."""
    base_rows = [
        (3 * n, generate_text(20 + 7 * n, n), f"source{n % 4}") for n in range(30)
    ]
    return [
        *base_rows,
        base_rows[4],
        base_rows[4],
        (base_rows[5][0], generate_text(60, 100), "source1"),
        (200, base_rows[9][1], None),
        (201, None, None),
        (202, "", "empty"),
        (203, " \t\r\n\x0b\x0c ", "empty"),
        (None, generate_text(40, 101), "source2"),
        (None, None, None),
        (-(2**63), "one", "Source0"),
        (2**63 - 1, "Two WORDS", "é"),
        (
            204,
            "İstanbul ΟΔΟΣ 東京は晴れ。 😀 a\u00a0b\u2003c e\u0301 \x00 nul\x1c it's 12.5%",
            "😀",
        ),
        (205, "before\n\n<|endoftext|>\n\nafter <|startoftext|>x  \n\n", "\uffff"),
        (206, generate_text(30_000, 102), "source0"),
        (207, "x" * 20_000, "source3"),
    ]


def documents(spark, rows, num_partitions=3):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(df, output_columns):
    """Assert that column names are unique and conflicting columns are unchanged unless replaced by an output column."""
    names = [name.lower() for name in df.columns]
    assert len(names) == len(set(names))
    row = df.first().asDict()
    assert all(
        row[name] == "theirs"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns
    )
    assert all(row[name] != "theirs" for name in output_columns)


def sort_by_id_and_text(rows):
    """Sort rows by ID (nulls first), then by text."""
    return sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
