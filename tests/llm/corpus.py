"""Small test corpora. All texts are synthetic, including the garbled and licence-like ones."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SYLLABLES = {
    "aa": "ka lo mi tu ran sel vo pik da nur".split(),
    "bb": "zsé czy wrz ółw ść brę gdy szcz fy jął".split(),
    "cc": "θε να λο μι κος ρα τη σου πα δε".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree\nfour",
    "one two three four",
    "12 34 ?! --",
    "ΣΑΣ İstanbul \N{KELVIN SIGN} e\N{COMBINING ACUTE ACCENT} 𠮷田 😀😀 a\N{NO-BREAK SPACE}b\x85c\x1cd \0nul",
    "it's <|endoftext|>we'LL<|startoftext|> <|ENDOFTEXT|>",
    "same line\n\nsame line\n \n \nsame line\r\nsame line",
    "a a a a a a",
    "# * $ % & | < > " * 3,
    "CC BY cc-by; General\nPublic License... ALL RIGHTS RESERVED all rights",
    "x" * 50_000,
    "a b c d e f g " * 3_000,
]


def prose(seed: int, n_words: int = 80, language: str = "aa") -> str:
    rng = random.Random(f"{seed}{language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


def junk(seed: int) -> str:
    """Generate low-quality text that is all caps, pipe-separated or symbol-heavy."""
    words = prose(seed).split()
    return ("!! ".join(words).upper(), " | ".join(words), "### ".join(words))[seed % 3]


def documents(texts: list, **columns: list) -> pa.Table:
    """Build an Arrow table of documents. ``doc_id`` defaults to sequential ids starting at 0."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "quality": pa.int32(),
    }
    data = {"doc_id": list(range(len(texts))), "text": texts} | columns
    return pa.table(
        {
            name: pa.array(column, column_types.get(name))
            for name, column in data.items()
        }
    )


def make_documents_df(spark, texts: list, **columns: list) -> DataFrame:
    return spark.createDataFrame(documents(texts, **columns))


def make_edge_case_df(spark, *extra_columns: str) -> DataFrame:
    """Build a DataFrame of the edge-case texts, plus a duplicate row and a row with a null id.

    Adds ``extra_columns`` to test for name collisions, and a column with a dot in its name.
    """
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 4, None]
    return make_documents_df(
        spark,
        texts,
        doc_id=ids,
        **{name: ["clash"] * len(ids) for name in (*extra_columns, "a.b")},
    )


def write_tables(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_table(data_dir: str, name: str = "documents") -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(data_dir: str, query: str, table_name: str = "documents") -> pa.Table:
    with duckdb.connect() as conn:
        return (
            conn.register(table_name, read_table(data_dir, table_name))
            .sql(query)
            .to_arrow_table()
        )


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split text into words as bytes, so that lowercasing and whitespace handling are ASCII-only."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()
