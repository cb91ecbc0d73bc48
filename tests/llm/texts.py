"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_word",
    "_bits",
    "_fields",
    "_noted",
    "_place",
    "digest",
    "count",
    "kept",
    "with.dot",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c\n\n",
    "word",
    "Two WORDS",
    "  leading and trailing  \n\n\nlines\r\nthat's   it ",
    "İstanbul ΟΔΟΣ straße é ́x no  break  em　 wide\u0085 next \x1c \x00 nul",
    "漢字だけの文。次の文！ 한국어 문장 🙂🙂 👩‍👩‍👧",
    "a  <|endoftext|>\n\n<|startoftext|> b<|ENDOFTEXT|> <|endof 1234 5.6",
)


def prose(seed: object, sentences: int = 10, per_line: int = 3) -> str:
    """Generate sentences of 5 to 14 synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        return "".join(
            rng.choices(
                ("ka", "lo", "mi", "ne", "ru", "té", "sa", "vi", "po"),
                k=rng.randint(1, 4),
            )
        )

    sentence_texts = [
        " ".join(generate_word() for _ in range(rng.randint(5, 14))).capitalize() + "."
        for _ in range(sentences)
    ]
    return "\n".join(
        " ".join(sentence_texts[start : start + per_line])
        for start in range(0, sentences, per_line)
    )


def make_edge_case_documents(first_id: int = 9_000) -> list[Document]:
    """Return documents covering edge-case and very long text, duplicate rows, and duplicate, null and min/max IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (first_id + 50, prose("long", 12_000)),
        *[(first_id + 51, prose("twice"))] * 2,
        (first_id + 52, prose("one")),
        (first_id + 52, prose("other")),
        (None, prose("unnamed")),
        (None, None),
        (-(2**63), prose("least")),
        (2**63 - 1, prose("greatest")),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Create a three-partition DataFrame with an ID column, string columns and `CONFLICTING_COLUMNS`."""
    row_type = pa.struct(
        {columns[0]: pa.int64()} | dict.fromkeys(columns[1:], pa.string())
    )
    table = pa.Table.from_struct_array(pa.array(rows, row_type))
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def count_rows(rows: Iterable, *columns: str) -> Counter:
    """Count collected rows by the given columns for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def load_sample_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(data_dir: str, table_name: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(sql).arrow())
