"""Small test corpora. All texts, insults and addresses in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import read_table_rows, get_data_dir

Rows = list[tuple[int | None, str | None]]

# Input column names that could collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "original",
    "words",
    "line",
    "position",
    "count",
    "kept",
    "score",
    "host",
    "found_id",
    "a.b",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate seeded random words, about a third of which are stop words."""
    rng = random.Random(str(seed))
    stop_words = "the of and to in is it was".split()
    letters = "aeioubdfgklmnprstv"
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(letters, k=rng.randint(4, 9)))
        )
        for _ in range(num_words)
    ]


def generate_sentence(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_words(
    words: list[str], positions: Iterable[int], seed: object = 0
) -> list[str]:
    """Return a copy of ``words`` with placeholder words substituted at the given positions."""
    position_set = set(positions)
    return [
        f"edit{seed}x{i}" if i in position_set else word for i, word in enumerate(words)
    ]


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "ONE"),
    (
        9006,
        "É é İ ß ΟΔΟΣ e\u0301 \u00a0 a\u00a0b \u2028 \x00 \x1c! 日本語のテキスト 🙂🙂 ▁",
    ),
    (9007, "<|endoftext|> <s> it's </s><|startoftext|>x\n\n\r\n"),
    (9008, "a" * 30_000),
    (9009, "again " * 3_000),
    (9010, generate_sentence("very long", 120_000)),
    (9011, generate_sentence("twice", 70)),
    (9011, generate_sentence("twice", 70)),
    (9012, generate_sentence("same id", 70)),
    (9012, generate_sentence("other text", 70)),
    (None, generate_sentence("no id", 70)),
    (None, None),
    (-(2**63), generate_sentence("smallest id", 12)),
]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame that includes ``CONFLICTING_COLUMNS`` to test for column name collisions."""
    ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate((pa.int64(), pa.string()))
    )
    documents_df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return documents_df.repartition(2).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def load_sample_rows(scale_factor: str = "sf0.001") -> Rows:
    return [
        (row["doc_id"], row["text"])
        for row in read_table_rows(get_data_dir(scale_factor), "documents")
    ]


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def with_conflicting_columns(rows: Rows) -> list[tuple]:
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]
