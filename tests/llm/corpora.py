"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Document = tuple[int | None, str | None]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    *(
        "block",
        "bucket",
        "copies",
        "count",
        "draw",
        "home",
        "kept",
        "key",
        "lost",
        "other_0",
    ),
    *(
        "place",
        "record",
        "removed",
        "row",
        "signature",
        "size",
        "start",
        "step",
        "text_hash",
    ),
    "with.dot",
)


def random_text(rng: random.Random, n_words: int, vocabulary: int = 2000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return nulls, blanks, very long texts, and duplicate rows and IDs. Positive IDs start at 9000."""
    rng = random.Random(1)
    shared_text = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (9003, "one"),
        (9004, "ONE"),
        (9005, "Two joined\x0bWords\x00 É 😀"),
        (9006, shared_text),
        (9006, shared_text),
        (9007, shared_text.upper()),
        (9008, random_text(rng, 30)),
        (9008, shared_text + " tail"),
        (None, shared_text),
        (None, random_text(rng, 30)),
        (None, None),
        (9009, long_text),
        (9010, replace_random_words(rng, long_text, 20)),
        (9011, "a" * 70_000),
        (9012, "ab" + "a" * 300),
        (-5, random_text(rng, 30)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))
