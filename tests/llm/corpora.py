"""Small synthetic test corpora, and pure-Python reference implementations used to verify the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = "row doc digest count anchor repeats removal kept score size set group start found item_id ids a.b".split()

Row = tuple[int | None, str | None]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghiklmnoé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def generate_overlapping_documents(seed: int, n_docs: int) -> list[Row]:
    """Generate documents from overlapping spans of a few source texts, with ids in random order."""
    rng, sources = random.Random(seed), [
        generate_text(seed + n, 160).split() for n in range(4)
    ]
    sources += [["la"] * 120, ["tic", "tac", "toe"] * 40]

    def sample_span() -> str:
        source = rng.choice(sources)
        start = rng.randrange(100)
        return rng.choice([" ", " ", "\n", " \t"]).join(
            source[start : start + rng.randint(1, 90)]
        )

    return [
        (n, " ".join(sample_span() for _ in range(rng.randint(1, 4))))
        for n in rng.sample(range(100, 9000), n_docs)
    ]


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one"),
    (6, "12 + 34 = 46"),
    (7, generate_text(7, 80)),
    (7, generate_text(7, 80)),
    (8, generate_text(7, 80)),
    (
        -9,
        "Ünï code  spaces\u0085 😀 漢字 \x00 it's <|endoftext|>  and   gaps \n\n end ",
    ),
    (10, generate_text(10, 150_000) + " " + generate_text(7, 80)),
    (None, generate_text(7, 80) + " " + generate_text(11, 30)),
    (None, None),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions, a null ``lang`` and all ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.select(
        "*",
        F.lit(None).cast("string").alias("lang"),
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
    )


def sort_distinct_documents(rows: Iterable[Row]) -> list[Row]:
    """Deduplicate documents and sort them by id, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
