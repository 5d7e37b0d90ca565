"""Builders for small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key value name level count node cell shard first place row lines owner shared digest kept score rank low n_words
    n_tokens n_lines secrets token_ids length offset component_id target others wanted
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def random_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    """Generate a text of random alphabetic words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) * 7_919 + 100_000 for _ in range(num_words))
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "aeioubdklm"))
        for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng.random(), 1)
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, special characters, long texts, duplicate rows and duplicate or null ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (
            5,
            "ÀÉ ñ İ ß 漢字 🙂\u00a0no\u2003break\x00\x1c \x85 it's <|endoftext|> #1 | 50% \u212a",
        ),
        (6, random_text(6, 30_000)),
        (7, "x" * 70_000),
        (8, random_text(8, 80)),
        (8, random_text(8, 80)),
        (9, random_text(9, 70)),
        (9, random_text(10, 90)),
        (None, random_text(11, 60)),
        (None, random_text(9, 70)),
        (None, None),
        (-(2**63), "a b c\n\na b c\n \na b c\r\n \n"),
        (2**63 - 1, "one"),
    ]


def make_documents(
    spark: SparkSession, rows: Rows, clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame. If `clashing` is set, add a column for each of `CONFLICTING_COLUMN_NAMES`."""
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "lang", lit(None).cast("string")
    )
    return (
        df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else df
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        (
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ),
        key=repr,
    )


def reference_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
