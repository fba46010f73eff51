"""Helpers for small test corpora. All prose, spam and toxic text in these tests is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo é ü".split()

# Names that the operators also use for temporary columns.
CONFLICTING_COLUMN_NAMES = """
    _word _bits _noted _lane _measures _site _listed _KEPT _source _plan _slot _shard _found _edit
    _row count line key weight label component start one bucket
""".split()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as a reference implementation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(chance: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    """Generate text with ``count`` random words."""
    return " ".join(generate_words(chance, count))


def junk(chance: random.Random, count: int) -> str:
    """Generate low-quality text that is all uppercase, repetitive or symbol-heavy."""
    words = generate_words(chance, count)
    variants = (
        "!! ".join(words).upper(),
        " ".join(words[:3] * (count // 3)),
        " | ".join(words),
    )
    return chance.choice(variants)


def apply_random_edits(
    chance: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random words deleted or replaced by one or two new ones."""
    result = list(words)
    for _ in range(num_edits):
        pos = chance.randrange(len(result))
        result[pos : pos + 1] = [
            f"new{chance.random()}" for _ in range(chance.choice([1, 1, 0, 2]))
        ]
    return result


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add the conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = make_df(spark, padded_rows, "doc_id long, text string, source string")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def labels(
    spark: SparkSession, rows: Iterable[Sequence], label_column: str
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, label)`` rows."""
    return make_df(spark, rows, f"doc_id long, {label_column} int")


def collect_and_check_passthrough(result: DataFrame) -> list:
    """Collect the rows, asserting unique column names and unchanged passthrough columns."""
    rows = result.collect()
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows
