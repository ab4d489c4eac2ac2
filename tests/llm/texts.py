"""Test helpers for building small DataFrames and synthetic text."""

import hashlib
import random
import re

from basketlens.operators.common.small import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
FUNCTION_WORDS = ["the", "of", "and", "to"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "naïve 😀 café au lait",
    "\x00 \x00",
    "a" * 5000,
    "ab " * 3000,
]


def table(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a DataFrame from the rows with the given number of partitions."""
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def collect_sorted_dicts(df, key="doc_id"):
    """Collect the rows as dictionaries, sorted by the ``key`` column."""
    return df.toArrow().sort_by(key).to_pylist()


def generate_words(rng: random.Random, count: int, syllables=SYLLABLES) -> list[str]:
    """Generate random words, about 30% of which are English function words."""
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, syllables=SYLLABLES) -> str:
    """Generate a line of space-separated random words."""
    return " ".join(generate_words(rng, count, syllables))


def split_on_space(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
