"""Helpers for generating synthetic text and testing column name collisions."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_COLUMN_NAMES = """
    bucket component content count document fingerprint hash hot ids item keys language length offset piece
    pseudo_likelihood rank row secret_scan sequence_id set_id shard size start tokens toxic toxicity odd.name
""".split()


def prose(seed: object, num_words: int, vocab_size: int = 10_000) -> list[str]:
    """Generate random lowercase words, deterministic for a given seed."""
    rng = Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "bdfgklmnpr")
    return [
        f"{rng.randrange(vocab_size)}a".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def line(seed: object, num_words: int, vocab_size: int = 10_000) -> str:
    """Return the words from :func:`prose` as a space-separated string."""
    return " ".join(prose(seed, num_words, vocab_size))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CLASHING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMN_NAMES})
