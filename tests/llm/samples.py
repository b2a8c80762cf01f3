"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_df

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """document row count first kept score predicted marked position line lines dropped batch chunk digest
    recipe fingerprint component bucket item windows matches spans features draw place n_tokens toxic payload page
    address size target""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a test corpus with extra columns whose clashing names must not affect results."""
    return with_clashing_columns(create_df(spark, rows, schema))


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> str:
    """Generate random text with about ten words per sentence."""

    def generate_word() -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(2, 6))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def seniority(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


LONG_TEXT = "\n".join(generate_text(random.Random(seed), 12) for seed in range(12_000))

# Covers null and blank texts, texts longer than a block, duplicate rows, null IDs and unusual whitespace.
EDGE_CASE_ROWS = [
    (-5, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, LONG_TEXT),
    (904, LONG_TEXT + " and more"),
    (905, "A row that comes twice.\nA row that comes twice."),
    (905, "A row that comes twice.\nA row that comes twice."),
    (906, "a ROW that comes twice.\r\n\nÉlan\xa0vital 🌿 公司\x85\x1c!"),
    (None, "A row that comes twice.  A row that comes twice."),
    (None, "No id at all, and a text of its own"),
    (2**63 - 1, "x" * 3_000),
]
