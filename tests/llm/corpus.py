"""Small synthetic corpora for the tests."""

import random
import re
import string

from pyspark.sql.functions import lit

_SYLLABLES = ["ba", "ko", "ri", "mu", "té", "sha", "lo", "ne", "vi", "üm", "da", "po"]
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc rank count start item draw number shard label a.b".split()
)


def generate_text(seed, num_words=60):
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(random_words[i : i + 12]) for i in range(0, num_words, 12)
    )


EDGE_CASE_DOCUMENTS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c"),
    (1004, "One"),
    (1005, "  ÉTÉ été İ \U0001f600 zero\x00byte\x1c \r\n\r\nEND "),
    (1006, generate_text(1006)),
    (1006, generate_text(1006)),
    (1006, generate_text(1007)),
    (None, generate_text(1008)),
    (-5, "again " * 40),
]


def make_documents_df(spark, rows):
    """Build a multi-partition ``doc_id, text`` DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit("x").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )
