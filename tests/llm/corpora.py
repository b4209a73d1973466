"""Small test corpora. All texts and personal details are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import CORPUS_SCHEMAS
from tests.support import create_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu él ñu ßa".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "nul\x00inside a no-break space and an em space",
    "ÉCOLE İstanbul ΟΔΟΣ 漢字かな 👩‍👩‍👧 é",
    "x" * 20_000,
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, num_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def prose(rng: Random, num_words: int) -> str:
    """Generate text of ``num_words`` random words, grouped into sentences and lines."""
    words, parts = generate_words(rng, num_words), []
    while words:
        length = rng.randint(4, 14)
        parts += [
            " ".join(words[:length]).capitalize(),
            rng.choice([". ", ". ", ".\n"]),
        ]
        words = words[length:]
    return "".join(parts).strip()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_df(spark, CORPUS_SCHEMAS["documents"], rows_with_length).coalesce(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names and with names that operators use internally."""
    internal_cols = [
        "_result",
        "_salt",
        "_doc",
        "_plan",
        "_stratum",
        "_words",
        "_later",
        "shard",
        "a.b",
    ]
    return df.withColumns({name: F.lit("extra") for name in [*internal_cols, *names]})


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}
