"""Synthetic documents covering typical inputs and edge cases."""

import random
import re

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from motorlake.llm.batches import TextBatch
from motorlake.sources.tables import create_literal_df

CLASHING_NAMES = (
    "row key count Size score shard document stays copies spans a.b n_tokens".split()
)


def random_prose(seed: object, n_words: int) -> str:
    """Generate sentences of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]
    return " ".join(
        f"{word.capitalize()}." if i % 12 == 11 else word
        for i, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "Alone", "en", "web"),
    (5, "two Words", "de", "books"),
    (6, random_prose("long", 250_000), "en", "web"),
    (7, random_prose("copy", 90), "en", "web"),
    (7, random_prose("copy", 90), "en", "web"),
    (8, random_prose("copy", 90), "en", "books"),
    (9, random_prose("same id", 70), "en", "web"),
    (9, random_prose("other text", 70), "en", "web"),
    (None, random_prose("no id", 60), None, None),
    (None, random_prose("copy", 90), "en", ""),
    (-(2**63), "ÄÖÜ İ straße 𝔘 \x00 日本語 x\x85y 🙂", "xx", "Ü"),
]

texts = st.lists(
    st.none() | st.text(" \n\t\x0baAbé#|1. 🙂", max_size=60), min_size=1, max_size=6
)


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_records = [(*record, "en", "web")[:4] for record in records]
    return create_literal_df(
        spark, padded_records, "doc_id long, text string, lang string, source string"
    )


def make_text_batch(strings: list[str | None]) -> TextBatch:
    return TextBatch.of(pa.array(strings, pa.string()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()
