"""Small synthetic text corpora and helpers for the LLM tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import tiktoken
from pyspark.sql import DataFrame, SparkSession

from comanda.llm.vocabularies import SPLIT_PATTERN, read_ranks

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE two",
    "12345 ... !!!",
    "École ÉCOLE İstanbul \u212aelvin ΟΔΟΣ J\u030c e\u0301 \u0301x",
    "no\u00a0break\u2003space\x85next\u2028line\x1cfile\x00nul\x7fdel",
    "日本語のテキスト 👩\u200d👩\u200d👧 mixed עם עברית",
    "it's we'll I'M 'd '' <|endoftext|> <|startoftext|>",
    "line\r\nline\r\n\n\nline\n  trailing   ",
)

_SYLLABLES = {
    "en": "th er on an he in ed nd ing wh sh",
    "de": "sch ein ung ich ge ver keit ü ä ß er",
    "fr": "eau oi ou é è que ai ment ç en le",
    "es": "ción os as ll ñ do que es mente ó ra",
}


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate random pseudo-words from syllables typical of ``language``."""
    syllables = _SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, plus any columns declared in ``extra_schema``."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema}"
    ).coalesce(3)


def spaced_words(text: str | None, lower: bool = True) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing A-Z if ``lower`` is set."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def plain_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split ``text`` on non-alphanumeric ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def load_tiktoken_encoding(ranks_path: str) -> tiktoken.Encoding:
    """Build a tiktoken encoding from a BPE rank file."""
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(ranks_path),
        special_tokens={},
    )


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
