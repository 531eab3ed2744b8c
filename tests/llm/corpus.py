"""Small synthetic corpora and pure-Python reference implementations of the tokenization rules."""

import random
import re
from collections.abc import Iterable
from itertools import product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

WORDS = [
    "".join(parts)
    for parts in product(
        ("con", "re", "un", "pre", "de", "in"), *[("ter", "at", "ing", "ly")] * 3
    )
]
COMMON_WORDS = """
    about after again air also animal answer around back because before big book boy call came change city close
    country day different does earth end even every eye face family far father feet find first follow food form found
    give good great group hand hard head help high home house idea important just keep kind know land large last
    learn leave letter life light line little live long look make man many mean might most mother move much must name
    near need never new next night often old only open other over own page paper part people picture place plant play
""".split()
# Covers null, empty and blank texts, non-ASCII case mappings, Unicode whitespace and a NUL character.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÉCOLE école İ K ẞ",
    "a b c\x1cd\x85e",
    "😀 nul\x00byte 漢字",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def make_quality_text(seed: int, num_words: int = 120) -> str:
    """Generate synthetic text that passes the quality rules."""
    return " ".join(random.Random(seed).choices(COMMON_WORDS, k=num_words))


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with ``doc_id`` starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def sort_by_doc_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def make_ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
