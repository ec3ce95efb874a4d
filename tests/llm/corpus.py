"""Synthetic test documents and Python reference implementations of tokenization and shingling."""

import random
import re
from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = ("ka", "lo", "mi", "ren", "su", "té", "vo", "bar", "ni", "po", "dun", "el")
_WORDS = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)] + [
    "the",
    "of",
    "and",
    "a",
    "to",
    "in",
] * 120


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic text with ten words per sentence and three sentences per line."""
    words = random.Random(seed).choices(_WORDS, k=n_words)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def replace_words(text: str, positions: list[int], tag: object) -> str:
    """Replace the words at the given positions with placeholders containing ``tag``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


# Nulls, empty and very long texts, special characters, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "One"),
    (9005, "ÉCOLE École école \N{GRINNING FACE}\N{NO-BREAK SPACE}x\0y \x1c 漢字\r\n"),
    (9006, generate_prose(9006, 40_000)),
    (9007, "x" * 30_000),
    (9008, generate_prose(9008, 70)),
    (9008, generate_prose(9008, 70)),
    (9009, generate_prose(1, 60)),
    (9009, generate_prose(2, 60)),
    (None, generate_prose(3, 60)),
    (None, None),
    (-5, generate_prose(4, 60)),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(n_partitions)


def lower_cased(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(lower_cased(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_groups(
    texts: list[str | None], shingle_size: int, threshold_pct: int = 80
) -> list[set[int]]:
    """Return each text's connected component as a set of indices, linking pairs that meet the Jaccard threshold."""
    shingles = [build_shingles(text, shingle_size) for text in texts]
    components = [{index} for index in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and components[a] is not components[b]
            and 100 * overlap
            >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return components
