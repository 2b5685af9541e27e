"""Synthetic test corpora and pure Python reference implementations of several operators."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ÉCOLE école\x0bÜber\xa0all\x00end",
    "日本語のテキスト 😀",
    "y" * 70_000,
]


def prose(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "é"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. IDs are the dict keys, or zero-based positions for a list."""
    return make_df(
        spark, texts.items() if isinstance(texts, dict) else enumerate(texts)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a small DataFrame with three partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def tokenise(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word shingles of a text."""
    words = tokenise(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(sets: dict, threshold_percent: int = 75) -> dict[tuple, float]:
    """Return the Jaccard similarity of every pair of keys whose sets meet the similarity threshold."""
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b): intersection / union
        for a, b, intersection, union in pairs
        if intersection and 100 * intersection >= threshold_percent * union
    }


def least_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
