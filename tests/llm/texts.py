"""Helpers for building small corpora. All words, turns and credentials in these tests are synthetic."""

import random
import re
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

# Edge-case inputs for the text operators: null, blank, punctuation-only and non-ASCII.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "x",
    "a\u00a0b\u2003c\x1cd\x00e",
    "İstanbul ΟΔΟΣ straße 😀 漢字 e\u0301",
    "\n\nsame\n\nsame\n \n \nsame\r\n",
]


class TextGenerator:
    """Seeded generator of random words and texts."""

    def __init__(self, seed: int = 0, letters: str = string.ascii_lowercase):
        self.chance = random.Random(seed)
        self.letters = letters

    def word(self) -> str:
        return "".join(self.chance.choices(self.letters, k=self.chance.randint(3, 9)))

    def text(self, n_words: int) -> str:
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.chance.sample(range(len(words)), n_edits):
            words[index] = self.word()
        return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Sequence[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component, by checking all pairs."""
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
