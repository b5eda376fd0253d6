"""Synthetic test texts, many of them deliberate edge cases."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and a tail ",
    "tabs\tand\x0bother\x0cwhite\r\nspace\x1c\x85\xa0too",
    "NUL\x00inside\x00\x00",
    "Ünïcödé ΣΑΣ İstanbul straße é ́e",
    "日本語のテキスト 😀😀 𠜎 x",
    "▁looks▁▁like a▁ piece mark",
    "<s> </s> <unk> <0x41> <|endoftext|>x<|startoftext|>",
    "it's 12,345.6 -- they'll've... $$$ #*|<>&%",
    " " * 700,
    "没有空格的一段很长的文字，" * 60,
    "a" * 900,
    "thereisnospaceinthisverylongword" * 40,
]


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "the an in er on re ed nd st es ou ing tion ü ñ é".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def make_sample_texts(count: int = 60) -> list[str | None]:
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(300)) for _ in range(count)),
        random_text(rng, 30_000),
    ]


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def reference_connected_components(
    n_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
