"""Small synthetic corpora and helpers for brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic texts with unusual whitespace, control characters, special tokens and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "  leading and trailing  ",
    "a\x00b \x1c c\x7f",
    "no break   em 　 wide \u0085 next",
    "ÉCOLE école İstanbul ẞ ﬁ é",
    "日本語のテキスト 🙂🙂 𝔘𝔫𝔦 ҈ ᚠ",
    "▁marked ▁ text <s> </s> <unk> <0x41> ##ing",
    "a  <|endoftext|> b<|endoftext|>\n it's  we'll 's 12 345",
    "line one.\r\n\r\nline one.\n   \n    indented",
]
LONG_TEXT = " ".join(f"word{i % 977}" for i in range(300_000))

# Names that the operators use for their output and internal columns.
CONFLICTING_COLUMN_NAMES = (
    *"id row node score count identity fingerprint component_id n_tokens n_words".split(),
    *"content key dropped shortened piece_ids vector _0 _1 _salt a.b".split(),
)


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents_from_rows(spark, enumerate(texts))


def documents_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_space(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_prose(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ta", "ro", "mi", "ke", "su"),
) -> str:
    """Generate sentences of random pseudowords."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize() + "."
    )


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using pairwise comparisons."""
    component_ids = {}
    for root in sorted(ids):
        stack = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbours = [
                other
                for other in ids
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbours, root))
            stack += neighbours
    return component_ids
