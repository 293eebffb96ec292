"""Helpers for building small test corpora. All texts, including corrupted ones, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two words\n",
    "a b c\u0085d\x1ce \x00 f",
    "İ ÉA Σ.a K ſ 🙂 é 日本語 テキスト",
    "it's they'RE 'll ''s 12 3.5  \n\n x\r\n",
    "<|endoftext|> a  <|endoftext|>b<|startoftext|>",
    "same " * 80,
]


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def random_sentences(seed: int, count: int) -> str:
    """Generate prose-like text with varied word lengths, capitals, periods and line breaks."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices("etaoinshrdlu", k=rng.choice([2, 3, 3, 5, 6, 8, 9])))

    lines = (
        " ".join(random_word() for _ in range(rng.randint(6, 14))) for _ in range(count)
    )
    return "".join(line.capitalize() + rng.choice([". ", ".\n"]) for line in lines)


def corrupt_text(text: str, kind: int) -> str:
    """Corrupt a text in one of four ways: symbols, all caps, a nav menu or one repeated word."""
    words = text.split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join([words[0]] * len(words)),
    ][kind % 4]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a multi-partition documents DataFrame from the texts, with ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows, sorted by the ``key`` column."""
    return sorted(df.collect(), key=lambda row: row[key])
