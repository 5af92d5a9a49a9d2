"""Synthetic test data: text in artificial languages, and edge-case strings."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillbook.llm.tokenizing import tokenizer_file

SYLLABLES = {
    "ka": "ka ki ku ta to na mi ru so ya".split(),
    "gr": "gr ost burg ein sch ung wei ach tz pf".split(),
    "ле": "ле на во ст ри ко ду ми за пр".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two\tTHREE four",
    "12 34 -- !? 56",
    "It's they'll  I'M\n\n  spaced   out \n",
    "a\u00a0 b\u2003 \u3000 c\x85 \nd\u1680  e\u2028\n f\x1c g\x00 h",
    "ΟΔΟΣ İstanbul ﬁn ß e\u0301 \u0301x Žluť",
    "茶は美味しい 🍵\ufe0f नमस्ते \U000323b0a\U00010940 ½ ٣",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>\n<|endoftext| <|ENDOFTEXT|>",
    "#1 *a* $5 100% a&b x|y <p>",
    "x" * 700 + " " + "=" * 333 + " " * 150 + "thequickbrownfox" * 30,
]


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` after ``num_edits`` random word deletions or substitutions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [generate_text(rng, 1)]])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_docs_with_ids(spark, enumerate(texts))


def create_docs_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def encode_with_reference(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
