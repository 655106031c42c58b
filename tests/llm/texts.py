"""Small made-up tables with everything that is odd in real ones."""

from __future__ import annotations

import random

WORDS = "a river the stone Bridge of café light über morning quick, slow. tree-top 42 niño ÉTÉ it's".split()
SPACES = [" ", " ", " ", "\n", "\t", "  ", "\r\n"]


def prose(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + str(rng.randrange(50)) * rng.randrange(2) + rng.choice(SPACES) for _ in range(words))


def odd_documents(seed: int = 0, count: int = 60) -> list[tuple]:
    """(doc_id, text, source, lang), with nulls, empty and long texts, repeated rows and copies."""
    rng = random.Random(seed)
    rows = [(i, prose(rng, rng.choice([1, 3, 8, 40, 200])), rng.choice(["b", "a", "é", None]), "en") for i in range(count)]
    rows += [(100, None, "a", None), (101, "", "b", "en"), (102, " \n\t ", "b", "en"), (103, prose(rng, 30_000), "a", "en"),
             (104, "\U0001F600 𝔘 <|endoftext|> \x00 \x1c x\u00a0y \u3000", None, "xx"), (105, "x" * 50_000, "a", "en")]
    rows += [(200 + i, rows[i][1], "a", "en") for i in range(10)]
    rows += [(300 + i, rows[i][1].replace(" ", "  "), "é", "en") for i in range(5)]
    return rows + [rows[3], rows[3]]


SCHEMA = "doc_id long, text string, source string, lang string"


def documents(spark, rows=None, **more):
    """The rows as a table, with extra columns of names that operators use themselves."""
    from pyspark.sql import functions as F

    clashing = ("hash", "words", "bits", "runs", "copy", "start", "part", "ids", "leaked_id", "size", "row", "digest", "score")
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA).select("*", *(F.lit("x").alias(c) for c in clashing))
