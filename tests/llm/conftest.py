"""Small documents for the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = {
    "en": "the of and to in that was his with for as had you not be at on by which have or from this him but".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split(),
}


def prose(lang: str, n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "er", "ing", "en"]) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Two languages, odd rows, repeated rows, and columns that clash with the operators' own."""
    rows = [(i, prose("en" if i % 3 else "de", 30 + i, i), "en" if i % 3 else "de", f"s{i % 4}") for i in range(60)]
    rows += [(100, rows[50][1] + " more", "en", "s1"), (50, rows[50][1], rows[50][2], rows[50][3])]
    rows += [(101, None, None, None), (102, "", "en", "s1"), (103, " \n\t", "de", None), (104, "12 34 !?", None, "s2")]
    rows += [(None, "a null id", "en", "s1"), (105, prose("en", 30_000, 7), "en", "s3"), (106, "ß" * 200_000, "de", "s3")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.selectExpr("*", "'x' as score", "'y' as node", "'z' as block", "'w' as clean").cache()
