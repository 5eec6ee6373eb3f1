"""Small made-up documents with odd rows, shared by the tests of corpus operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, unit string, core int, component string, set_id int"


def prose(rng: random.Random, n: int, stems: str = "th er on an re he in ed") -> str:
    """Invented words in lines of 12."""
    words = ["".join(rng.choices(stems.split(), k=rng.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, and null, empty, tiny, long, blank and repeated rows."""
    rng = random.Random(4)
    base = [prose(rng, rng.randint(60, 200)) for _ in range(25)]
    near = base[0].split()
    near[10] = "changed"
    passage = prose(rng, 150)
    rows: list[tuple[int | None, str | None]] = list(enumerate(base))
    rows += [(30, base[3]), (31, base[3]), (32, " ".join(near)), (33, base[5] + "\n" + passage), (34, passage + "\n" + base[6])]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one"), (44, "one two"), (45, prose(rng, 20_000)), (46, "é" * 900), (47, "ab" * 700)]
    rows += [(50, base[7]), (50, base[7]), (None, base[8]), (None, None), (51, "*** $$$ || #1 ½ \x1c x\x00y 中文 <|endoftext|>")]
    return rows


@pytest.fixture(scope="session")
def rows():
    return texts()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None if i == 3 else f"s{(i or 0) % 3}", len(t or ""), "x", "y", 1, None, 2) for i, t in rows], COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
