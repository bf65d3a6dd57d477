from __future__ import annotations

import random

import pytest

SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, repeats, odd white space, nulls and a long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: [word() for _ in range(n)]
    passage, base = prose(60), prose(150)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE\ttwo "), (None, " ".join(base)), (6, "x " * 400), (7, "z" * 900)]
    for i in range(10, 40):
        own = prose(rng.randint(3, 200))
        if i % 3 == 0:
            own[len(own) // 2 : len(own) // 2] = passage
        if i % 5 == 0:
            own = list(base)
            for _ in range(i // 5 - 2):
                own[rng.randrange(150)] = word()
        rows.append((i, "".join(w + rng.choice("   \n") for w in own)))
    return [*rows, (50, " ".join(base)), (51, " ".join(base).upper()), (52, " ".join(prose(20_000) + passage)), (4, "one two")]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with a column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, keys string").repartition(3)
