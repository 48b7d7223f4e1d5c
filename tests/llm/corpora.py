"""Small document tables made up for the tests, with every odd row an operator must cope with."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Extra columns whose names the operators use themselves.
EXTRAS = "id long, digest string, doc string, kept boolean, n_chars int, word string, bucket int"


def texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Ids and texts: prose, copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(seed)
    words = ["the", "of", "and", "Straße", "été,", "niño", "a", "to", "tree.", "x", *("w%d" % i for i in range(150))]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = prose(60), "  This LINE is in many documents.\t"
    rows: list[tuple[int | None, str | None]] = []
    for i in range(40):
        text = prose(rng.randint(1, 120))
        if i % 4 == 0:
            text = f"{text}\n{line}\n{prose(8)}"
        if i % 5 == 0:
            text = f"{text} {passage}\n{passage} {prose(5)}"
        rows.append((i, text))
    for i in range(40, 55):  # near copies of one text, a word or two changed
        copy = rows[3][1].split(" ") + passage.split(" ") * 2
        for _ in range(i % 3):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(i, rows[7][1]) for i in range(55, 60)]
    rows += [(60, None), (61, ""), (62, " \n\t\n"), (63, "one"), (64, "spam " * 900), (65, "ab" * 3000), (66, "\n".join(["same old line"] * 80))]
    rows += [(None, prose(30)), (None, rows[2][1]), (5, rows[5][1]), (6, "another text under an id that is taken")]
    return rows


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows with extra columns, dealt over several partitions."""
    wide = [(i, t, None, "x", "y", None, len(t or ""), "z", 1) for i, t in rows]
    return spark.createDataFrame(wide, f"doc_id long, text string, {EXTRAS}").repartition(3)
