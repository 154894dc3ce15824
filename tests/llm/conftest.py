"""Documents made up for the tests: words from a fixed seed, copies, near copies and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id int, bucket string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))

    texts = [prose(rng.randint(1, 150)) for _ in range(40)]
    passage = prose(40)
    texts += [prose(30) + passage + prose(30) for _ in range(5)]
    texts += [texts[0]] * 12 + [texts[1].replace(" ", "\t ")]
    long = prose(200).split(" ")
    for i in range(0, 60, 6):  # near copies, chained by growing changes
        long[i] = "changed"
        texts.append(" ".join(long))
    texts += [None, None, "", "", " \n\t", "one", "one", "a\nb\na\n\nb", "x" * 5000, "ab " * 2000, "=" * 700]
    texts += ["mail a.b@c.example or +1 (555) 123-4567, 10.0.0.1 and 4111 1111 1111 1111", "it's 12 o'clock <|endoftext|> İΣ ﬁ é 漢字 👍"]
    texts += ["menu | home | about | contact | help\n" + passage, "All rights reserved.\n" + passage]
    return [(3 * i + 1, t, None, None if i % 9 == 0 else f"s{i % 4}", None, "x", 0, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
