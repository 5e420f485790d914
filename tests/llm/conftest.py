import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, label string, node bigint, shard int, slot int"


def prose(seed: int, n: int) -> str:
    """Made-up words that no two seeds share in the same order."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Documents with copies, near copies, shared passages, NULL and empty texts, a very long text and odd spaces."""
    base = [prose(i, 60) for i in range(12)]
    shared = prose(99, 30)
    texts = [*base, base[0], base[0].upper(), base[1] + " one more", shared + " " + base[2], base[3] + "\n" + shared]
    texts += [None, "", " \t\n", "two words", "two words", "a b  \x0b c", prose(7, 30_000), (base[4] + " ") * 3]
    return [(i, t, f"s{i % 3}" if i % 5 else None, "x", 1, 2, 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
