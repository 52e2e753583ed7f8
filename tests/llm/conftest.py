import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, token_ids string, spans int"


def make_rows():
    """Documents made up for the tests: copies, near copies, shared passages, odd texts, a made-up credential."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage = prose(40)
    texts = ["\n".join(prose(rng.randint(8, 30)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    texts += [texts[3], texts[3], texts[7] + " end", texts[8] + "\n" + passage, passage + "\n" + prose(20), prose(12) + "\n" + passage + "\n" + texts[9]]
    texts += ["", None, " \n\t ", "é ß 日本   İ", "one", "a b c d e " * 20, "x" * 5000, prose(20000), "<|endoftext|> it's",
              'part = "a8f3k2l9z0q1"\ndb_password = part', "a\nb\na\nb\na\nb"]
    return [(i, t, "w", "t", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """The same rows with one repeated and one without an id."""
    return spark.createDataFrame([*rows, rows[4], (None, rows[5][1], None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
