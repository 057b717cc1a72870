import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd cases."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(400)]
    write = lambda n: " ".join(rnd.choices(words, k=n))
    passage = write(90)
    out = [write(rnd.randint(30, 200)) for _ in range(40)]
    out += [out[0], out[0], out[1] + " one more end", f"{write(60)} {passage} {write(30)}", f"{write(20)} {passage}", passage + " " + passage]
    for i in range(6):
        changed = out[2].split(" ")
        changed[5 * i] = f"new{i}"
        out.append(" ".join(changed))
    return [*out, None, "", " \n ", "two words", "two  WORDS", "é" * 300, "ab" * 700, "x" * 450]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "a", 1.0, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, score double, n long").repartition(3)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows without doc_id and rows that occur twice."""
    return spark.createDataFrame([(None, "some text here"), (None, None), (1, "a b c d e f g"), (1, "a b c d e f g"), (1, "other")],
                                 "doc_id long, text string")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
