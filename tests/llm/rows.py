"""Rows made up for the tests: prose, copies of it and odd cases."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, component long, n_words long, draw string"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def frame(spark, rows):
    """Documents with further columns whose names the operations use themselves."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), True, 5, 6, "x") for r in rows], SCHEMA)


def odd_documents(spark):
    long_text = prose(9, 60_000)
    return frame(spark, [(1, None, None, None), (2, "", "xx", "a"), (3, " \n\t ", "xx", None), (4, prose(1), None, "a"),
                         (4, prose(1), None, "a"), (None, prose(2), "xx", "b"), (None, None, "xx", "b"), (5, "a", "yy", "b"),
                         (6, long_text, "xx", "a"), (7, "…é ß", "yy", None)])


def no_documents(spark):
    return frame(spark, [(1, "x")]).where("false")
