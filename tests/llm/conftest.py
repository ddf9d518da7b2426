import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def sentence(rng, words=12):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts with copies, near copies, nulls, blanks, odd white space, a long text and a repeated row."""
    rng = random.Random(5)
    base = ["\n".join(sentence(rng, rng.randint(4, 40)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts = base + base[:8] + [t.upper() for t in base[3:6]]
    for t in base[10:25]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, None, "", " \n\t", "one", "One", "two words", "é ü  x", base[0] * 40, "!!! ??? 123"]
    rows = [(i * 7, t, ("en", "de", None)[i % 3], (None, "a", "b", "é")[i % 4], i, "x") for i, t in enumerate(texts)]
    rows.append(rows[2])
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
