import random

import pytest

SCHEMA = "doc_id long, text string, id string, bands int, low int, hash string, _id int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with columns whose names operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, text, "x", 1, 2, "y", 3) for i, text in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for tests: prose, copies, near copies, shared passages and odd ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdéñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    texts = [prose(rng.randint(1, 300)) for _ in range(60)]
    passage = prose(60)
    texts += [f"{prose(40)} {passage} {prose(40)}" for _ in range(10)]
    for _ in range(30):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [texts[0]] * 5 + [None, "", " \n\t", "one", "two words", "ONE", "\n\n", "😀 " * 40, "a" * 5000, "ab " * 3000]
    return list(enumerate(texts))
