import random
import re
import string

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def some_texts(count=60, seed=5):
    """Made-up texts with copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts = [None, "", "  \t\n ", "one", "One  one", "one two three four", "é ü x 漢字   𠀀", "a " * 300]
    for i in range(count):
        own = rng.choices(words, k=rng.randint(1, 160))
        kind = i % 6
        if kind == 1:
            own = own[:40] + [passage] + own[40:]
        texts.append(" ".join(own).capitalize())
        if kind == 2:
            texts.append(texts[-1])
        if kind == 3:
            near = texts[-1].split(" ")
            near[len(near) // 2] = "changed"
            texts.append("\n".join(near))
    texts.append(" ".join(rng.choices(words, k=30_000)))  # a very long text
    return texts


@pytest.fixture(scope="session")
def odd_rows():
    """Rows of documents: odd texts, null attributes and ids out of order."""
    texts = some_texts()
    ids = random.Random(9).sample(range(3 * len(texts)), len(texts))
    return [(doc_id, text, None if doc_id % 7 == 0 else "en", f"s{doc_id % 3}" if doc_id % 11 else None, None)
            for doc_id, text in zip(ids, texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with further columns, named as those that operators use or return."""
    docs = spark.createDataFrame(odd_rows, SCHEMA).repartition(3)
    clashing = ("row", "count", "size", "score", "word", "bucket", "blocks", "windows", "anchors", "first",
                "pivot", "shard", "piece", "topic", "tokens", "label", "features", "learns", "shingle")
    from pyspark.sql import functions as F

    return docs.select("*", *(F.lit("clash").alias(name) for name in clashing)).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
