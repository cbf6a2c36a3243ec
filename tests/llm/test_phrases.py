import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm.phrases import phrase_fingerprint, phrase_hashes, phrase_keys, phrase_likeness
from tests.llm.conftest import some_texts


def phrases(text):
    found, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in found:
            found.add(text[start:end])
            start = end
    return found


def test_hashes_stand_for_the_phrases_of_the_parse():
    texts = [(text or "").encode()[:5000] for text in some_texts(12)]
    hashes = [set(phrase_hashes(phrase_keys(text)).tolist()) for text in texts]
    for one, own in zip(texts, hashes):
        for other, theirs in zip(texts, hashes):
            assert len(own & theirs) == len(phrases(one) & phrases(other))


def test_likeness_is_near_the_share_of_common_phrases(spark):
    texts = some_texts(40)
    pairs = [(a, b) for a, b in zip(texts, texts[1:])] + [(text, text) for text in texts] + [(None, ""), (None, None)]
    docs = spark.createDataFrame(pairs, "a string, b string")
    prints = docs.select("*", phrase_fingerprint(F.col("a")).alias("x"), phrase_fingerprint(F.col("b")).alias("y"))
    errors = []
    for a, b, likeness in prints.select("a", "b", phrase_likeness(F.col("x"), F.col("y"))).collect():
        one, other = phrases((a or "").encode()), phrases((b or "").encode())
        exact = len(one & other) / len(one | other) if one | other else 1
        errors.append(abs(likeness - exact))
        assert likeness == 1 if (a or "") == (b or "") else likeness <= 1
    assert np.mean(errors) < 0.05 and max(errors) < 0.3
