import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import language_model
from tests.llm.conftest import WORD, lowered


def test_counts_and_single_word_scores(odd_docs, odd_rows):
    tokens = {row[0]: [*WORD.findall(lowered(row[1])), "\n"] for row in odd_rows}
    counts = Counter(word for doc_id, own in tokens.items() if doc_id % 4 for word in own)
    total = sum(counts.values())
    rows = language_model.text_scores(odd_docs, F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        own = tokens[row.doc_id]
        score = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(score)


def test_pairs_seen_in_training_are_likelier(spark):
    rows = [(i, "the cat sat on the mat") for i in range(30)] + [(i, "on mat the sat cat the") for i in range(30, 32)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.score for row in language_model.text_scores(docs, F.col("doc_id") < 29).collect()}
    assert found[29] > found[30] + 3


@pytest.mark.parametrize("frequent_word, kept_pair", [(0.03, 1e-8), (4e-6, 0.03), (0.03, 0.03)])
def test_pairs_outside_the_filter_count_alike(spark, monkeypatch, frequent_word, kept_pair):
    rows = [(i, f"the cat{i % 9} sat on the mat{i % 7} and cat{i % 9} slept") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learns = F.col("doc_id") < 80
    whole = {row.doc_id: row.score for row in language_model.text_scores(docs, learns).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORD", frequent_word)
    monkeypatch.setattr(language_model, "KEPT_PAIR", kept_pair)
    found = {row.doc_id: row.score for row in language_model.text_scores(docs, learns).collect()}
    assert found == pytest.approx(whole, abs=1e-4)


def test_probabilities_after_a_word_sum_to_one(spark):
    docs = spark.createDataFrame([("a b a c a b d b a a",)] * 7, "text string")
    model, _ = language_model.fit_pairs(docs)
    for context in range(len(model.words)):
        keys = language_model.pair_key(model.words[context], model.words)
        pairs = np.maximum(model.pair_counts(keys) - language_model.DISCOUNT, 0)
        chance = pairs / model.counts[context] + model.left[context] * model.alone(model.counts)
        rest = model.left[context] * model.alone(np.zeros(1))[0]  # of any new word
        assert chance.sum() + rest == pytest.approx(1, abs=0.01)


def rounded(count):
    """The smallest count with as many half powers of two."""
    return math.ceil(2 ** (math.floor(2 * math.log2(count) + 1e-9) / 2) - 1e-9)


def test_scored_documents_match_a_plain_bigram_model(spark, odd_docs, odd_rows, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = {row[0]: crc32(str(row[0]).encode()) % 10 == 0 for row in odd_rows}
    texts = {row[0]: [*WORD.findall(lowered(row[1])), "\n"] for row in odd_rows}
    training = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    counts = Counter(word for text in training for word in text)
    pairs = Counter(pair for text in training for pair in zip(text, text[1:]))
    taken = {pair: rounded(count) - 0.75 for pair, count in pairs.items() if count >= 2}
    left = Counter()
    for (context, _), share in taken.items():
        left[context] += share / counts[context]
    size = sum(counts.values()) + 0.1 * (len(counts) + 1)
    rows = language_model.documents_by_probability(spark, str(tmp_path)).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        text = texts[row.doc_id]
        score = math.log10((counts[text[0]] + 0.1) / size)
        for context, word in zip(text, text[1:]):
            chance = (counts[word] + 0.1) / size * (1 - left[context])
            score += math.log10(chance + (taken[context, word] / counts[context] if (context, word) in taken else 0))
        assert row.held_out == held_out[row.doc_id]
        assert row.score == pytest.approx(score, abs=1e-6)


def test_counts_come_back_rounded_down():
    counts = np.array([1, 2, 3, 5, 8, 100, 12345])
    back = language_model.count_at(language_model.level_of(counts))
    assert (back <= counts).all() and (back * 1.5 >= counts).all()


def test_no_documents(no_docs):
    assert language_model.text_scores(no_docs, F.lit(True)).count() == 0
