import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.mixing import EVENNESS, documents_in_mix, raked, sampling_probabilities
from tests.llm.conftest import WORD


def plainly_raked(cells):
    """Weights of (source, lang, topic, tokens) rows by the same rule, in plain NumPy."""
    tokens = np.array([cell[3] for cell in cells], float)
    weights = np.ones(len(cells))
    for _ in range(500):
        for i in range(3):
            own = np.unique([cell[i] for cell in cells], return_inverse=True)[1]
            wanted = np.bincount(own, tokens) ** EVENNESS
            weights *= (wanted / wanted.sum() / np.bincount(own, weights * tokens))[own]
    return weights / weights.max()


def test_weights_match_plain_fitting(spark):
    rng = random.Random(3)
    cells = [(*key, rng.randint(1, 900)) for key in itertools.product("abcde", ("en", "fr"), ("law", "general")) if rng.random() < 0.8]
    found = {row[:3]: row.weight for row in raked(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), {}).collect()}
    assert found == pytest.approx({cell[:3]: weight for cell, weight in zip(cells, plainly_raked(cells))}, rel=1e-3)


def test_small_sources_are_lifted_however_many_there_are(spark, tmp_path):
    sources = [(f"large{i}", 20) for i in range(10)] + [(f"small{i}", 1) for i in range(150)]
    rows = [(i, "five words in each text", "en", source, None) for i, source in enumerate(
        source for source, size in sources for _ in range(size))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = documents_in_mix(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.probability == pytest.approx(1 if row.source.startswith("small") else 20 ** (EVENNESS - 1), rel=1e-5)


def test_wanted_shares_are_reached(spark):
    rows = [(i, "some words here", "en" if i % 3 else "fr", f"s{i % 2}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sampling_probabilities(docs, {"lang": {"en": 0.5, "fr": 0.5}, "source": {"s0": 0.7, "s1": 0.3}})
    for name, value, share in (("lang", "fr", 0.5), ("source", "s0", 0.7)):
        tokens = F.when(F.col(name) == value, F.col("tokens")).otherwise(0)
        expected, drawn = found.agg(F.sum(tokens * F.col("probability")) / F.sum(F.col("tokens") * F.col("probability")),
                                    F.sum(tokens * F.col("kept").cast("int")) / F.sum(F.col("tokens") * F.col("kept").cast("int"))).first()
        assert expected == pytest.approx(share, abs=1e-6) and drawn == pytest.approx(share, abs=0.06)


def test_odd_documents(odd_docs, odd_rows, no_docs):
    rows = {row.doc_id: row for row in sampling_probabilities(odd_docs).collect()}
    assert len(rows) == len(odd_rows)
    assert all(rows[row[0]].tokens == len(WORD.findall(row[1] or "")) for row in odd_rows)
    assert all(0 < row.probability <= 1 for row in rows.values())
    assert sampling_probabilities(no_docs).count() == 0
