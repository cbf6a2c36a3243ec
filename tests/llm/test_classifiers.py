import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.quality import QualityModel, quality_scores
from fleetlens.llm.toxicity import FIGURES, toxicity_features, toxicity_scores
from tests.llm.conftest import some_texts


def labelled(rng, count):
    """Made-up prose; every fifth text is garbled and another fifth is abusive."""
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for doc_id in range(count):
        own = rng.choices(words, k=rng.randint(20, 120))
        if doc_id % 5 == 1:
            own = [word + rng.choice(["***", "$$$", "|"]) for word in own]
        if doc_id % 5 == 2:
            for at in rng.sample(range(len(own)), 3):
                own[at] = rng.choice(["you idiot", "stupid", "your trash"])
        rows.append((doc_id, " ".join(own), int(doc_id % 5 != 1), int(doc_id % 5 == 2)))
    return rows


@pytest.fixture(scope="module")
def rows():
    return labelled(random.Random(8), 600)


@pytest.fixture(scope="module")
def tables(spark, rows):
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    extra = spark.createDataFrame([(10_000 + i, text) for i, text in enumerate(some_texts(6))], docs.schema)
    labels = spark.createDataFrame([(row[0], row[2], row[3]) for row in rows], "doc_id long, quality int, toxic int")
    return docs.unionByName(extra).withColumn("score", F.lit("clash")), labels


@pytest.mark.parametrize("score, label", [(quality_scores, 2), (toxicity_scores, 3)])
def test_held_out_labels_are_met(tables, rows, score, label):
    docs, labels = tables
    found = dict(score(docs, labels, F.col("doc_id") % 3 != 0).collect())
    assert len(found) == docs.count() and all(0 <= value <= 1 for value in found.values())
    held_out = [row for row in rows if row[0] % 3 == 0]
    right = [(found[row[0]] >= 0.5) == bool(row[label]) for row in held_out]
    assert np.mean(right) > 0.97


def test_labels_that_may_not_be_learnt_from_change_nothing(tables):
    docs, labels = tables
    learn = F.col("doc_id") % 3 != 0
    other = labels.withColumns({name: F.when(learn, F.col(name)).otherwise(1 - F.col(name)) for name in ("quality", "toxic")})
    for score in (quality_scores, toxicity_scores):
        assert sorted(score(docs, labels, learn).collect()) == sorted(score(docs, other, learn).collect())


def test_without_labels_or_documents(tables, no_docs):
    docs, labels = tables
    none = labels.limit(0)
    assert {row.score for row in quality_scores(docs, none, F.lit(True)).collect()} == {0.5}
    assert {row.score for row in toxicity_scores(docs, none, F.lit(True)).collect()} == {0.0}
    assert quality_scores(no_docs, labels, F.lit(True)).count() == toxicity_scores(no_docs, labels, F.lit(True)).count() == 0


def test_abuse_in_words_of_no_list_is_learnt(spark):
    # Made up for the test: the words of abuse belong to no language.
    rng = random.Random(6)
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(3, 8))) for _ in range(300)]
    rows = []
    for doc_id in range(600):
        own = rng.choices(words, k=rng.randint(20, 120))
        if doc_id % 5 == 2:
            for at in rng.sample(range(len(own)), 3):
                own[at] = rng.choice(["zubgak", "vomduk", "bugzum"])
        rows.append((doc_id, " ".join(own), int(doc_id % 5 == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = dict(toxicity_scores(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.col("doc_id") % 3 != 0).collect())
    assert np.mean([(found[row[0]] >= 0.5) == bool(row[2]) for row in rows if row[0] % 3 == 0]) > 0.97


def test_class_prior_of_a_mixture():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(0, 1, (6000, 2)), rng.normal(5, 1, (1500, 2))
    model = QualityModel(good[:3000], np.concatenate([good[3000:], bad[:1000]]))
    assert abs(model.prior - 0.75) < 0.05
    assert (model.scores(good) > 0.5).mean() > 0.97 and (model.scores(bad) < 0.5).mean() > 0.97


def test_figures_of_abuse():
    import pyarrow as pa

    rows = toxicity_features(pa.array(["You are an IDIOT!", "an 1d10t, i say", "a fine day", ""]))
    figures = [dict(zip(FIGURES, row)) for row in rows]
    assert figures[0]["insults"] == figures[0]["aimed_abuse"] == 0.25 and figures[0]["loud_marks"] > 0
    assert figures[1]["disguised_abuse"] > 0 and figures[1]["insults"] == 0
    assert figures[2]["abuse_count"] == figures[2]["disguised_abuse"] == 0 == figures[3]["capitals"]
