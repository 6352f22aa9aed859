"""Held-out accuracy of language identification and toxicity, and the corpus pipeline."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from cellarbook.llm import language_id, toxicity
from tests.llm.conftest import prose, table

WORDS = {"en": "the and of to house water".split(), "de": "der und von zu haus wasser".split()}
# Invented insults.
INSULTS = ["grobnik", "grobnikon", "zwufflo"]


def test_languages(spark, odd_rows):
    rng = random.Random(1)
    rows = [(1000 + i, " ".join(rng.choices(WORDS[lang], k=20)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    documents = table(spark, rows + odd_rows)
    model = language_id.learn(documents)
    got = language_id.predict_documents(documents, model).collect()
    assert len(got) == len(rows) + len(odd_rows)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[doc_id].lang_pred == lang for doc_id, _, lang in rows)
    assert {by_id[i].lang_pred for i in (4, 5, 6, 11)} == {"und"} and all(0 <= r.score <= 1 for r in got)
    assert model.predict("wassers hauser")[0] == "de"  # unseen words, by their n-grams
    assert language_id.learn(table(spark, odd_rows)).predict("text") == ("und", 0.0)


def test_rare_language_beside_a_dominant_one(spark, monkeypatch):
    for name, limit in (("SAMPLE_DOCUMENTS", 60), ("KEPT_WORDS", 20), ("KEPT_GRAMS", 40)):
        monkeypatch.setattr(language_id, name, limit)
    rng = random.Random(3)
    rows = [(i, prose(i % 50, 40), "en") for i in range(3000)]
    rows += [(5000 + i, " ".join(rng.choices(WORDS["de"], k=6)), "de") for i in range(20)]
    model = language_id.learn(table(spark, rows))
    assert model.languages == ["de", "en"] and len(model.known) <= 2 * (20 + 40)
    assert model.predict("wasser und haus")[0] == "de" and model.predict(prose(7))[0] == "en"


def labelled(count):
    rng = random.Random(2)
    texts = [prose(i, 80).split() for i in range(count)]
    for i in range(0, count, 3):
        for _ in range(3):
            texts[i].insert(rng.randrange(80), rng.choice(INSULTS))
    return [(i, " ".join(t)) for i, t in enumerate(texts)], [(i, 1, int(i % 3 == 0)) for i in range(count)]


def test_toxicity(spark, odd_rows):
    rows, labels = labelled(240)
    labels = spark.createDataFrame(labels + [(None, 1, 1), (5, 1, None)], "doc_id bigint, quality int, toxic int")
    documents = table(spark, rows + [(d and d + 1000, t) for d, t in odd_rows])
    scored = toxicity.score_documents(documents, toxicity.learn(documents, labels)).collect()
    assert len(scored) == documents.count() and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= toxicity.THRESHOLD) == (r.doc_id % 3 == 0) for r in scored if r.doc_id is not None and r.doc_id < 1000]
    assert np.mean(right) > 0.95
    assert toxicity.learn(documents, labels.where("toxic = 0")) is None


def test_toxicity_learned_from_one_toxic_text():
    texts = [text for _, text in labelled(12)[0]] + ["", "!"]
    model = toxicity.train(texts, [1] + [0] * 13, [1.0] * 14)
    assert np.isfinite(model.scores(texts + ["word " * 1000])).all()


def test_gradients_match_differences():
    rng, network = np.random.default_rng(0), toxicity.Network()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    inputs, target = rng.normal(size=(6, 5, toxicity.INPUTS)), np.array([0, 1, 0, 1, 1])

    def loss():
        gates = network.project(inputs.reshape(-1, inputs.shape[-1])).reshape(3, 2, 6, 5, -1)
        p = 1 / (1 + np.exp(-network.forward(gates)[0]))
        return -np.mean(np.log(np.where(target == 1, p, 1 - p)))

    for name, gradient in network.gradients(inputs, target).items():
        at = tuple(0 for _ in gradient.shape)
        value, step = network.p[name][at], 1e-2
        network.p[name][at] = value + step
        above = loss()
        network.p[name][at] = value - step
        assert abs((above - loss()) / (2 * step) - gradient[at]) < 1e-3, name
        network.p[name][at] = value


def test_pipeline(spark, tmp_path, odd_rows):
    rows, labels = labelled(120)
    item = prose(900, 40)
    rows += [(500, rows[1][1].upper().lower() + " "), (501, prose(901) + " " + item), (502, prose(902))] + [(d and d + 1000, t) for d, t in odd_rows]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 502 in left and 501 not in left and len(left & {1, 500}) == 1
    clean = {i for i in range(120) if i % 3}
    assert len(clean & left) > 0.9 * len(clean) and len(left & set(range(0, 120, 3))) < 5


def test_toxicity_without_usable_labels(spark):
    documents = table(spark, [(i, prose(i)) for i in range(20)] + [(20, None)])
    for rows in ([], [(i, None) for i in range(20)], [(i, 1) for i in range(20)]):
        labels = spark.createDataFrame(rows, "doc_id bigint, toxic int, text string" if not rows else "doc_id bigint, toxic int")
        scored = toxicity.score_documents(documents, toxicity.learn(documents, labels)).collect()
        assert len(scored) == 21 and {r.score for r in scored} == {0.0}
        assert toxicity.drop_toxic(documents, labels).count() == 21


def test_toxicity_learns_from_long_texts(spark):
    # Made-up insults in texts of which each is longer than what the sample takes of one.
    texts = [(i, prose(i, 4000) + (" grobba snarft vileblab" * 200 if i % 2 else "") + prose(100 + i, 1000)) for i in range(60)]
    documents = table(spark, texts)
    model = toxicity.learn(documents, spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id bigint, toxic int"))
    fresh = table(spark, [(1, prose(500, 300) + " grobba snarft vileblab" * 20), (2, prose(501, 300))])
    scores = {r.doc_id: r.score for r in toxicity.score_documents(fresh, model).collect()}
    assert scores[1] > toxicity.THRESHOLD > scores[2]
