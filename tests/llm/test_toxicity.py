"""Toxicity scores on held-out texts; the marked words are made up for the test."""

import random

from fleetlife.llm.toxicity import learn_toxicity, score_toxicity


def make(rng, toxic):
    words = ["".join(rng.choice(["ba", "ko", "li", "me", "tu", "ra"]) for _ in range(rng.randint(1, 4)))
             for _ in range(rng.randint(5, 60))]
    if toxic:
        words[rng.randrange(len(words))] = rng.choice(["grumblux", "Snarvok!"])
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, make(rng, i % 5 == 0), i % 5 == 0, "x") for i in range(600)]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y, _ in rows if i < 400] + [(401, None)],
                                   "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, min_texts=5)
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = sum((got[i] >= 0.5) == y for i, _, y, _ in rows if i >= 400)
    assert right >= 196
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!! 12"), (4, "balime " * 50_000 + "grumblux")],
                                "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(odd, model).collect()}
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[4]
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_labels_of_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for marks, want in (([(1, 1)], 1.0), ([(1, 0)], 0.0), ([], 0.0)):
        model = learn_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
        assert all(round(r.score, 6) == want for r in score_toxicity(docs, model).collect())
