import random

import numpy as np

from foldwise.llm.toxicity import score_toxicity, train_toxicity

# "rude" stands for an insult in these made-up texts.
RUDE = [f"rude{i}" for i in range(8)]


def made_up(seed, toxic):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(rng.choice([30, 80, 800]))]
    if toxic:
        words[rng.randrange(len(words))] = rng.choice(RUDE)
    return " ".join(words)


def corpus(frame, rows=2400):
    docs = frame([(i, made_up(i, i % 4 == 0), 7.0) for i in range(rows)], "doc_id long, text string, toxicity double")
    labels = frame([(i, int(i % 4 == 0)) for i in range(rows // 2)], "doc_id long, toxic int")
    return docs, labels


def test_held_out_texts_are_told_apart(frame):
    docs, labels = corpus(frame)
    model = train_toxicity(docs, labels)
    assert len(model.weights) < 500
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.3) == (i % 4 == 0) for i in range(1200, 2400)]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values())


def test_bounds_on_the_sample(frame):
    docs, labels = corpus(frame, 400)
    few = train_toxicity(docs, labels, rows=20)
    none = train_toxicity(docs, labels, max_features=0)
    assert 0 < few.intercept + 10 and len(none.weights) == 0 and none.intercept == 0


def test_odd_rows(frame):
    docs = frame([(1, None), (2, ""), (3, "rude0"), (3, "rude0"), (None, " ")], "doc_id long, text string")
    labels = frame([(1, 0), (2, None), (3, 1), (3, 0), (None, 1)], "doc_id long, toxic int")
    one_class = train_toxicity(docs, labels)
    scores = [r.toxicity for r in score_toxicity(docs, one_class).collect()]
    assert len(scores) == 5 and len(set(scores)) == 1 and scores[0] < 0.5
    unlabelled = train_toxicity(docs, labels.where("false"))
    assert {r.toxicity for r in score_toxicity(docs, unlabelled).collect()} == {0.5}
    assert score_toxicity(docs.where("false"), one_class).collect() == []
