"""Language identification: held-out accuracy, code-switched texts and the chain's sums."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from clinlake.llm.languages import Training, document_languages, fit_word_tagger, forward_backward, predict_languages, train_word_tagger
from clinlake.llm.tables import read_table
from clinlake.llm.words import Words


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(0)
    scores, moves, lengths = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 2])
    posterior, expected = forward_backward(scores, lengths, moves)
    all_moves = np.zeros((3, 3))
    for chain, n in enumerate(lengths):
        weights = {}
        for path in product(range(3), repeat=n):
            weights[path] = np.exp(sum(scores[chain, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total = sum(weights.values())
        own = np.zeros((n, 3))
        for path, w in weights.items():
            own[np.arange(n), path] += w / total
            for a, b in zip(path, path[1:]):
                all_moves[a, b] += w / total
        np.testing.assert_allclose(posterior[chain, :n], own)
    np.testing.assert_allclose(expected, all_moves)


def test_held_out_accuracy(spark, sf_mid):
    rows = document_languages(spark, sf_mid).join(read_table(spark, sf_mid, "documents").select("doc_id", "lang"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.98 and right[1] >= 0 and right[2] <= 1


def test_switches_and_odd_texts(spark):
    # Sentences made up for the test.
    english = "the river was high and the people of the town went up to the old mill with their boats "
    german = "der Fluss war hoch und die Leute aus der Stadt gingen mit ihren Booten zu der alten Mühle "
    model = fit_word_tagger({"en": [english * 3], "de": [german * 3]}, Training(lexicon_count=2, steps=60))
    posterior = model.posteriors(Words.of([english + german * 20], "isalpha"))
    assert (posterior.argmax(1)[:19] == 1).all() and (posterior.argmax(1)[19:] == 0).mean() > 0.98
    rows = [(1, english + german * 3), (2, None), (3, ""), (4, "12 345 ?!"), (5, "THE TOWN"), (5, "THE TOWN")]
    got = predict_languages(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string"), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in sorted(got, key=lambda r: r.doc_id)] == [(1, "de"), (2, "und"), (3, "und"), (4, "und"), (5, "en"), (5, "en")]
    runs = next(r.runs for r in got if r.doc_id == 1)
    assert [r.lang for r in runs] == ["en", "de"] and sum(r.words for r in runs) == len((english + german * 3).split())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "more", None)], "doc_id long, text string, lang string")
    model = train_word_tagger(docs)
    assert [r.lang_pred for r in predict_languages(docs, model).collect()] == ["und", "und"]
    assert predict_languages(docs.limit(0), model).count() == 0
