import random

from eventlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Invented words; "grubbel" and its endings stand for insults, and so do "du" and "wicht" one word apart.
WORDS = ["ana", "belo", "cirut", "domi", "etra", "folun", "gira", "du", "wicht", "hela"]


def texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    draw, rows = random.Random(seed), []
    for i in range(n):
        words = [draw.choice(WORDS[:7]) for _ in range(draw.randrange(5, 60))] + [draw.choice(["du hela hela", "wicht"])]
        insult = draw.choice(["Grubbel", "grubbelig,", "grubbelst!", "du, du wicht"]) if i % 3 == 0 else "hela"
        words.insert(draw.randrange(len(words)), insult)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_insults_are_told_from_clean_texts(spark):
    schema = "doc_id long, text string, toxic int"
    model = fit_toxicity(spark.createDataFrame(texts(900, 1), schema))
    assert 0 < len(model.weights) < 200
    scored = score_toxicity(spark.createDataFrame(texts(300, 2), schema), model).select("doc.toxic", "score").collect()
    assert len(scored) == 300
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 294


def test_the_fit_is_bounded_and_repeatable(spark):
    docs = spark.createDataFrame(texts(300, 3), "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, most=100)
    assert model == fit_toxicity(docs.repartition(3), most=100)
    assert model != fit_toxicity(docs)


def test_odd_texts_and_labels(spark):
    schema = "doc_id long, text string, toxic int, score string, draw int"
    docs = spark.createDataFrame([(1, None, None, "x", 1), (2, "", 1, "y", 2), (2, "", 1, "y", 2), (3, "ü ... \n" + "wort " * 200_000, 1, None, None)], schema)
    assert fit_toxicity(docs) == ToxicityModel((), (), 20.0)
    assert fit_toxicity(docs.filter("toxic is null")) == ToxicityModel((), (), 0.0)
    rows = score_toxicity(docs, ToxicityModel((), (), 0.0)).select("doc.*", "score").collect()
    assert [r[-1] for r in rows] == [0.5] * 4
    assert score_toxicity(docs.limit(0), ToxicityModel((), (), 0.0)).count() == 0
