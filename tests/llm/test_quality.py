import random

from eventlens.llm.quality import QualityModel, fit_quality, score_quality


def test_rules_tell_noise_from_prose(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 9)))
    prose = lambda: " ".join(word() for _ in range(80)) + "."
    noise = lambda: " ".join(word() + "###" for _ in range(80))
    rows = [(i, noise() if i % 4 == 0 else prose(), int(i % 4 != 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs.filter("doc_id < 160"))
    assert model.rules
    scored = score_quality(docs.filter("doc_id >= 160"), model).select("doc.quality", "score").collect()
    assert len(scored) == 80 and all((r.score >= 0.5) == bool(r.quality) for r in scored)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y")], "doc_id long, text string, words string")
    assert len({r.score for r in score_quality(odd, model).collect()}) == 1
    assert fit_quality(docs.limit(0)) == QualityModel((), 0.0)
