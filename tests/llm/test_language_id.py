from __future__ import annotations

import random

from pyspark.sql import functions as F

from adlake.llm.language_id import fit_languages, language

#: The most common words of three languages.
COMMON = {
    "en": "the of and to in is that it was for on are with as they be at one have this from or had by but".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont".split(),
}


def sentences(lang: str, n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(COMMON[lang], k=draw.randint(8, 80))) for _ in range(n)]


def test_held_out_texts_are_recognised(spark):
    rows = [(text, lang) for lang in COMMON for text in sentences(lang, 80, 1)]
    labelled = spark.createDataFrame([*rows, (None, "en"), ("no label", None)], "text string, lang string")
    model = fit_languages(labelled, sample_size=40)
    assert set(model.languages) == set(COMMON)
    new = [(text, lang) for lang in COMMON for text in sentences(lang, 60, 2)] + [("The of " * 50_000, "en")]
    found = spark.createDataFrame(new, "text string, lang string").withColumn("row", language("text", model))
    right = found.agg(F.avg((F.col("row.lang") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    scores = found.agg(F.min("row.score"), F.max("row.score")).first()
    assert 0 <= scores[0] <= scores[1] <= 1


def test_texts_without_letters_and_far_away(spark):
    rows = [(text, lang) for lang in COMMON for text in sentences(lang, 30, 1)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3 = ?",), ("Привет, как дела сегодня",)], "text string")
    found = [tuple(r[0]) for r in odd.select(language("text", model)).collect()]
    assert found[:3] == [("und", 0.0, True)] * 3
    assert found[3][0] in COMMON and found[3][2]  # the nearest, but rejected


def test_no_labels(spark):
    nothing = spark.createDataFrame([], "text string, lang string")
    model = fit_languages(nothing)
    assert spark.createDataFrame([("text",)], "text string").select(language("text", model)["lang"]).first()[0] == "und"
    assert nothing.select(language("text", model)).count() == 0
