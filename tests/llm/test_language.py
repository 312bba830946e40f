"""Language detection on made-up languages whose words are drawn from different syllables."""

from __future__ import annotations

import random

from closecast.llm.language import detected_language, fit_language

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "eng", "ürt", "orb"], "cc": ["que", "ción", "osa", "ll"]}


def text_in(lang, rng, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 6))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(8)
    train = [(text_in(lang, rng), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "aa"), ("kato", None), ("", "bb")]
    model = fit_language(spark.createDataFrame(train, "text string, lang string"))
    new = [(text_in(lang, rng, 12), lang) for lang in SYLLABLES for _ in range(60)]
    new += [(None, "und"), ("", "und"), ("123 ... _", "und")]
    df = spark.createDataFrame(new, "text string, lang string")
    rows = df.select("lang", detected_language(model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.found.score <= 1 for r in rows)
    assert [r.found.lang for r in rows[-3:]] == ["und"] * 3
    long = " ".join([new[0][0]] * 20_000)
    assert spark.createDataFrame([(long,)], "text string").select(detected_language(model).lang).first()[0] == "aa"


def test_rare_language_keeps_its_words(spark):
    rng = random.Random(4)
    train = [(text_in("aa", rng), "aa") for _ in range(400)] + [(text_in("bb", rng), "bb") for _ in range(8)]
    train += [(train[0][0], "aa")] * 500  # one text that is repeated very often
    df = spark.createDataFrame(train, "text string, lang string")
    model = fit_language(df, training_texts=30, table_entries=200)
    new = [(text_in(lang, rng, 12), lang) for lang in ("aa", "bb") for _ in range(40)]
    found = spark.createDataFrame(new, "text string, lang string").select("lang", detected_language(model).alias("found"))
    assert sum(r.lang == r.found.lang for r in found.collect()) >= 0.97 * len(new)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([("words",)], "text string").selectExpr("text", "cast(null as string) as lang")
    assert df.select(detected_language(fit_language(df)).alias("found")).first().found.lang == "und"
    assert df.limit(0).select(detected_language(fit_language(df))).count() == 0
