import random

from pyspark.sql import functions as F

from tests.llm.helpers import documents
from tripflow.llm import language_id

WORDS = {"en": "the and of that with from which they have this house water", "de": "der und nicht mit sich auch werden über können schön haus wasser",
         "fr": "les des est dans pour qui sur avec être même maison très"}


def sentences(count, seed):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randrange(3, 30)))) for lang in WORDS for _ in range(count)]


def test_held_out_texts_are_recognised():
    labels, texts = zip(*sentences(150, 1))
    model = language_id.fit(list(texts), list(labels))
    found = [(lang, model.predict(text.upper() + "!? 12")) for lang, text in sentences(100, 2)]
    assert sum(lang == f[0] for lang, f in found) >= 0.97 * len(found)
    assert sum(f[2] for _, f in found) <= 0.01 * len(found)


def test_odd_texts(spark):
    rows = [(i, text) for i, (_, text) in enumerate(sentences(40, 3))]
    docs = documents(spark, rows, score="clash", rejected="clash").withColumn("lang", F.when(F.col("doc_id") < 40, "en").when(F.col("doc_id") < 80, "de"))
    odd = documents(spark, [(900, None), (901, ""), (902, "12 ... %%"), (903, "die schönen häuser und das wasser " * 50_000), (0, rows[0][1])],
                    score="clash", rejected="clash")
    both = docs.unionByName(odd)
    model = language_id.train(docs, F.lit(True))
    found = {r.doc_id: r.f for r in both.select("doc_id", language_id.identified(spark, model).alias("f")).collect()}
    assert [found[i].lang for i in (900, 901, 902, 903)] == ["und"] * 3 + ["de"] and found[900].rejected and found[900].score == 0
    kept = language_id.keep_identified(spark, both, "")
    assert kept.columns == both.columns and not {900, 901, 902} & {r.doc_id for r in kept.collect()}
    assert language_id.keep_identified(spark, both.limit(0), "").count() == 0
    assert language_id.fit([], []).predict("text") == ("und", 0.0, True)


def test_rare_languages_are_learned(spark):
    rows = [(lang, text) for lang, text in sentences(1500, 4) if lang != "fr"] + [r for r in sentences(8, 5) if r[0] == "fr"]
    docs = documents(spark, [(i, text) for i, (_, text) in enumerate(rows)]).drop("lang")
    langs = spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows)], "doc_id long, lang string")
    model = language_id.train(docs.join(langs, "doc_id"), F.lit(True))
    assert model.languages == ["de", "en", "fr"] and model.predict("les maisons sont dans le pays pour même être avec")[0] == "fr"
