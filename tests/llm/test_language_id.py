import base64
import random

from pyspark.sql import functions as F

from costline.llm.language_id import document_languages, identify_languages, page_languages, train


def test_accuracy_on_held_out_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", F.col("lang").alias("language"))
    model = train(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1")
    found = identify_languages(held_out, model).withColumnRenamed("language", "found").join(held_out, "doc_id")
    right, n, accepted = found.agg(F.avg((F.col("found") == F.col("language")).cast("int")), F.count("*"),
                                   F.avg(F.col("accepted").cast("int"))).first()
    assert n == held_out.count() and right > 0.97 and accepted > 0.99


def test_other_evidence_decides_where_text_cannot(spark, odd_texts):
    seen = [("the cat and the dog of the house", "en"), ("der hund und die katze in dem haus", "de")] * 30
    model = train(spark.createDataFrame(seen, "text string, language string"))
    rows = [(i, t, x, f"{x}.site", 1) for i, (t, x) in enumerate(seen)]
    rows += [(100, "ok", "de", None, 1), (101, "ok", None, "de.site", 1), (102, None, "en", None, 1), (103, "123", None, None, 1)]
    rows += [(200 + i, t, None, None, 1) for i, t in enumerate(odd_texts)] + [(None, "the end", None, None, 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, said string, host string, letters int")
    got = identify_languages(docs, model, declared=F.col("said"), host=F.col("host")).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    assert [by_id[i].language for i in (100, 101)] == ["de", "de"] and by_id[100].accepted
    assert not by_id[102].accepted and not by_id[103].accepted
    assert identify_languages(docs.limit(0), model).count() == 0
    nothing = train(spark.createDataFrame([], "text string, language string"))
    assert {tuple(r)[1:] for r in identify_languages(docs, nothing).collect()} == {(None, None, False)}


def test_rejects_noise_and_languages_without_labels(spark, sf_mid):
    labelled = spark.read.parquet(f"{sf_mid}/documents.parquet").select("text", F.col("lang").alias("language"))
    rng = random.Random(3)
    # Texts made up for the test: random letters, encoded random bytes, Russian, Chinese and Polish.
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)) for _ in range(20)]
    noise += [base64.b64encode(rng.randbytes(300)).decode(), "Сегодня утром мы пошли на рынок и купили свежий хлеб.",
              "今天早上我们去市场买了新鲜的面包和牛奶，然后回家做早饭。",
              "Dzisiaj rano poszliśmy na targ i kupiliśmy świeży chleb, mleko oraz trochę jabłek dla babci."]
    rows = [(i, t, "en") for i, t in enumerate(noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, said string")
    for declared in (None, F.col("said")):
        assert identify_languages(docs, train(labelled), declared=declared).where("accepted").count() == 0


def test_accepts_ordinary_text_with_unseen_words(spark, sf_mid):
    labelled = spark.read.parquet(f"{sf_mid}/documents.parquet").select("text", F.col("lang").alias("language"))
    # Written for the test; the labelled texts consist of other, invented words.
    texts = {
        "en": ["The weather was fine this morning, so we walked to the market and bought fresh bread.",
               "She has been working as a nurse at the hospital for twelve years.",
               "Every lookup side is measured before it is sent to all machines; larger ones are joined by key instead.",
               "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
        "fr": ["Le temps était beau ce matin, alors nous sommes allés au marché acheter du pain frais.",
               "Elle travaille comme infirmière à l'hôpital depuis douze ans et connaît tout le monde."],
        "de": ["Heute Morgen war das Wetter schön, deshalb gingen wir zum Markt und kauften frisches Brot.",
               "Sie arbeitet seit zwölf Jahren als Krankenschwester und kennt in der Stadt fast jeden."],
        "es": ["Esta mañana hacía buen tiempo, así que fuimos al mercado y compramos pan fresco.",
               "Trabaja como enfermera en el hospital desde hace doce años y conoce a todo el mundo."]}
    rows = [(f"{language}{i}", t) for language, some in texts.items() for i, t in enumerate(some)]
    got = {r.id: r for r in identify_languages(spark.createDataFrame(rows, "id string, text string"), train(labelled), "id").collect()}
    assert all(r.accepted for r in got.values()), {i: r for i, r in got.items() if not r.accepted}
    assert sum(i.startswith(r.language) for i, r in got.items()) >= 0.8 * len(rows)


def test_tables(spark, sf_small):
    pages = page_languages(spark, sf_small).join(spark.read.parquet(f"{sf_small}/pages.parquet"), "page_id")
    declared = F.regexp_extract("html", 'lang="(..)"', 1)
    assert pages.where(F.col("language") == declared).count() > 0.97 * pages.count()
    assert document_languages(spark, sf_small).where("accepted").count() > 190
