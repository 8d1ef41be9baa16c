import random
import string

import numpy as np
from pyspark.sql import functions as F

from conftest import tables
from streetlake.llm import langid, queries


def test_held_out_accuracy_and_calibration(spark):
    rows = queries.predicted_languages(spark, tables("sf0.01")).collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(tables("sf0.01") + "/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert len(rows) == len(truth) and len(held) > 200
    right = [r.lang_pred == truth[r.doc_id] for r in held]
    assert np.mean(right) > 0.98
    assert abs(np.mean(right) - np.mean([r.score for r in held])) < 0.03


def test_weights_are_sparse(spark):
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet")
    model = langid.train(docs)
    assert 0 < (model.weights != 0).mean() < 0.5


def test_odd_rows(spark):
    # Made up for the test.
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "", None), (5, "123 !", "fr"),
            (6, "the " * 50_000, None), (None, "und die", None), (6, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    got = langid.identify(docs, langid.train(docs)).collect()
    assert len(got) == 8 and {r.doc_id for r in got if r.lang_pred == "und"} == {3, 4, 5}
    assert all(0 <= r.score <= 1 for r in got)
    assert langid.identify(docs, langid.train(docs.limit(0))).where("lang_pred = 'und'").count() == 8
    assert langid.identify(docs.limit(0), langid.train(docs)).count() == 0
    one = langid.identify(docs, langid.train(docs.where("lang = 'en'"))).where("doc_id = 2").first()
    assert (one.lang_pred, one.score) == ("en", 1.0)
    assert langid.keep_identified(docs).columns == docs.columns


def test_rows_that_share_an_id_are_kept_one_by_one(spark):
    # Made up for the test.
    rows = [(None, "the cat and the dog", "en"), (None, "123 !", "en"), (1, "der hund und die katze", "de"), (1, None, "de")]
    kept = langid.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[0][:2], rows[2][:2]}


def test_unknown_languages_go_and_mixed_texts_stay(spark):
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang")
    rnd = random.Random(3)
    clean = {lang: " ".join(r.text for r in docs.where(f"lang = '{lang}' AND length(text) BETWEEN 800 AND 3000").orderBy("doc_id").limit(2).collect())
             for lang in ("en", "fr")}
    # Made up for the test.
    unknown = ["Kesällä päivät ovat pitkiä ja talvella lumi peittää maan. Monet ihmiset viettävät aikaa mökillä järven rannalla, saunovat ja uivat. " * 3,
               "Летом дни длинные, а зимой снег покрывает землю. Люди проводят время на берегу озера и собирают ягоды в лесу. " * 3,
               " ".join("".join(rnd.choices(string.ascii_lowercase, k=rnd.randint(2, 9))) for _ in range(200))]
    given = unknown + [clean["en"][:700] + " " + clean["fr"][:700], clean["en"], clean["fr"]]
    kept = langid.keep_identified(docs.union(spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(given)], docs.schema)))
    assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == {-4, -5, -6}


def test_a_common_text_is_fitted_once(spark):
    # Made up for the test: one text makes up most of the table.
    docs = spark.createDataFrame([("the same text again", "en")] * 3000 + [(f"der text {i}", "de") for i in range(50)], "text string, lang string")
    model = langid.train(docs, texts_per_language=5000)
    assert model.predict("the same text")[0] == "en" and model.predict("der text")[0] == "de"
