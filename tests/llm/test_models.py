"""Held-out accuracy and odd inputs of the classifiers; all sentences are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from archivist.llm import language, quality, toxicity

WORDS = {"en": "the and that with from which thing other people about would there their because through",
         "de": "der die und nicht eine werden durch zwischen über können schon immer gegen wieder straße",
         "fr": "les des une dans pour avec être très où déjà toujours contre encore chaque première"}


def texts(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[lang].split(), k=30)) for _ in range(n)]


def test_language(spark):
    rows = [(k, t, lang) for lang in WORDS for k, t in enumerate(texts(lang, 40, lang))] + [(99, None, "en"), (98, "text", None)]
    dictionaries = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert list(dictionaries) == ["de", "en", "fr"]
    new = [(lang, t) for lang in WORDS for t in texts(lang, 10, lang + "new")] + [("und", None), ("und", ""), ("und", "12 + !"), ("und", "½ ²")]
    df = spark.createDataFrame(new + [("en", "that people " * 40_000)], "lang string, text string")
    got = df.select("lang", language.language(F.col("text"), dictionaries).alias("found")).collect()
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in got)
    assert df.select(language.language(F.col("text"), {}).alias("found")).first().found.lang == "und"


def test_language_rejects_narrow_margins(spark):
    rows = [(k, t, lang) for lang in WORDS for k, t in enumerate(texts(lang, 40, lang))]
    dictionaries = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    plain, mixed = texts("de", 1, "plain")[0], "xq"  # letters that no language has
    df = spark.createDataFrame([(0, plain), (1, mixed), (2, None)], "k int, text string")
    got = {r.k: r.found for r in df.select("k", language.language(F.col("text"), dictionaries).alias("found")).collect()}
    assert [got[k].rejected for k in range(3)] == [False, True, True] and got[1].lang in WORDS
    strict = df.select(language.language(F.col("text"), dictionaries, min_margin=1.0).alias("found"))
    assert all(r.found.rejected for r in strict.collect())


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up sentences: rude words make a text toxic, runs of signs make it poor."""
    rng, rows, labels = random.Random(5), [], []
    for k, text in enumerate(texts("en", 600, "labels")):
        toxic, poor = k % 3 == 0, k % 4 == 0
        words = text.split()
        if toxic:
            words[rng.randrange(30)] = rng.choice(["idiot", "moron"])
        if k % 5 == 0 or toxic and k % 2 == 0:
            words[0] = "women"  # named more often in toxic texts
        rows.append((k, " ".join(w + " ***" * poor for w in words), "x"))
        labels.append((k, int(not poor), int(toxic)))
    labels += [(None, 1, 1), (3, None, None), (10_000, 1, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, label string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_toxicity_reacts_to_rude_words_but_not_to_groups(spark, labelled):
    model = toxicity.train(*labelled)
    score = model.scorer()
    assert score("the thing is an idiot") > 0.8 > 0.3 > score("the thing and other people")
    assert abs(score("women would be there") - score("men would be there")) < 0.02
    df = spark.createDataFrame([(None,), ("",), ("moron " * 50_000,)], "text string")
    low, same, high = [r[0] for r in df.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert low == same < 0.3 < high


def test_quality_and_calibration(spark, labelled):
    model = quality.train(*labelled)
    df = spark.createDataFrame([(t,) for t in texts("en", 20, "q")] + [(t.replace(" ", " *** "),) for t in texts("en", 20, "r")], "text string")
    got = np.array([r[0] for r in df.select(quality.quality(F.col("text"), model)).collect()])
    assert got[:20].min() > 0.5 > got[20:].max()
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    scores = [r[0] for r in odd.select(quality.quality(F.col("text"), model)).collect()]
    assert scores[0] == scores[1] and 0 <= scores[0] <= 1


def test_word_vectors_come_from_all_documents(spark, labelled):
    docs, labels = labelled
    unlabelled = spark.createDataFrame([(20_000, "zyx wvu zyx tsr", "x")], docs.schema)  # made-up words
    everything = docs.union(unlabelled)
    model = quality.train(everything, labels, sample_rows=100)
    buckets = quality.Buckets()
    assert model.vectors[buckets.of("zyx")].any()
    all_texts = [r.text for r in everything.select("text").collect()]
    assert np.array_equal(model.vectors, quality.unit(quality.context_sums(all_texts, buckets, quality.index_vectors()).astype(float)))


def test_training_without_labels(spark, labelled):
    docs, labels = labelled
    one = docs.limit(1)
    for module, score in ((toxicity, "toxicity"), (quality, "quality")):
        model = module.train(docs, labels.limit(0))
        assert 0 <= one.select(getattr(module, score)(F.col("text"), model)).first()[0] <= 1
