"""Language identification: exact parses, and accuracy on held-out rows. Sentences are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from lodestar.llm import language

WORDS = {"en": "the and of to that was with have from they which house water",
         "de": "der und die nicht ein ist mit sich auch für straße haus",
         "fr": "le la et les des est une dans pour que élève maison château"}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)).capitalize() + "."


def greedy(text, sample):
    count = i = 0
    while i < len(text):
        end = i + 1
        while end < len(text) and text[i:end + 1] in sample:
            end += 1
        count, i = count + 1, end
    return count


def test_phrases_equal_a_plain_greedy_parse():
    rng = random.Random(2)
    samples = {lang: [sentence(rng, lang, 40)] for lang in WORDS}
    model = language.LanguageModel(samples)
    plain = {k: "".join(map(chr, language._symbols(language._codes(v[0]), model.alphabet) + 100)) for k,
             v in samples.items()}
    texts = [language._symbols(language._codes(t), model.alphabet) for t in
             [sentence(rng, "fr", 30), sentence(rng, "de", 8), "x", "The water and zzz 12 château", ""]]
    got = model.phrases(texts)
    for row, t in zip(got, texts):
        if len(t):
            assert list(row) == [greedy("".join(map(chr, t + 100)), plain[k]) for k in model.languages]


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang := rng.choice(list(WORDS)), rng.randint(4, 300)), lang) for i in range(600)]
    rows += [(700, None, "en"), (701, "", "de"), (702, "12 %% 34", "fr"), (703, "Ωмега", None),
             (None, rows[0][1], rows[0][2]), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("lang_pred", F.lit(3))
    test = language.held_out(F.col("doc_id"))
    out = language.identify_language(docs,
                                     language.learn_languages(docs.where(~test))).where(test | F.col("doc_id").isNull() | (F.col("doc_id") >= 700)).collect()
    real = [r for r in out if r.doc_id is None or r.doc_id < 700]
    assert len(real) > 100 and np.mean([r.lang == r.lang_pred for r in real]) > 0.99
    odd = {r.doc_id: (r.lang_pred, r.lang_score) for r in out}
    assert odd.get(700, ("und", 0)) == odd.get(701, ("und", 0)) == odd.get(702, ("und", 0)) == ("und", 0)
    assert all(0 <= r.lang_score <= 1 for r in out)


def test_without_labels_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert language.identify_language(docs, language.learn_languages(docs)).first().lang_pred == "und"
    assert language.identify_language(docs.limit(0), language.learn_languages(docs.limit(0))).count() == 0


def test_quoted_passages_leave_the_samples():
    rng = random.Random(7)
    samples = {lang: [sentence(rng, lang, 45) for _ in range(6)] for lang in WORDS}
    quotation = sentence(rng, "en", 15)
    samples["de"][2] = quotation + " " + samples["de"][2]
    own = language.own_passages(samples)
    assert quotation not in own["de"] and len(own["de"]) >= 15 and all(own.values())
    assert language.own_passages({"en": ["12 34"]}) == {"en": ["12 34"]}
