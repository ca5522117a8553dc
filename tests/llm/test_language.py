"""Language labels: Viterbi against all paths, mixed texts, scripts and odd input."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from sentinela.llm.language import best_path, label_languages, learn_languages, split_words

SAMPLES = {
    "en": "the quick brown fox jumps over the lazy dog while thinking about nothing in particular this morning",
    "de": "der schnelle braune fuchs springt über den faulen hund und denkt dabei heute morgen an nichts besonderes",
    "ru": "быстрая коричневая лиса прыгает через ленивую собаку и ни о чём особенном сегодня утром не думает",
    "el": "η γρήγορη καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί και δεν σκέφτεται τίποτα σήμερα το πρωί",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, lang, "x") for i, (lang, text) in enumerate(SAMPLES.items())] + [(9, None, "en", "x"), (8, "text", None, "x"), (7, "", "fr", "x")]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))


def test_paths_match_trying_all_of_them():
    rng = np.random.default_rng(2)
    counts = np.array([3, 0, 6, 1, 5])
    scores = rng.normal(0, 3, (counts.sum(), 3)).astype(np.float32)
    got = best_path(scores, counts, 2.5)
    start = 0
    for n in counts:
        own, start = scores[start : start + n], start + n
        value = lambda p: sum(own[i, k] for i, k in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:]))
        if n:
            assert value(got[start - n : start].tolist()) == pytest.approx(max(map(value, product(range(3), repeat=int(n)))), abs=1e-4)


def test_words_are_runs_of_letters():
    texts = ["Ab, c1d", "", "été\nÑu", "12"]
    words = split_words(texts)
    assert words.counts.tolist() == [3, 0, 2, 0]
    found = [texts[t][b:e] for t, b, e in zip(np.repeat(range(4), words.counts), words.begins, words.ends)]
    assert found == ["Ab", "c", "d", "été", "Ñu"]


def test_languages_spans_and_odd_texts(spark, model):
    assert model.languages == ["de", "el", "en", "ru"]  # no text in French was seen
    mixed = SAMPLES["en"] + ". " + SAMPLES["de"][:60]
    texts = [mixed, SAMPLES["ru"], "ΑΛΕΠΟΎ", None, "", "123 !?", SAMPLES["de"] * 3000, "日本"]
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in label_languages(df, model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["en", "ru", "el", "und", "und", "und", "de"]
    assert [s.lang for s in got[0].spans] == ["en", "de"]
    assert abs(got[0].spans[1].start - len(SAMPLES["en"]) - 2) < 8 and got[0].spans[1].end == len(mixed.rstrip())
    assert got[3].score == 0 and got[3].spans == [] and 0.5 < got[0].score < 1 and got[7].lang_pred != "und"


def test_nothing_learned_means_undetermined(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    nothing = learn_languages(empty)
    assert nothing.languages == [] and label_languages(empty, model).count() == 0
    assert label_languages(spark.createDataFrame([(1, "hello")], "doc_id long, text string"), nothing).first().lang_pred == "und"


def test_more_languages_than_a_byte_can_number(spark):
    def word(n: int) -> str:
        return "".join(chr(97 + n // 26**k % 26) * 3 for k in range(3))

    docs = spark.createDataFrame([(n, f"{word(n)} " * 5, f"lang{n:03}") for n in range(300)], "doc_id long, text string, lang string")
    labels = {r.doc_id: r.lang_pred for r in label_languages(docs, learn_languages(docs)).collect()}
    assert labels == {n: f"lang{n:03}" for n in range(300)}


def test_accents_without_a_letter_are_no_words(spark, model):
    assert len(split_words(["́ 12", "ét ́̂e"]).begins) == 2
    docs = spark.createDataFrame([(1, "́", "en"), (2, "7 ́́", "en")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in label_languages(docs, model).collect()] == ["und", "und"]
