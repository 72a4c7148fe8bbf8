"""Language identification on small made-up samples of four languages."""

import random

from fleetlife.llm.language import UNKNOWN, identify_language, learn_dictionaries, letters

WORDS = {
    "en": "the house of that small river and they would think about which street this evening brings".split(),
    "de": "der fluss und das kleine haus nicht auch eine straße die schön über zwischen abend gehört".split(),
    "fr": "la rivière et les petites maisons qui sont près de cette école où nous étions très heureux".split(),
}


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    make = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    train = [(make(lang, 60), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("text", None), ("12", "xx")]
    dictionaries = learn_dictionaries(spark.createDataFrame(train, "text string, lang string"))
    assert sorted(dictionaries) == ["de", "en", "fr"] and list(dictionaries)[0] == "de"
    rows = [(i, make(lang, 12), lang) for i, lang in enumerate(list(WORDS) * 20)]
    rows += [(90, make("de", 9000).upper(), "de"), (91, None, None), (92, "", None), (93, "12 ½ !!", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in identify_language(df, dictionaries).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if lang)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == (UNKNOWN, 0, False) for i in (91, 92, 93))
    # A text of every language alike is not accepted.
    narrow = spark.createDataFrame([(1, "zzz")], "doc_id long, text string")
    assert not identify_language(narrow, dictionaries).first().accepted
    assert {r.lang_pred for r in identify_language(df, {}).collect()} == {UNKNOWN}


def test_copies_and_late_words_do_not_shrink_the_sample(spark):
    texts = [f"{w} {w}s" for w in WORDS["en"]]
    rows = [(t, "en") for t in texts] + [(texts[0], "en")] * 5000 + [("1 " * 3000 + "rivière", "fr"), ("ß", "de")]
    found = learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert set(found["en"].split()) == {w.encode() for t in texts for w in t.split()}
    assert found["fr"] == "rivière".encode() and found["de"] == "ß".encode()
    # A dictionary of one letter is still usable.
    df = spark.createDataFrame([("the house of that small river",)], "text string")
    assert identify_language(df, found).first().lang_pred == "en"


def test_letters():
    assert letters("ÉTÉ!! à\n12 B") == "été à b".encode()
