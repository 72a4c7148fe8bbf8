"""Benchmark passages against a brute-force search for windows."""

import random
import re

from fleetlife.llm.decontaminate import find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    w, hit, found = words(text), set(), set()
    for item, body in items:
        b = words(body)
        size = min(window, len(b))
        grams = {tuple(b[i:i + size]) for i in range(len(b) - size + 1)} if b else set()
        for i in range(len(w) - size + 1 if b else 0):
            if tuple(w[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(item)
    return len(w), sorted(hit), sorted(str(x) for x in found if x is not None)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    text = lambda n, k: " ".join(rng.choice(["a", "B", "cé", "d4", "e-f"][:k]) for _ in range(n))
    items = [(i, text(rng.randint(1, 12), rng.randint(2, 5))) for i in range(12)]
    items += [(3, text(9, 3)), (None, text(6, 4)), (90, None), (91, " !! "), (92, text(30, 5))]
    docs = [(i, text(rng.randint(0, 80), rng.randint(2, 5)), "x") for i in range(60)]
    docs += [(60, None, None), (61, "", ""), (62, text(20000, 5), "long"), (0, docs[0][1], "again")]
    df = spark.createDataFrame(docs, "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for options in ({"window": 4}, {"window": 6, "block_words": 20}):
        got = [(r.doc_id, r.n_words, r.hit_words, r.hit_items)
               for r in find_passages(df, bench, **options).collect()]
        want = [(d, *brute(t, items, options["window"])) for d, t, _ in docs]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_removal_and_empty_tables(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    df = spark.createDataFrame(
        [(1, f"Before it: {passage.title()}, and a good many other words that stay come after it, really."),
         (2, passage), (3, None), (4, "clean"), (5, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = {r.doc_id: r.text for r in remove_passages(df, bench).collect()}
    assert got == {1: "Before it: , and a good many other words that stay come after it, really.",
                   3: None, 4: "clean", 5: ""}
    assert remove_passages(df, bench.limit(0)).count() == 5
    assert remove_passages(df.limit(0), bench).count() == 0
