"""Components of similar documents against a comparison of all pairs."""

import random
import re

from fleetlife.llm.components import connected_components
from fleetlife.llm.ngram_join import join_similar
from fleetlife.llm.shingles import shingle_sets


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute(rows):
    sets = [grams(t) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[top(i)] = min(doc, least.get(top(i), doc))
    return sorted((doc, len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(rows))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_all_pairs(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(4))
    texts = [None, "", " \t\n", "one two", "ONE\n two", "one two three", "É a b c d", "é a b c d"]
    passage = [word() for _ in range(50)]
    for size in (8, 30, 120):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts += [edited(rng, base, rng.randint(0, max(1, size // 25))) for _ in range(12)]
    # Chains of edits, and short texts around one passage.
    chain = [word() for _ in range(200)]
    for k in range(15):
        chain[k * 12] = f"step{k}"
        texts.append(" ".join(chain))
    texts += [" ".join([*passage, *[word() for _ in range(rng.randint(2, 12))]]) for _ in range(30)]
    texts += ["long text " * 20_000, "Long  Text\n" * 20_000]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)] + [(1, texts[0])]
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == brute(rows)
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_group_of_edited_copies(spark):
    """Many copies with edits from a small vocabulary: some are similar, most are not quite."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(160):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(60)] = rng.choice(["red", "green"])
        rows.append((i, " ".join(words)))
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == brute(rows)


def test_null_ids_are_passed_over(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (9, "a b c d e f"), (None, "x y"), (None, None)]
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, [
        (None, 2, 5), (5, 2, 5), (9, 2, 5), (None, 1, None), (None, 0, None)]))


def test_shingles_do_not_depend_on_neighbours():
    texts = [b"A b c d e f", None, b"x", b"", b"a  B c\nd e F g a b c d e"]
    together = shingle_sets(texts)
    assert [len(s) for s in together] == [2, 0, 1, 0, 7]
    for text, whole in zip(texts, together):
        assert shingle_sets([text])[0].tolist() == whole.tolist()


def test_components(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 7), (60, 61), (62, 61), (70, 70), (61, 60)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in [*range(41), 100]} | {60: 60, 61: 60, 62: 60}
    assert {r.node: r.component for r in got} | {0: 0, 60: 60} == want
