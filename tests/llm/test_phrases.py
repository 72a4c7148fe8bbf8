"""Collocations against counting every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlife.llm.phrases import count_phrases, find_collocations, sort_suffixes


def brute(rows, least, top=2000):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if a >= least and " " in p}
        covered = Counter()
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            for k in range(2, len(words)):
                for i in range(len(words) - k + 1):
                    covered[" ".join(words[i:i + k])] = max(covered[" ".join(words[i:i + k])], a)
        ranked = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            cuts = [(own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            if 100 * covered[phrase] < 80 * a:
                ranked.append((-score, -a, phrase.encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def texts():
    rng = random.Random(3)
    words = [rng.choice("abcdéf") * rng.randint(1, 3) for _ in range(14)] + ["It's", "ÉA", "a-b"]
    rows = [(None, "en"), ("", None), (" \t\n ,", "en"), ("One", "en"), ("the whole  passage\tstays here. " * 9, None)] * 2
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\r\n", "! "])
                       for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "de", "de", None])))
    return rows + [("In due course " * 200_000, "long")]


@pytest.mark.parametrize("common", [1_000_000, 12])
def test_equals_counting_every_phrase(spark, common):
    rows = texts()
    docs = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, size int").repartition(5)
    got = find_collocations(docs, least=6) if common > 100 else None
    if got is not None:
        assert sorted(map(tuple, got.collect())) == brute(rows, 6)
        assert sorted(map(tuple, find_collocations(docs, least=6, top=3).collect())) == brute(rows, 6, 3)
    counts = {(r.lang, r.phrase): r.n for r in count_phrases(docs, least=6, common=common, filter_bits=12).collect()}
    whole = {(r.lang, r.phrase): r.n for r in count_phrases(docs, least=6).collect()}
    assert counts == whole and len(counts) > 100


def test_no_rows(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_partition_sizes_are_counts():
    keys = np.array([[1, 2, 3], [1, 2, -1], [1, 2, 3], [0, 2, 3], [5, 5, 5]])
    found = sort_suffixes(keys, np.array([2, 1, 3, 4, 1]), 4)
    assert {(tuple(keys[p, :size]), n) for p, size, n in found} == {
        ((0,), 4), ((0, 2), 4), ((0, 2, 3), 4), ((1,), 6), ((1, 2), 6), ((1, 2, 3), 5)}
