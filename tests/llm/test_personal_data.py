"""Anchored search against plain expressions over the whole text.

All addresses and numbers here are made up for the tests.
"""

import random
import re

from fleetlife.llm.personal_data import Finder, find_personal_data, passes_luhn


def plain(text):
    """The four basic kinds, by searching the whole text once for each."""
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], s[0] != "email", s[0] != "ip", s[0] != "card"))


def basic(spans):
    return [s for s in spans if s[0] in ("email", "ip", "card", "phone")]


def test_equals_whole_text_search():
    rng, finder = random.Random(3), Finder()
    for alphabet in ("0123456789. -", "a.@b-+1", "+()0123 .-", "12.25@é \n", "0 "):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
            assert basic(finder.find(text)) == plain(text), text
    text = "9" * 200_000 + " a" + ".b@c.de" * 1000 + "+1" * 5000
    assert basic(finder.find(text))[:1] == [("email", 200_001, 200_011)]


def test_added_kinds():
    found = lambda text: [(k, text[a:b]) for k, a, b in Finder().find(text)]
    assert found("account no: 12345678, done") == [("account", "12345678")]
    assert ("account", "DE89 3704 0044 0532 0130 00") in found("IBAN DE89 3704 0044 0532 0130 00.")
    assert found('token = "b44e15e09fd311c3cf31"!') == [("secret", "b44e15e09fd311c3cf31")]
    assert found("see ftp://ann:pw@host/x and https://example.org/terms") == [("address", "ftp://ann:pw@host/x")]
    assert found("The account of a token customer. Licensed under 2.0, see 3.") == []
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "é a@b.cd", None), (3, "é a@b.cd", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = find_personal_data(df)
    assert got.columns == ["doc_id", "text", "spans"]
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in got.collect()) == [
        (1, []), (2, []), (3, [("email", 2, 8)]), (3, [("email", 2, 8)])]
    assert find_personal_data(df.limit(0)).count() == 0
