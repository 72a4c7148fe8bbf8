"""Find personal data by anchors: characters and words that mark where it may stand.

An Aho-Corasick automaton finds all anchors of a text in one pass: at-signs, plus signs
and digits, URL schemes, and words such as "account" or "token".  At each anchor a small
parser finds where the value begins and ends and checks it.  Texts without anchors cost
no more than that pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fleetlife.llm.frames import add_columns

# In this order where spans start at the same character.
KINDS = ("email", "ip", "card", "phone", "address", "account", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A URL that names a user: credentials before the host.
USER_URL = re.compile(r"://[^\s/?#@\"'<>]++@[^\s\"'<>]++")
# What may stand between a cue word and its value, and the value.
ACCOUNT = re.compile(r"(?:[ _-]?(?:no|nr|number|id))?\.?[ \t]*[:=#]?[ \t]*([A-Za-z]{0,4}[0-9](?:[ -]?[0-9A-Za-z]){5,33})(?![0-9A-Za-z])", re.I)
SECRET = re.compile(r"[ \t]*[:=][ \t]*[\"']?([0-9A-Za-z_+/=.~-]{16,})")
ACCOUNT_CUES = ("account", "iban", "passport", "customer", "insurance")
SECRET_CUES = ("token", "password", "secret", "api_key", "apikey")


def passes_luhn(digits: str) -> bool:
    """Check digit of payment cards: every second digit from the right counts double."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


class Finder:
    """Finds spans ``(kind, start, end)`` of personal data, in code points, end exclusive."""

    def __init__(self) -> None:
        self.anchors = ahocorasick.Automaton()
        parsers = {"@": self._email, "+": self._phone, **dict.fromkeys("0123456789", self._number),
                   "://": self._address}
        for cues, parser in ((ACCOUNT_CUES, self._account), (SECRET_CUES, self._secret)):
            parsers |= {form: parser for cue in cues for form in (cue, cue.capitalize(), cue.upper())}
        for anchor, parser in parsers.items():
            self.anchors.add_word(anchor, (len(anchor), parser))
        self.anchors.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """All spans by start, then by the order of ``KINDS``.  Spans of one kind do not
        overlap; a candidate that fails its check still takes up its characters."""
        self.text, self.spans = text, []
        self.done = dict.fromkeys(KINDS, 0)
        for end, (length, parser) in self.anchors.iter(text):
            parser(end + 1 - length, end + 1)
        return sorted(self.spans, key=lambda s: (s[1], KINDS.index(s[0])))

    def _take(self, kind: str, start: int, end: int, valid: bool = True) -> None:
        self.done[kind] = end
        if valid:
            self.spans.append((kind, start, end))

    def _email(self, at: int, after: int) -> None:
        start, least = at, self.done["email"]
        while start > least and self.text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(self.text, after)):
            self._take("email", start, domain.end())

    def _phone(self, at: int, after: int) -> None:
        if at >= self.done["phone"] and (m := PHONE.match(self.text, at)):
            self._take("phone", at, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15)

    def _number(self, at: int, after: int) -> None:
        if at >= self.done["card"] and (m := CARD.match(self.text, at)):
            digits = m[0].replace(" ", "").replace("-", "")
            self._take("card", at, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
        first = at == 0 or not "0" <= self.text[at - 1] <= "9"
        if first and at >= self.done["ip"] and (m := IP.match(self.text, at)):
            self._take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()))

    def _address(self, at: int, after: int) -> None:
        start = at
        while start > self.done["address"] and self.text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := USER_URL.match(self.text, at)):
            self._take("address", start, m.end())

    def _account(self, at: int, after: int) -> None:
        m = ACCOUNT.match(self.text, after)
        if m and m.start(1) >= self.done["account"] and sum(map(str.isdigit, m[1])) >= 6:
            self._take("account", *m.span(1))

    def _secret(self, at: int, after: int) -> None:
        m = SECRET.match(self.text, after)
        if m and m.start(1) >= self.done["secret"] and any(map(str.isdigit, m[1])):
            self._take("secret", *m.span(1))


def _finder() -> Callable[[list[bytes | None]], list[list]]:
    finder = Finder()
    return lambda texts: [[
        [{"kind": k, "start": a, "end": b} for k, a, b in finder.find(t.decode())] if t else []
        for t in texts]]


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``: an array of (kind, start, end) of the personal data in whole texts.

    Kinds: ``email``; ``ip`` (four parts up to 255); ``card`` (12 to 19 digits with a
    valid check digit); ``phone`` (a plus sign and 9 to 15 digits); ``address`` (a URL with
    a user before its host); ``account`` and ``secret`` (values after words that announce
    them).  Positions are code points, ends are exclusive.  Null and empty texts have no
    spans.  A column ``spans`` of ``docs`` is replaced, all others pass unchanged.
    """
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                       StructField("end", LongType())])
    return add_columns(docs, text_col, [StructField("spans", ArrayType(span))], _finder)
