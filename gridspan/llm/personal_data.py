"""Personal data in texts, found from cues and delimited by local parsers.

One Aho-Corasick pass over a text reports at-signs, plus signs, digits, schemes
and cue words.  Around each, a small parser works out where the item starts and
ends and checks it, so text without cues is read only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gridspan.llm.texts import annotate

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret", "street")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: User and password before the host of a link.
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/]+")
#: Characters of an international account number in each country.
ACCOUNT_LENGTHS = {
    entry[:2]: int(entry[2:])
    for entry in (
        "AD24 AE23 AL28 AO25 AT20 AZ28 BA20 BE16 BF28 BG22 BH22 BI27 BJ28 BR29 BY28 CF27 CG27 CH21 CI28 CM27 "
        "CR22 CV25 CY28 CZ24 DE22 DJ27 DK18 DO28 DZ26 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GA27 GB22 GE22 GI23 "
        "GL18 GQ27 GR27 GT28 GW25 HN28 HR21 HU28 IE22 IL23 IQ23 IR26 IS26 IT27 JO30 KM27 KW30 KZ20 LB28 LC32 "
        "LI21 LT20 LU20 LV21 LY25 MA28 MC27 MD24 ME22 MG27 MK19 ML28 MN20 MR27 MT31 MU30 MZ25 NE28 NI28 NL18 "
        "NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SN28 SO23 ST25 "
        "SV28 TD27 TG28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
    ).split()
}
ACCOUNTS = {n: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}") for n in set(ACCOUNT_LENGTHS.values())}
#: From a cue word to the value that it announces.
ASSIGNED = re.compile(r"""[\w-]{0,20}["']?\s{0,3}[:=]\s{0,3}""")
SECRET = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Behind a password cue: a value in quotes, the run up to white space, or such a run behind a quote that never closes.
PASSWORD = re.compile(
    r"""(?:"((?:\\.|[^"\\\n]){6,})"|'((?:\\.|[^'\\\n]){6,})'|(?!["'])(\S{6,})|["']([^\s"']{6,}))"""
)
LEAST_PASSWORD = 6
#: A bare password has one of these; words of letters alone follow "password:" in ordinary writing and code.
NOT_A_WORD = re.compile(r"[0-9!@#$%^&*?+~]")
STREET = re.compile(r"[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]+ ){1,3}\Z")

PASSWORD_CUES = ("password", "passwd", "secret")
SECRET_CUES = ("token", "api_key", "apikey", "api-key", "access_key", "private_key")
ACCOUNT_CUES = ("iban",)
STREET_CUES = (" Street", " Road", " Avenue", " Lane", " Drive", " Boulevard")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid_account(text: str) -> bool:
    """Whether an international account number's remainder by 97 is 1."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


@lru_cache(maxsize=1)
def cues() -> ahocorasick.Automaton:
    """Automaton over all cues; each reports the parser's name and the cue's length."""
    automaton = ahocorasick.Automaton()
    words = {"@": "email", "+": "phone", "://": "login"} | dict.fromkeys("0123456789", "digits")
    words |= dict.fromkeys(STREET_CUES, "street")
    for kind, names in (("password", PASSWORD_CUES), ("secret", SECRET_CUES), ("account", ACCOUNT_CUES)):
        words |= {w: kind for name in names for w in (name, name.capitalize(), name.upper())}
    for word, kind in words.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


class Finder:
    """Finds the items of one text from left to right, without overlaps within a kind."""

    def __init__(self, text: str):
        self.text = text
        self.done = dict.fromkeys(KINDS, 0)
        self.run_end = 0
        # Ends of the last runs that were no secret and no password: what starts within them is none either.
        self.no_secret = self.no_password = 0
        self.spans: list[Span] = []

    def take(self, kind: str, start: int, end: int, valid: bool = True) -> None:
        self.done[kind] = end
        if valid:
            self.spans.append((kind, start, end))

    def email(self, at: int, _: int) -> None:
        start, least = at, self.done["email"]
        while start > least and self.text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(self.text, at + 1)):
            self.take("email", start, domain.end())

    def digits(self, at: int, _: int) -> None:
        if at < self.run_end:
            return
        self.run_end = at + 1
        while self.run_end < len(self.text) and "0" <= self.text[self.run_end] <= "9":
            self.run_end += 1
        if at >= 2 and self.text[at - 2 : at] in ACCOUNT_LENGTHS:
            self.account_from(at - 2, labelled=False)
        if at >= self.done["ip"] and (found := ADDRESS.match(self.text, at)):
            self.take("ip", *found.span(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found[0].split(".")))
        if at >= self.done["card"] and (found := CARD.match(self.text, at)):
            number = found[0].replace(" ", "").replace("-", "")
            self.take("card", *found.span(), 12 <= len(number) <= 19 and luhn(number))

    def phone(self, at: int, _: int) -> None:
        if at >= self.done["phone"] and (found := PHONE.match(self.text, at)):
            self.take("phone", *found.span(), 9 <= sum("0" <= c <= "9" for c in found[0]) <= 15)

    def login(self, at: int, _: int) -> None:
        if at >= self.done["login"] and (found := LOGIN.match(self.text, at)):
            self.take("login", at + 3, found.end())

    def account(self, at: int, length: int) -> None:
        start = at + length
        while start < len(self.text) and start < at + length + 4 and self.text[start] in " :=#":
            start += 1
        self.account_from(start, labelled=True)

    def account_from(self, start: int, labelled: bool) -> None:
        """Take the account number of its country's length; without a label it may not be part of a longer run."""
        length = ACCOUNT_LENGTHS.get(self.text[start : start + 2])
        if length is None or start < self.done["account"]:
            return
        found = ACCOUNTS[length].match(self.text, start)
        if found and valid_account(found[0]):
            around = self.text[max(0, start - 1) : start] + self.text[found.end() : found.end() + 1]
            if labelled or not any(c.isascii() and c.isalnum() for c in around):
                self.take("account", *found.span())

    def secret(self, at: int, length: int) -> None:
        if not (assigned := ASSIGNED.match(self.text, at + length)):
            return
        start = assigned.end() + (self.text[assigned.end() : assigned.end() + 1] in ("'", '"'))
        if start < max(self.done["secret"], self.no_secret) or not (found := SECRET.match(self.text, start)):
            return
        if any("0" <= c <= "9" for c in found[0]):
            self.take("secret", *found.span())
        else:
            self.no_secret = found.end()

    def password(self, at: int, length: int) -> None:
        if at < self.done["secret"] or not (assigned := ASSIGNED.match(self.text, at + length)):
            return
        quoted = self.text[assigned.end() : assigned.end() + 1] in ("'", '"')
        if assigned.end() < self.no_password and not quoted:
            return
        if not (found := PASSWORD.match(self.text, assigned.end())):
            return
        start, end = found.span(found.lastindex)
        if found.lastindex > 2:  # no closing quote
            run_end = end
            end = start + len(found[found.lastindex].rstrip(""",.;:)]}>"'"""))
            if end - start < LEAST_PASSWORD or not NOT_A_WORD.search(self.text, start, end):
                self.no_password = run_end
                return
        self.take("secret", start, end)

    def street(self, at: int, length: int) -> None:
        before = self.text[max(0, at - 60) : at + 1]
        # Search from each number, as the house number is the last one before the name.
        for number in reversed([m.start() for m in re.finditer(r"(?<![0-9])[0-9]", before)]):
            if STREET.match(before, number):
                self.take("street", at + 1 - len(before) + number, at + length)
                break


def find_spans(text: str) -> list[Span]:
    """All items of a text as (kind, start, end) in code points, by start and then kind."""
    finder = Finder(text)
    parsers: dict[str, Callable[[int, int], None]] = {
        k: getattr(finder, k) for k in ("email", "digits", "phone", "login", "account", "password", "secret", "street")
    }
    for end, (kind, length) in cues().iter(text):
        parsers[kind](end + 1 - length, length)
    return sorted(finder.spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each item replaced by its kind in brackets; overlapping items become one."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``spans`` (kind, start, end; code points, end exclusive) of each whole text.

    Emails, IP addresses, card and phone numbers are matched leftmost first and
    without overlaps within a kind.  Logins in links, account numbers, secrets
    and street addresses are added.  A null or empty text has no spans.
    """
    span = StructType(
        [StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]
    )

    def start():
        return lambda texts: [[find_spans(t.decode("utf-8", "replace")) if t else [] for t in texts]]

    return annotate(docs, start, [StructField("spans", ArrayType(span))], text=text, keep=keep)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text``; a null text stays null and other columns stay as they are."""

    def one(value: bytes | None) -> str | None:
        if value is None:
            return None
        string = value.decode("utf-8", "replace")
        return mask(string, find_spans(string))

    def start():
        return lambda texts: [list(map(one, texts))]

    return annotate(docs, start, [StructField(text, StringType())], text=text).select(*docs.columns)


def _is_kind(*kinds: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"].isin(*kinds)


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_personal_data(docs, keep=["doc_id"])
    of_kind = {
        f"n_{k}": F.size(F.filter("spans", _is_kind(k))).cast("long") for k in BASE_KINDS
    }
    base = F.filter("spans", _is_kind(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(c.alias(name) for name, c in of_kind.items()),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
