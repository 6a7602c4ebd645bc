"""Personal data found by anchors and widened by local parsers.

An Aho-Corasick automaton finds the few places that can belong to an address, an
account or a number: at-signs, plus signs, digits, schemes and cues such as
"IBAN". From an anchor, the stretch of characters allowed around it is measured
and a small parser validates what lies inside. Prose without anchors costs one
pass of the automaton.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrina.llm.words import slices

# In the order in which spans with the same start are listed; the first four have counts.
KINDS = ["email", "ip", "card", "phone", "url_login", "iban", "national_id"]
CUES = ["://", "iban", "ssn", "social security", "passport", "dni", "nif"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
# A label of up to three words may stand between the cue and the number.
_IBAN = re.compile(r"[\W_]*+(?:[^\W\d_]{1,20}+[\W_]++){0,3}?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
# Characters of an account number by country.
_IBAN_SIZES = {
    word[:2]: int(word[2:])
    for word in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 "
        "HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 "
        "RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
    ).split()
}
_NATIONAL = re.compile(r"[^\w]*(?:no|number|núm)?[^\w]*([0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8}[A-Z]|[A-Z]{1,2}[0-9]{6,8})\b", re.IGNORECASE)

_IP_CHARS = re.compile(r"[0-9.]*")
_CARD_CHARS = re.compile(r"[0-9 -]*")
_PHONE_CHARS = re.compile(r"\+[ ().0-9-]*")
_MAIL_SET = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether the digits carry a valid Luhn check digit."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) << (place & 1)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    """Whether an account number passes the ISO 7064 check."""
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where the account number that begins at ``start`` ends, at most at ``end``.

    Its country tells its length. For a country that isn't listed, each end of a word
    is tried, the longest first.
    """
    ends = [i + 1 for i in range(start, end) if text[i] != " "]
    size = _IBAN_SIZES.get(text[start : start + 2])
    tried = ends[size - 1 : size] if size else [e for e in reversed(ends[14:]) if not text[e : e + 1].isalnum()]
    return next((e for e in tried if valid_iban(text[start:e])), None)


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue in ["@", "+", *"0123456789", *CUES, *(c.upper() for c in CUES), *(c.capitalize() for c in CUES)]:
        found.add_word(cue, cue.lower())
    found.make_automaton()
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _dotted_quads(stretch: str, start: int) -> list[tuple[int, int]]:
    """Places of four numbers in a row, each at most 255, in a stretch of digits and dots."""
    found, row = [], []
    for part in stretch.split("."):
        row = [*row, (start, part)] if part else []
        start += len(part) + 1
        if len(row) == 4:
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for _, p in row):
                found.append((row[0][0], start - 1))
            row = []
    return found


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start, then in the order of ``KINDS``.

    Matches of a kind are the leftmost ones that don't overlap. No match leaves the
    stretch of characters that its kind allows, so each stretch is parsed once.
    """
    spans: list[tuple[int, int, str]] = []
    mail_end = ip_end = card_end = phone_end = login_end = 0
    for last, cue in _anchors().iter(text):
        if cue == "@":
            start = last
            while start > mail_end and text[start - 1] in _MAIL_SET:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last)):
                mail_end = m.end()
                spans.append((start, mail_end, "email"))
        elif cue == "+":
            if last >= phone_end:
                end = _PHONE_CHARS.match(text, last).end()
                if m := _PHONE.match(text, last, end):
                    phone_end = m.end()
                    if 9 <= len(_digits(m[0])) <= 15:
                        spans.append((*m.span(), "phone"))
        elif cue.isdigit():
            if last >= ip_end:
                ip_end = _IP_CHARS.match(text, last).end()
                spans += [(a, b, "ip") for a, b in _dotted_quads(text[last:ip_end], last)]
            if last >= card_end:
                card_end = _CARD_CHARS.match(text, last).end()
                for m in _CARD.finditer(text, last, card_end):
                    if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                        spans.append((*m.span(), "card"))
        elif cue == "://":
            start = last - 2
            while start > login_end and text[start - 1].isalnum():
                start -= 1
            if m := _LOGIN.match(text, start):
                login_end = m.end()
                spans.append((*m.span(), "url_login"))
        elif cue == "iban":
            if (m := _IBAN.match(text, last + 1)) and (end := iban_end(text, *m.span(1))):
                spans.append((m.start(1), end, "iban"))
        elif m := _NATIONAL.match(text, last + 1):
            spans.append((*m.span(1), "national_id"))
    return sorted(set(spans), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every text.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``: spans are
    ``kind:start:end`` joined by commas, in code points with the end excluded;
    ``base_sha256`` is the hash of those of the four counted kinds. A null text counts
    as empty; repeated rows are searched each for itself; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    base = KINDS[:4]
    names = ["doc_id", *(f"n_{k}" for k in base), "base_sha256", "spans"]

    def find(batches):
        for batch in slices(batches):
            counts, hashes, joined = [[] for _ in base], [], []
            for text in batch.column("text").to_pylist():
                spans = find_spans(text) if text else []
                told = [(k, f"{k}:{a}:{b}") for a, b, k in spans]
                for n, k in zip(counts, base):
                    n.append(sum(1 for x, _ in told if x == k))
                hashes.append(hashlib.sha256(",".join(t for k, t in told if k in base).encode()).hexdigest())
                joined.append(",".join(t for _, t in told))
            columns = [*(pa.array(n, pa.int64()) for n in counts), pa.array(hashes, pa.string()), pa.array(joined, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    counted = ", ".join(f"n_{k} long" for k in base)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {counted}, base_sha256 string, spans string")
