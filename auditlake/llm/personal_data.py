"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.quality import with_text
from auditlake.llm.texts import text_function

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "credential", "listed_card", "listed_phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

# Score of a span by its form alone, and words close by that raise it.
_FORM_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3, "credential": 0.6,
               "listed_card": 0.7, "listed_phone": 0.6}
_CONTEXT = {
    "email": r"e-?mail|contact|write to",
    "ip": r"\bip\b|host|server|address",
    "card": r"card|visa|credit|payment",
    "phone": r"phone|call|\btel\b|mobile|fax",
    "iban": r"iban|account|bank",
    "national_id": r"\bssn\b|social security|national id|tax id",
    "credential": r"login|user|secret|private",
    "listed_card": r"cards|visa|credit|payment",
    "listed_phone": r"phone|call|\btel\b|mobile|fax",
}
_CONTEXT = {kind: re.compile(f"(?i){pattern}") for kind, pattern in _CONTEXT.items()}

# Runs are taken whole (possessive), so that each pattern passes a long text once.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)++")
_NUMBER = re.compile(r"[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_CREDENTIAL = re.compile(r"(?i)(?<![a-z])(?:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{8,}+)")
_KEY = re.compile(
    r"(?<![A-Za-z0-9])A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])|"
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]++|-(?!----END))*+(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?"
)
_ONE_CARD = re.compile(r"(?<![0-9])[2-6](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])")
_DIGIT_GROUP = re.compile(r"[0-9]++")

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether a number of digits passes the Luhn check of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number passes its mod-97 check."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: each @ is widened to its local part and needs a dotted domain."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def ip_addresses(text: str) -> Iterator[Span]:
    """Four dotted numbers of at most 255, taken in turn from each dotted run."""
    for run in _DOTTED.finditer(text):
        parts = list(_NUMBER.finditer(text, *run.span()))
        for first in range(0, len(parts) - 3, 4):
            four = parts[first : first + 4]
            if all(len(p := part.group().lstrip("0")) <= 3 and int(p or 0) <= 255 for part in four):
                yield four[0].start(), four[3].end()


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and luhn(digits)


def _is_phone(digits: str) -> bool:
    return 8 <= len(digits) <= 15


def cards(text: str) -> Iterator[Span]:
    return (match.span() for match in _DIGITS.finditer(text) if _is_card(_digits(match.group())))


def listed_cards(text: str) -> Iterator[Span]:
    """Card numbers within longer runs of digits, as where several stand side by side."""
    for run in _DIGITS.finditer(text):
        if run.end() - run.start() > 12 and not _is_card(_digits(run.group())):
            yield from (match.span() for match in _ONE_CARD.finditer(text, *run.span()) if luhn(_digits(match.group())))


def phones(text: str) -> Iterator[Span]:
    return (match.span() for match in _PHONE.finditer(text) if _is_phone(_digits(match.group())))


def listed_phones(text: str) -> Iterator[Span]:
    """Phone numbers that other numbers follow: what comes before an address, or the longest whole start."""
    for run in _PHONE.finditer(text):
        if len(_digits(run.group())) > 15:
            address = next(ip_addresses(run.group()), None)
            groups = list(_DIGIT_GROUP.finditer(run.group(), 0, address[0] if address else len(run.group())))
            while groups and sum(len(group.group()) for group in groups) > 15:
                groups.pop()
            if groups and _is_phone("".join(group.group() for group in groups)):
                yield run.start(), run.start() + groups[-1].end()


def ibans(text: str) -> Iterator[Span]:
    for match in _IBAN.finditer(text):
        account = match.group().replace(" ", "")
        if 15 <= len(account) <= 34 and mod_97(account):
            yield match.span()


def national_ids(text: str) -> Iterator[Span]:
    return (match.span() for match in (_NATIONAL_ID.finditer(text) if "-" in text else ()))


def credentials(text: str) -> Iterator[Span]:
    """Values given to a password, token or key, and keys that show by their form."""
    given = [match.span(1) for match in (_CREDENTIAL.finditer(text) if "=" in text or ":" in text else ())]
    formed = [match.span() for match in (_KEY.finditer(text) if "IA" in text or "PRIVATE KEY-----" in text else ())]
    return iter(sorted({*given, *formed}))


_FINDERS = {
    "email": emails,
    "ip": ip_addresses,
    "card": cards,
    "phone": phones,
    "iban": ibans,
    "national_id": national_ids,
    "credential": credentials,
    "listed_card": listed_cards,
    "listed_phone": listed_phones,
}


def find_spans(text: str | None) -> list[dict]:
    """Every confirmed span of a text, by kind and then start; positions are code points.

    The four base kinds need their form and check alone. The others also need a score of
    ``MIN_SCORE``, which context words within ``CONTEXT_CHARS`` raise.
    """
    found = []
    for kind in KINDS if text else ():
        for start, end in _FINDERS[kind](text):
            near = _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), min(len(text), end + CONTEXT_CHARS))
            score = min(1.0, _FORM_SCORE[kind] + (0.3 if near else 0.0))
            if kind in BASE_KINDS or score >= MIN_SCORE:
                found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def redact(text: str | None) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    if text is None:
        return None
    out, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += text[done : span["start"]], f"[{span['kind']}]"
        done = max(done, span["end"])
    return "".join([*out, text[done:]])


_spans = text_function("array<struct<kind: string, start: int, end: int, score: double>>", find_spans)
_redacted = text_function("string", redact)


def personal_spans(text: Column) -> Column:
    """An array of the spans of personal data with their kinds and scores; empty for null."""
    return _spans(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """All documents with personal data replaced in their texts; same rows and columns.

    Null and empty texts stay as they are, repeated rows stay repeated, and other columns pass
    through whatever their names.
    """
    redacted = docs.select(F.struct("*").alias("doc"), _redacted(docs["text"]).alias("redacted"))
    return with_text(redacted, docs.columns, F.col("redacted"))
