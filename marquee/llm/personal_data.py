"""Personal data in texts: patterns propose spans, checks confirm them, nearby words adjust the score.

E-mail addresses, IP addresses, payment cards and international phone numbers
have a form that is telling enough: each match that passes its check (Luhn's
for cards, the range of an address's parts, the number of digits) is reported,
whatever stands around it. The other kinds need more. An account number must
pass its mod-97 check, and a number without any check counts only where the
words in front of it say what it is.

Spans count code points, and their end is exclusive. Within a kind they don't
overlap; a span of the further kinds never overlaps any other. A null text
counts as empty and has none.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds that are reported by form and check alone, in the order in which spans with one start are listed.
CERTAIN = ("email", "ip", "card", "phone")
#: Characters in front of a span in which words count as near.
NEAR = 40
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number agrees with its two check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_card(found: str) -> bool:
    digits = _digits(found)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) < 3 or (len(part) == 3 and part <= "255") for part in parts)


@dataclass(frozen=True)
class Kind:
    """What a kind looks like, which matches pass, and how sure they are without and with a telling word before them."""

    pattern: re.Pattern
    passes: Callable[[str], bool]
    alone: float
    in_context: float
    context: re.Pattern


PHONE_WORDS = re.compile(r"(?i)\b(?:phone|tel|mobile|cell|fax|call|telefon|téléphone|teléfono|móvil)")
KINDS = {
    "ip": Kind(re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip, 0.7, 0.9, re.compile(r"(?i)\b(?:ip|address|host|login|visitor)\b")),
    "card": Kind(re.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card, 0.8, 1.0, re.compile(r"(?i)\b(?:card|visa|credit|debit|karte|carte|tarjeta)")),
    "phone": Kind(re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 10 <= len(_digits(found)) <= 15, 0.8, 1.0, PHONE_WORDS),
    "iban": Kind(
        re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"),
        lambda found: len(found.replace(" ", "")) >= 15 and mod_97(found.replace(" ", "")), 0.9, 1.0, re.compile(r"(?i)\b(?:iban|account|konto|compte|cuenta)"),
    ),
    "social_security": Kind(
        re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        lambda found: True, 0.3, 0.9, re.compile(r"(?i)\b(?:ssn|social security)\b"),
    ),
    "local_phone": Kind(
        re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ /.-]?[0-9]{3,4}[ .-]?[0-9]{2,4}(?![\w-]|\.[0-9])"),
        lambda found: 7 <= len(_digits(found)) <= 12, 0.2, 0.8, PHONE_WORDS,
    ),
}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @: a search for the part before it would read long words again and again."""
    done = 0
    for domain in DOMAIN.finditer(text):
        at = domain.start()
        before = text[max(done, text.rfind("@", done, at) + 1) : at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local:
            done = domain.end()
            yield at - local, done


def _matches(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    for match in kind.pattern.finditer(text):
        found = match[0]
        # An account number may be followed by words in capitals, which its check tells from it.
        while not kind.passes(found) and kind is KINDS["iban"] and " " in found:
            found = found.rpartition(" ")[0]
        if kind.passes(found):
            yield match.start(), match.start() + len(found)


def _apart(found: list[tuple], others: list[tuple]) -> list[tuple]:
    """Those spans of ``found`` that overlap none of ``others``."""
    if not found:
        return found
    starts = sorted(s[0] for s in others)
    reach = [0, *accumulate((s[2] for s in sorted(others)), max)]
    return [s for s in found if reach[bisect_left(starts, s[2])] <= s[0]]


def spans_of(text: str, threshold: float = 0.5) -> list[dict]:
    """All spans of one text by start, each with its kind and score."""
    spans = [(start, CERTAIN.index("email"), end, "email", 1.0) for start, end in _emails(text)]
    for order, (name, kind) in enumerate(KINDS.items(), 1):
        found = []
        for start, end in _matches(kind, text):
            near = kind.context.search(text, max(0, start - NEAR), start)
            score = kind.in_context if near else kind.alone
            if name in CERTAIN or score >= threshold:
                found.append((start, order, end, name, score))
        spans += found if name in CERTAIN else _apart(found, spans)
    return [{"kind": name, "start": start, "end": end, "score": score} for start, _, end, name, score in sorted(spans)]


def personal_data(text: Column, threshold: float = 0.5) -> Column:
    """The spans of personal data in ``text``: an array of ``kind``, ``start``, ``end`` and ``score``.

    ``threshold`` applies to the kinds that need a check or a telling word.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([spans_of(t, threshold) for t in texts])

    return found(F.coalesce(text, F.lit("")))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: the number of spans of each certain kind, a digest of those spans, and all spans."""
    found = docs.select(F.col(doc_id).alias("doc_id"), personal_data(F.col(text), threshold).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    certain = of(*CERTAIN)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets; a null text stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def clean(t: str | None) -> str | None:
            if t is None:
                return None
            parts, done = [], 0
            for span in spans_of(t, threshold):
                if span["end"] > done:
                    parts += [t[done : max(done, span["start"])], f"[{span['kind']}]"]
                    done = span["end"]
            return "".join(parts) + t[done:]

        return texts.map(clean)

    return docs.withColumn(text, masked(F.col(text)))
