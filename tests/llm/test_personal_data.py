"""Personal data against plain patterns, checks and words nearby. All data here is made up for the test."""

import random
import re

from marquee.llm.personal_data import CERTAIN, listed, luhn, mask_personal_data, personal_data, report, spans_of
from tests.llm.rows import by_id, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def test_certain_kinds_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "B", "@", "@", ".", ".", "-", " ", "_", "+", "1", "25", "256", "0", "4929348385146306", "(", ")", "é", "%", "7"]
    seen = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 28)))
        matches = [(k, m) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _passes(k, m[0])]
        expected = sorted((m.start(), CERTAIN.index(k), m.end()) for k, m in matches)
        found = [(s["start"], CERTAIN.index(s["kind"]), s["end"]) for s in spans_of(text) if s["kind"] in CERTAIN]
        assert found == expected, text
        seen += len(found)
    assert seen > 5000


def test_luhn_checks_the_last_digit():
    assert luhn("4929348385146306") and luhn("79927398713")
    assert sum(luhn(f"492934838514630{d}") for d in range(10)) == 1


def test_other_kinds_need_a_check_or_a_telling_word():
    text = "pay DE89 3704 0044 0532 0130 00 NOW, not DE88 3704 0044 0532 0130 00; call 030 1234567; the part that was ordered has the number 555-12-3456 or 030 7654321"
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans_of(text)] == [
        ("iban", "DE89 3704 0044 0532 0130 00"), ("local_phone", "030 1234567"),
    ]
    assert [s["kind"] for s in spans_of("SSN: 555-12-3456")] == ["social_security"]
    assert [s["kind"] for s in spans_of("phone +1 (017) 555-7713")] == ["phone"]


def test_report_and_mask(spark):
    long = "word " * 40_000 + "a@b.example"
    docs = documents(spark, [(1, "é x@y.example 1.2.3.4"), (2, None), (3, ""), (3, ""), (None, "none here"), (5, long)])
    found = by_id(report(docs))
    assert (found[1].n_email, found[1].n_ip, found[1].spans) == (1, 1, "email:2:13,ip:14:21")
    assert (found[2].n_card, found[2].spans, found[None].spans) == (0, "", "")
    assert found[5].spans == f"email:{len(long) - 11}:{len(long)}" and report(docs).count() == 6
    clean = mask_personal_data(docs)
    assert clean.columns == docs.columns
    assert by_id(clean)[1].text == "é [email] [ip]" and by_id(clean)[2].text is None
    assert docs.limit(0).select(listed(personal_data(docs.text))).count() == 0
