"""Personal data against plain patterns, and the words that reveal it."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        total += sum(divmod(int(c) * 2, 10)) if i % 2 else int(c)
    return total % 10 == 0


def plain_entities(text):
    found = []
    for turn, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(number) <= 19 and luhn(number),
                "phone": 10 <= len(number) <= 15,
            }[kind]
            if fits:
                found.append((m.start(), turn, m.end(), kind))
    return [(start, kind, end) for start, _, end, kind in sorted(found)]


def test_entities_equal_plain_patterns():
    rng = random.Random(3)
    # Made-up numbers and addresses.
    parts = ["a.b@c-d.ef", "@", "x@y", ".", "1.2.3.4", "300.1.1.1", "0001.2.3.004", "4111 1111 1111 1111", "4111111111111111",
             "+1 (555) 010-9999", "+", "1", " ", "-", "é", "_", "%", "5", "(", ")", "٣", "\n", "a@b.c@d.e"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(20_000)]
    for text in texts:
        assert pii.entities(text) == plain_entities(text), text


@pytest.mark.parametrize(
    "text, n",
    [("x" * 400_000, 0), ("1" * 400_000, 0), ("1." * 200_000, 50_000), ("a@" * 200_000, 0), ("+1" + " " * 400_000, 0), ("a@b.c " * 60_000, 60_000)],
)
def test_long_texts_take_no_longer_than_others(text, n):
    found = pii.entities(text)
    assert len(found) == n
    assert len(list(pii.words_near(text, found))) == 0


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up people: Wanda Zielony is only ever named beside her address, "contact" everywhere.
    rows = [(i, f"Please contact Wanda at wanda{i % 2}@example.org today about {i}.") for i in range(12)]
    rows += [(i, "Please contact somebody else today.") for i in range(12, 200)]
    rows += [(200, None), (201, ""), (202, "Wanda is a name"), (203, "Call +1 555 010 9999, Otto"), (203, "Call +1 555 010 9999, Otto")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({c: F.lit(1) for c in ("document", "base", "near", "row_no", "entity", "word", "kind", "row")})


def test_words_that_name_an_entity_are_marked(docs):
    rows = {r.doc_id: r for r in pii.scan(docs).collect()}
    for i in range(12):
        text = f"Please contact Wanda at wanda{i % 2}@example.org today about {i}."
        spans = [(s.kind, text[s.start : s.end]) for s in rows[i].spans]
        assert ("email", f"wanda{i % 2}@example.org") in spans and [s.kind for s in rows[i].base] == ["email"]
        assert ("generalise", "Wanda") in spans or ("remove", "Wanda") in spans
        assert not {"contact", "Please", "today"} & {word for _, word in spans}
    assert all(rows[i].spans == [] for i in [*range(12, 200), 200, 201, 202])
    assert [s.kind for s in rows[203].spans] == ["phone"]


def test_sanitised_texts_keep_everything_else(docs):
    clean = pii.sanitise(docs)
    assert clean.columns == docs.columns
    rows = clean.collect()
    texts = {r.doc_id: r.text for r in rows}
    assert len(rows) == docs.count() and texts[200] is None and texts[201] == "" and texts[202] == "Wanda is a name"
    assert "[EMAIL] today" in texts[0] and "wanda" not in texts[0].lower() and texts[203] == "Call [PHONE], Otto"
    assert pii.scan(docs.limit(0)).count() == 0 and pii.sanitise(docs.limit(0)).count() == 0


def test_overlapping_spans_are_masked_once():
    spans = [{"start": 2, "end": 9, "kind": "card"}, {"start": 3, "end": 4, "kind": "ip"}, {"start": 5, "end": 7, "kind": "ip"}]
    assert pii.masked("0123456789", spans) == "01[CARD]9"
