"""Secrets against a plain scan with Python's patterns, and texts that hold very many of them."""

import random
import re
import time

from pyspark.sql import functions as F

from fleetwatch.llm import secrets

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_scan(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(start, secrets.KINDS[kind], end) for start, kind, end in sorted(found)]


def test_base_spans_equal_a_plain_scan(spark):
    rng = random.Random(9)
    # Made-up credentials and fragments of them.
    parts = ["password", "Token", "api_key", "=", ": ", '"', "'", "hunter22", "a1b2c3d4e5f60718", "AKIA", "ABCDEFGHIJKL", "é", "😀", " ", "\n", "x="]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 400))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secrets.scan(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert [(s.start, s.kind, s.end) for s in r.base] == plain_scan(text)
        assert all(text.encode()[s.first_byte : s.end_byte].decode() == text[s.start : s.end] for s in r.spans)
    for r in secrets.redact(docs).collect():
        text, end, pieces = texts[r.doc_id], 0, []
        for s in next(x for x in rows if x.doc_id == r.doc_id).spans:
            if s.start >= end:
                pieces += [text[end : s.start], secrets.MASK]
            end = max(end, s.end)
        assert r.text == "".join([*pieces, text[end:]])


def test_many_secrets_in_one_text_take_seconds(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é token=abcdefgh1 "), 100_000).alias("text"))
    started = time.monotonic()
    assert secrets.scan(docs).select(F.size("base")).first()[0] == 100_000
    assert secrets.redact(docs).first().text == "é [SECRET] " * 100_000
    assert time.monotonic() - started < 90
