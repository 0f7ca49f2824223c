"""Personal data in texts, and the words around it that give a person away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Hiding them isn't
enough if a word beside them says as much: a name that the corpus knows only next to one address
reveals that address wherever it stands. Information theory measures this. With N documents, n of
them with the entity, t with the word and b with both close together, the word reveals
log(b N / (n t)) bits of the log(N / n) bits that naming the entity would. Words that reveal
nearly all of it are removed, those that reveal much of it are generalised.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetwatch.llm.batches import bounded_batches, sliced
from fleetwatch.llm.tables import written

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
#: What is done to a revealing word, and the share of the entity's information from which on.
REMOVE, GENERALISE = ("remove", 0.9), ("generalise", 0.75)
ALL_KINDS = (*KINDS, REMOVE[0], GENERALISE[0])
#: Words within so many characters of an entity are judged.
SCOPE = 60
#: Fewer documents than this with both entity and word prove nothing.
MIN_DOCUMENTS = 3
WORD = regex.compile(r"\p{L}{3,}")
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "remove": "", "generalise": "[WORD]"}


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each is looked for from its ``@``, so long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_card(number: str) -> bool:
    """14 to 19 digits whose last one is the check digit of Luhn's method."""
    if not 14 <= len(number) <= 19:
        return False
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(number)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def entities(text: str) -> list[tuple[int, str, int]]:
    """All personal data as (start, kind, end), sorted; equal places in the order of ``KINDS``."""
    found = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if len(m[0]) >= 14 and is_card(digits(m[0]))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def words_near(text: str, found: list[tuple[int, str, int]]) -> Iterator[tuple[str, str, int, int]]:
    """Every whole word within ``SCOPE`` of an entity and outside of all of them: entity, word, start, end."""
    covered: list[list[int]] = []
    for start, _, end in found:
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(end, covered[-1][1])
        else:
            covered.append([start, end])
    for start, kind, end in found:
        low, high = max(start - SCOPE, 0), min(end + SCOPE, len(text))
        name = f"{kind}:{text[start:end] if kind == 'email' else digits(text[start:end])}"
        for m in WORD.finditer(text, low, high):
            cut = (m.start() == low > 0 and text[low - 1].isalnum()) or (m.end() == high < len(text) and text[high].isalnum())
            before = bisect_left(covered, [m.end()]) - 1
            if not cut and (before < 0 or covered[before][1] <= m.start()):
                yield name, m[0], m.start(), m.end()


def _scanned(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``near``, the spans of personal data and the words close to them."""
    place = [("start", pa.int32()), ("end", pa.int32())]
    base_type = pa.list_(pa.struct([*place, ("kind", pa.string())]))
    near_type = pa.list_(pa.struct([("entity", pa.string()), ("word", pa.string()), *place]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            base, words = [], []
            for text in batch.column("text").to_pylist():
                found = entities(text or "")
                base.append([{"start": s, "end": e, "kind": k} for s, k, e in found])
                words.append([dict(zip(("entity", "word", "start", "end"), w)) for w in words_near(text, found)] if found else [])
            columns = [batch.column("document"), pa.array(base, base_type), pa.array(words, near_type)]
            yield pa.RecordBatch.from_arrays(columns, ["document", "base", "near"])

    spans = StructType().add("start", "integer").add("end", "integer").add("kind", "string")
    words = StructType().add("entity", "string").add("word", "string").add("start", "integer").add("end", "integer")
    schema = StructType().add("document", docs.schema["document"].dataType)
    schema = schema.add("base", ArrayType(spans)).add("near", ArrayType(words))
    return bounded_batches(docs.select("document", "text")).mapInArrow(run, schema)


def revealing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``entity``, ``word`` and what is to be done with the word near that entity (``kind``).

    ``found`` has a row per document with its distinct ``pairs`` of entity and word. Pairs,
    entities and words are counted over all documents before any of them meet.
    """
    pairs = found.select(F.explode("pairs").alias("pair")).groupBy("pair.entity", "pair.word").agg(F.count("*").alias("both"))
    pairs = written(pairs.where(F.col("both") >= MIN_DOCUMENTS), "revealing-pairs")
    names = found.select(F.explode(F.array_distinct(F.transform("pairs", lambda p: p["entity"]))).alias("entity"))
    with_entity = names.groupBy("entity").agg(F.count("*").alias("n_entity"))
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD.pattern), F.lit(0)))).alias("word"))
    with_word = words.groupBy("word").agg(F.count("*").alias("n_word"))
    n = docs.count()
    revealed = F.log(F.col("both") * n / (F.col("n_entity") * F.col("n_word")))
    # An entity of every document has no information that a word could reveal.
    share = revealed / F.nullif(F.log(n / F.col("n_entity")), F.lit(0.0))
    kind = F.when(share >= REMOVE[1], REMOVE[0]).when(share >= GENERALISE[1], GENERALISE[0])
    judged = pairs.join(with_entity, "entity").join(with_word, "word").select("entity", "word", kind.alias("kind"))
    return judged.where("kind is not null")


def ordered(spans: Column) -> Column:
    """Each span once, by start, then in the order of ``ALL_KINDS``, then by end."""
    kinds = F.array(*map(F.lit, ALL_KINDS))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("turn"), s["end"].alias("end"))
    )
    return F.transform(
        F.array_sort(F.array_distinct(keyed)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(kinds, s["turn"].cast("int")).alias("kind")),
    )


def scan(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with ``base`` and ``spans``.

    Both are arrays of (start, end, kind) in code points, end exclusive, sorted; ``spans`` adds the
    revealing words to the personal data. Null and empty texts have none, and texts without
    personal data are left alone.
    """
    rows = docs.select(F.struct(*keep).alias("document"), "text")
    found = written(_scanned(rows).withColumn("row_no", F.monotonically_increasing_id()), "personal-data")
    near = found.where(F.size("near") > 0)
    pairs = F.array_distinct(F.transform("near", lambda w: F.struct(w["entity"].alias("entity"), w["word"].alias("word"))))
    revealing = written(revealing_words(docs.select("text"), near.select(pairs.alias("pairs"))), "revealing-words")
    marked = (
        near.select("row_no", F.inline("near"))
        .join(revealing, ["entity", "word"])
        .groupBy("row_no")
        .agg(F.collect_set(F.struct("start", "end", "kind")).alias("words"))
    )
    spans = F.concat("base", F.coalesce("words", F.slice("base", 1, 0)))
    return found.join(marked, "row_no", "left").select("document.*", "base", ordered(spans).alias("spans"))


def masked(text: str, spans: list) -> str:
    """``text`` with each span replaced by the mask of its kind; of overlapping spans, the first one's."""
    pieces, end = [], 0
    for span in spans:
        if span["start"] >= end:
            pieces += [text[end : span["start"]], MASKS[span["kind"]]]
        end = max(end, span["end"])
    return "".join([*pieces, text[end:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked by its kind and revealing words removed or generalised."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([masked(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype=object)

    packed = docs.select("text", F.struct("*").alias("row"))
    text = mask(F.col("row.text"), F.col("spans"))
    return scan(packed, ("row",)).select(F.col("row").withField("text", text).alias("row")).select("row.*")
