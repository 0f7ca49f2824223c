"""Secret scans that link the parts of a credential.

Some strings are secrets wherever they stand: assigned passwords and tokens, access keys, long
hexadecimal strings. Others, such as a user name, an opaque string or an address, mean little
alone. These weak parts are found too, but reported only near parts that complete them. An
interval join within a scope of characters finds those neighbours, document by document.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import let, written

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
USER = r"""(?i)(?<![A-Za-z0-9])(?:user|user_?name|login|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@=-]{3,}"""
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
ENDPOINT = r"""(?i)(?:https?|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp|ftp)://[^\x00-\x20"'<>]+"""
#: In the order that equal places are listed in.
KINDS = ("assign", "access", "hex", "user", "opaque", "endpoint")
#: Code points between two parts of one credential.
SCOPE = 200
#: Places in code points, end exclusive, and the same in bytes.
SPAN = "struct<start:int,end:int,kind:string,first_byte:int,end_byte:int>"
#: Running values are made in stretches of so many, as each step copies those before it.
STRETCH = 128
MASK = "[SECRET]"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the numbers, 0 combined with all up to it: running sums, or running maxima."""

    def steps(part: Column, start: Column) -> Column:
        """``start`` and what it becomes with each number."""
        return F.aggregate(part, F.array(start), lambda seen, v: F.concat(seen, F.array(combine(F.element_at(seen, -1), v))))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, b: combine(a, b)))
        starts = F.slice(steps(totals, F.lit(0)), 1, F.size(parts))
        return F.flatten(F.zip_with(parts, starts, lambda p, start: F.slice(steps(p, start), 2, STRETCH)))

    def cut(all_values: Column) -> Column:
        stretches = F.sequence(F.lit(0), F.floor((F.size(all_values) - 1) / STRETCH).cast("int"))
        return F.transform(stretches, lambda i: F.slice(all_values, i * STRETCH + 1, STRETCH))

    return let(values, lambda v: F.when(F.size(v) > 0, let(cut(v), joined)).otherwise(v))


def matches(text: Column, pattern: str, kind: str, value_group: int = 0, value_chars: int = 0) -> Column:
    """The spans of all matches, leftmost first and without overlap.

    The texts between the matches and the matches themselves add up to the places. Matches whose
    ``value_group`` has fewer than ``value_chars`` characters are left out.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    sizes = F.transform(
        # The text after the last match has none of its own.
        F.filter(found, lambda f: f["match"].isNotNull()),
        lambda f: F.struct(
            F.length(f["match"]).alias("chars"),
            F.octet_length(f["match"]).alias("bytes"),
            (F.length(f["gap"]) + F.length(f["match"])).alias("step"),
            (F.octet_length(f["gap"]) + F.octet_length(f["match"])).alias("byte_step"),
            (F.length(f["value"]) >= value_chars).alias("kept"),
        ),
    )

    def placed(all_sizes: Column) -> Column:
        ends = F.arrays_zip(
            all_sizes.alias("size"),
            running(F.transform(all_sizes, lambda s: s["step"]), operator.add).alias("end"),
            running(F.transform(all_sizes, lambda s: s["byte_step"]), operator.add).alias("end_byte"),
        )
        return F.transform(
            F.filter(ends, lambda e: e["size"]["kept"]),
            lambda e: F.struct(
                (e["end"] - e["size"]["chars"]).alias("start"),
                e["end"].alias("end"),
                F.lit(kind).alias("kind"),
                (e["end_byte"] - e["size"]["bytes"]).alias("first_byte"),
                e["end_byte"].alias("end_byte"),
            ),
        )

    return F.when(text.rlike(pattern), let(sizes, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def base_spans(text: Column) -> Column:
    """Secrets that need no context."""
    return F.concat(
        matches(text, ASSIGN, "assign", value_group=2, value_chars=ASSIGNED_CHARS),
        matches(text, ACCESS, "access"),
        matches(text, HEX, "hex"),
    )


def weak_spans(text: Column, base: Column) -> Column:
    """Parts that count only near their complements; looked for only where these can exist."""
    none = F.array().cast(f"array<{SPAN}>")

    def others(users: Column) -> Column:
        identified = (F.size(users) > 0) | F.exists(base, lambda s: s["kind"] == "access")
        return F.when(
            identified, F.concat(users, matches(text, OPAQUE, "opaque"), matches(text, ENDPOINT, "endpoint"))
        ).otherwise(none)

    return let(matches(text, USER, "user"), others)


def ordered(spans: Column) -> Column:
    """By start, then in the order of ``KINDS``, then by end."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("turn"), s["end"].alias("end"), s.alias("span")),
    )
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def links(rows: DataFrame) -> DataFrame:
    """The weak spans of each row (``row_no``, ``base``, ``weak``) whose complements lie within ``SCOPE``.

    A user name needs a secret, an opaque string an identifier, an address both. A weak span
    that overlaps a base span is part of it and left out. Spans meet in stretches of ``SCOPE``
    characters, each also in the next ones that its scope reaches, so a long text with many
    parts costs no more than many short ones.
    """
    parts = rows.select("row_no", F.explode(F.concat("base", "weak")).alias("part")).select("row_no", "part.*")
    place = F.floor(F.col("start") / SCOPE)
    weak = parts.where(F.col("kind").isin("user", "opaque", "endpoint")).withColumn(
        "place", F.explode(F.sequence(place - 1, F.floor(F.col("end") / SCOPE) + 1))
    )
    near = parts.select(
        "row_no",
        F.col("start").alias("near_start"),
        F.col("end").alias("near_end"),
        F.col("kind").alias("near_kind"),
        F.explode(F.sequence(place, F.floor(F.col("end") / SCOPE))).alias("place"),
    )
    inside = (F.col("near_start") <= F.col("end") + SCOPE) & (F.col("start") <= F.col("near_end") + SCOPE)
    overlaps = (F.col("near_start") < F.col("end")) & (F.col("start") < F.col("near_end"))
    is_base = F.col("near_kind").isin("assign", "access", "hex")
    return (
        weak.join(near, ["row_no", "place"])
        .where(inside)
        .groupBy("row_no", "start", "end", "kind", "first_byte", "end_byte")
        .agg(
            F.bool_or(F.col("near_kind").isin("access", "user") & ~overlaps).alias("identifier"),
            F.bool_or(F.col("near_kind").isin("assign", "hex", "opaque") & ~overlaps).alias("secret"),
            F.bool_or(is_base & overlaps).alias("known"),
        )
        .where(
            ~F.col("known")
            & ((F.col("kind") == "user") | F.col("identifier"))
            & ((F.col("kind") == "opaque") | F.col("secret"))
        )
        .groupBy("row_no")
        .agg(F.collect_list(F.struct("start", "end", "kind", "first_byte", "end_byte")).alias("linked"))
    )


def scan(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with ``base`` and ``spans``.

    Both are sorted arrays of ``SPAN``; ``spans`` adds the linked weak parts to the base ones. Null and empty texts have none. Only rows with
    weak parts are shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.struct(*keep).alias("document"), text.alias("text")).withColumn("base", base_spans(F.col("text")))
    rows = written(
        found.withColumn("weak", weak_spans(F.col("text"), F.col("base")))
        .withColumn("row_no", F.monotonically_increasing_id())
        .drop("text"),
        "secret-parts",
    )
    alone = rows.where(F.size("weak") == 0).withColumn("linked", F.col("weak"))
    some = rows.where(F.size("weak") > 0)
    both = some.join(links(some), "row_no", "left").withColumn("linked", F.coalesce("linked", F.slice("weak", 1, 0)))
    return alone.unionByName(both).select(
        "document.*", ordered(F.col("base")).alias("base"), ordered(F.concat("base", "linked")).alias("spans")
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``, overlapping ones by one."""

    def clean(content: Column) -> Column:
        """What lies between the spans, cut by bytes, which needn't be counted from the start each time."""
        ends = running(F.transform("spans", lambda s: s["end_byte"]), F.greatest)

        def between(reached: Column, start: Column) -> Column:
            piece = F.substring(content, reached + 1, start - reached).cast("string")
            return F.when(start >= reached, piece)

        # Each span begins where the ones before it have ended, or lies within them. The text ends the last piece.
        reached = F.concat(F.array(F.lit(0)), ends)
        starts = F.concat(F.transform("spans", lambda s: s["first_byte"]), F.array(F.octet_length(content)))
        return F.array_join(F.zip_with(reached, starts, between), MASK)

    packed = docs.select("text", F.struct("*").alias("row"))
    scanned = scan(packed, ("text", "row"))
    text = F.when(F.size("spans") > 0, let(F.encode("text", "UTF-8"), clean)).otherwise(F.col("text"))
    return scanned.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
