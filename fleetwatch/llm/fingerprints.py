"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Which hashes stay
doesn't depend on the document's length, so sketches of very unequal documents compare
fairly, and the sketch of a joined text is the union of the parts' sketches (but for
shingles across the joint).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.llm.tables import let

SHINGLE_WORDS = 5
#: One shingle hash in so many stays.
SCALE = 8
WHITE = r"[\x20\x09-\x0D]+"


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The sketch of a text as a sorted array of distinct hashes.

    Words are lower-cased runs of anything but ASCII white space; a text with fewer words
    than a shingle is one shingle. Where no hash lies below the threshold, which happens to
    short texts, the smallest one stays, so that only texts without words (or null) have an
    empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE), lambda w: w != "")
    threshold = 2**63 // scale

    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - shingle_words, F.lit(0))

        def shingle_hash(i: Column) -> Column:
            return F.xxhash64(*(F.get(w, i + k) for k in range(shingle_words))).bitwiseAND(F.lit(2**63 - 1))

        all_hashes = F.transform(F.sequence(F.lit(0), last), shingle_hash)
        return let(all_hashes, lambda h: _kept(h, threshold))

    return let(words, lambda w: F.when(F.size(w) > 0, hashes(w)).otherwise(F.array().cast("array<bigint>")))


def _kept(hashes: Column, threshold: int) -> Column:
    low = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < threshold)))
    return let(low, lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(F.array_min(hashes))))


def encoded(hashes: Column) -> Column:
    """A sketch as a string: hexadecimal hashes, comma-joined."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ",")


def merged(first: Column, second: Column, scale: int = SCALE) -> Column:
    """The sketch of two documents together."""
    return let(F.array_sort(F.array_union(first, second)), lambda h: _kept(h, 2**63 // scale))


def similarity(first: Column, second: Column) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 for two empty sketches."""
    both = F.size(F.array_intersect(first, second))
    either = F.size(first) + F.size(second) - both
    return F.when(either == 0, 1.0).otherwise(both / either)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; 1 if ``part`` is empty."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))
