"""The prefix trie and the Merkle tree on small and odd tables; whole results are tested with their queries."""

from hashlib import sha256

from pyspark.sql import functions as F

from fleetwatch.llm import merkle, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def trie_of(rows, spark):
    table = spark.createDataFrame(rows, TURNS).withColumns({c: F.lit(1) for c in ("place", "depth", "a", "b", "x", "words", "length")})
    turns = prefix_trie.turns(table)
    roots = turns.where("place = 1").select("conv_id", *[F.lit(0).cast(turns.schema[c].dataType).alias(c) for c in ("place", "x", "y", "words")])
    return prefix_trie.trie(prefix_trie.beginnings(roots.unionByName(turns)))


def test_trie_counts_what_is_shared(spark):
    # Made-up chats: two begin alike, one repeats a turn, one has nulls.
    rows = [(1, 0, "user", "hi there"), (1, 1, "bot", "a b c"), (2, 0, "user", "hi there"), (2, 1, "bot", "d"),
            (3, 0, None, None), (3, 0, None, None), (4, 0, "user", "hi there")]
    found = {(r.conv_id, r.depth): r for r in trie_of(rows, spark).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (2, 2), (3, 1), (3, 2)}
    root, shared = found[1, 0], found[1, 1]
    assert (root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (None, 4, 2, 3, 4)
    assert (shared.n_convs, shared.n_children, shared.n_leaves, shared.saved_tokens) == (3, 2, 2, 4)
    assert shared.ends_sha256 == sha256(b"4").hexdigest() and found[3, 2].parent_conv_id == 3
    assert trie_of([], spark).count() == 0


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    rows = [(c, t, "user", f"{t if t < c % 5 else (c, t)}") for c in range(300) for t in range(6)]
    usual = sorted(trie_of(rows, spark).collect())
    monkeypatch.setattr(prefix_trie, "MAX_COUNTERS", 64)
    assert sorted(trie_of(rows, spark).collect()) == usual and len(usual) > 300


def test_proofs_show_what_was_changed(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, None, None, f"text {i}" if i % 5 else None) for i in range(40)] + [(1, "s1", "en", 3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({c: F.lit(1) for c in ("tree", "digest", "seen", "place", "size", "part", "row", "block", "level")})
    found = merkle.verify(docs).collect()
    assert len(found) == 41 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    seen = F.when(F.col("doc_id") == 8, "text 9").otherwise(F.col("text"))
    assert {r.doc_id for r in merkle.verify(docs, seen).collect() if not r.verified} == {8}
    assert merkle.verify(docs.where("doc_id = 2")).first().root == merkle.verify(docs.where("doc_id = 2")).first().leaf
    assert merkle.verify(docs.limit(0)).count() == 0
