"""Language identification with a convolutional network over bytes.

The network is trained in numpy on a bounded sample of labelled texts: byte embeddings,
filters of several widths, the maximum of each filter over a window, and a softmax layer.
A text is read whole, in windows of fixed length; its languages' probabilities are the
windows' averages, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.llm.batches import bounded_batches, sliced
from fleetwatch.llm.tables import written

UNDETERMINED = "und"
WINDOW = 256
EMBEDDING = 8
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Labelled documents per language that training looks at.
SAMPLE = 600
EPOCHS = 14
BATCH = 64
#: Windows that go through the network together.
GROUP = 256
LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNet:
    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.dense, self.dense_bias]

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The patches of embedded bytes, and each filter's maximum with its place."""
        widest = max(WIDTHS)
        places = np.arange(windows.shape[1] - widest + 1)[:, None] + np.arange(widest)
        patches = self.embedding[windows[:, places]].reshape(-1, widest * EMBEDDING)
        values = (patches @ self.filters).reshape(len(windows), len(places), -1)
        at = values.argmax(axis=1)
        return patches, np.take_along_axis(values, at[:, None], 1)[:, 0] + self.bias, at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        widest = max(WIDTHS)
        rows = np.lib.stride_tricks.sliding_window_view(self.embedding[windows], widest, axis=1)
        patches = rows.transpose(0, 1, 3, 2).reshape(-1, widest * EMBEDDING)
        top = (patches @ self.filters).reshape(len(windows), -1, self.filters.shape[1]).max(axis=1)
        return _softmax(np.maximum(top + self.bias, 0) @ self.dense + self.dense_bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _narrow() -> np.ndarray:
    """Which weights exist: narrow filters see only the first bytes of a patch."""
    seen = np.arange(max(WIDTHS) * EMBEDDING)[:, None] // EMBEDDING
    return (seen < np.repeat(WIDTHS, FILTERS)).astype(np.float32)


def as_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes (lower case, zeros after the end), with the text
    number and the number of bytes of each row."""
    raw = [t.lower().encode() for t in texts]
    rows = np.array([-(-len(r) // WINDOW) for r in raw])
    windows = np.frombuffer(b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, rows)), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), rows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    used = np.minimum(np.array([len(r) for r in raw])[owner] - place * WINDOW, WINDOW)
    return windows.reshape(-1, WINDOW), owner, used


def fit(texts: list[str], languages: list[str], seed: int = 4) -> ByteNet:
    """Train on texts of up to one window, each also cut to a random length to learn short texts."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    windows = np.zeros((len(texts), WINDOW), dtype=np.uint8)
    for row, text in zip(windows, texts):
        raw = np.frombuffer(text.lower().encode()[:WINDOW], dtype=np.uint8)
        row[: len(raw)] = raw
    n_filters, narrow = FILTERS * len(WIDTHS), _narrow()
    net = ByteNet(
        names,
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.3, narrow.shape) * narrow).astype(np.float32),
        np.zeros(n_filters, dtype=np.float32),
        rng.normal(0, 0.3, (n_filters, len(names))).astype(np.float32),
        np.zeros(len(names), dtype=np.float32),
    )
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH)):
            step += 1
            seen = windows[chosen].copy()
            length = np.where(rng.random(len(chosen)) < 0.5, rng.integers(8, WINDOW, len(chosen)), WINDOW)
            seen[np.arange(WINDOW) >= length[:, None]] = 0
            for values, slope, (first, second) in zip(
                net.parameters(), _slopes(net, seen, label[chosen], narrow), moments
            ):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                values -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return net


def _slopes(net: ByteNet, windows: np.ndarray, label: np.ndarray, narrow: np.ndarray) -> list[np.ndarray]:
    """The gradient of the mean cross entropy for each parameter; only each filter's best place has one."""
    n, widest = len(windows), max(WIDTHS)
    patches, top, at = net.pooled(windows)
    hidden = np.maximum(top, 0)
    error = _softmax(hidden @ net.dense + net.dense_bias)
    error[np.arange(n), label] -= 1
    error /= n
    back = (error @ net.dense.T) * (top > 0)
    best = patches.reshape(n, -1, widest * EMBEDDING)[np.arange(n)[:, None], at]
    filters = np.einsum("nf,nfp->pf", back, best) * narrow
    to_bytes = (back[:, :, None] * net.filters.T).reshape(n, -1, widest, EMBEDDING)
    embedding = np.zeros_like(net.embedding)
    np.add.at(embedding, windows[np.arange(n)[:, None, None], at[:, :, None] + np.arange(widest)], to_bytes)
    return [embedding, filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def train(labelled: DataFrame, per_language: int = SAMPLE) -> ByteNet | None:
    """A network from ``labelled`` (``doc_id``, ``text``, ``lang``), or None without labelled text.

    Takes ``per_language`` documents of each language, chosen by a hash of doc_id, and one
    window of each at a place chosen likewise. Rows without language or letters don't count.
    A share of each language, by its number of documents, goes ahead of the ranking, so that
    the ranking gets about as many rows from a table of any size. The numbers are written
    first: their table has a row per language, which its size shows, so texts stay in place.
    """
    known = labelled.select("doc_id", "text", "lang").where("lang is not null")
    numbers = written(known.groupBy("lang").agg(F.count("*").alias("documents")), "language-numbers")
    share = F.least(F.lit(1.0), 3.0 * per_language / F.col("documents"))
    early = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(2**32)) < share * 2**32
    chosen = known.join(numbers, "lang").where(early)
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))
    rows = (
        chosen.where(F.col("text").rlike(r"\p{L}"))
        .select("lang", F.xxhash64("doc_id").alias("order"), F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("piece"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= per_language)
        .orderBy("lang", "rank")
        .collect()
    )
    return fit([r["piece"] for r in rows], [r["lang"] for r in rows]) if rows else None


def classify(net: ByteNet | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text."""
    found = np.array([bool(t and LETTER.search(t)) for t in texts])
    if net is None or not found.any():
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    windows, owner, used = as_windows([t if f else "" for t, f in zip(texts, found)])
    sums = np.zeros((len(texts), len(net.languages)))
    for i in range(0, len(windows), GROUP):
        part = slice(i, i + GROUP)
        np.add.at(sums, owner[part], net.probabilities(windows[part]) * used[part, None])
    best = sums.argmax(axis=1)
    score = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9)
    return [net.languages[b] if f else UNDETERMINED for b, f in zip(best, found)], np.where(found, score, 0.0)


def identify(
    docs: DataFrame,
    net: ByteNet | None,
    keep: list[str] | None = None,
    names: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """``docs`` with predicted language and its probability (0 to 1), from the whole text alone.

    Texts without a letter, empty and null ones are ``und`` with score 0. ``keep`` names the
    columns of ``docs`` to return (default: all), and ``names`` the two new ones, which
    replace older columns of these names.
    """
    keep = [c for c in keep or docs.columns if c not in names]
    rows = bounded_batches(docs.select(*dict.fromkeys([*keep, "text"])))
    model = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            languages, scores = classify(model.value, batch.column("text").to_pylist())
            columns = [*(batch.column(c) for c in keep), pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *names])

    kept = StructType([rows.schema[c] for c in keep])
    return rows.mapInArrow(run, kept.add(names[0], "string").add(names[1], "double"))
