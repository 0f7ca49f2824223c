"""BPE encoding by speculation and verification, and decoding.

Merging a word pair by pair is slow, so a word's tokens are guessed first: from its start, the
longest token that matches. An encoding is what merging gives exactly if every two adjacent
tokens, put together, encode to themselves. That test runs over the adjacent pairs of all new
words of a batch at once, and only words that fail it are merged exactly.

The vocabulary is a JSON file of the tokenizers library with word ends (``</w>``), whose
normalizer composes (NFC) and lower-cases, and whose decoder joins tokens with spaces.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fleetwatch.llm.batches import bounded_batches, sliced

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: Bytes of words and ids that a worker remembers before it starts anew.
REMEMBERED_BYTES = 32 * 1024 * 1024
#: Bytes of text that are cut into words at a time; the words take many times that memory.
TEXT_BYTES = 1024 * 1024
#: Up to so many bytes, words that fail the test are merged together, longer ones alone.
SHORT_WORD = 64
WHITE = regex.compile(r"\s+")
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, with its byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with one vocabulary and remembers the words it has seen."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = np.full(max([*ids.values(), *specials.values()]) + 1, "", dtype=object)
        for name, i in [*ids.items(), *specials.items()]:
            self.names[i] = name
        self.specials = specials
        self.special_pattern = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.size = len(self.names)

        # The merge that makes each token: its parts and its rank, which is -1 for single bytes.
        self.rank = np.full(self.size, -1, dtype=np.int64)
        self.first, self.second = np.arange(self.size), np.arange(self.size)
        self.merged = {}
        for rank, (a, b) in enumerate(merges):
            token = ids[a + b]
            self.merged[ids[a], ids[b]] = (rank, token)
            if self.rank[token] < 0:
                self.rank[token], self.first[token], self.second[token] = rank, ids[a], ids[b]
        pairs = np.array([a * self.size + b for a, b in self.merged], dtype=np.int64)
        order = np.argsort(pairs)
        made = np.array(list(self.merged.values()), dtype=np.int64)[order]
        self.pairs, self.pair_ranks, self.pair_tokens = pairs[order], made[:, 0], made[:, 1]
        self.never = len(merges)

        # Tokens that merging can reach, by their bytes; the others are never proposed.
        reached = self.compatible(self.first, self.second, np.where(self.rank < 0, 0, self.rank)) | (self.rank < 0)
        for token in np.argsort(self.rank):
            if self.rank[token] >= 0:
                reached[token] &= reached[self.first[token]] and reached[self.second[token]]
        as_byte = byte_characters()
        self.inner, self.final = {}, {}
        for name, i in ids.items():
            if reached[i] and name not in specials:
                last = name.endswith(WORD_END) and len(name) > len(WORD_END)
                letters = name.removesuffix(WORD_END) if last else name
                (self.final if last else self.inner)[bytes(as_byte[c] for c in letters)] = i
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.byte_tokens = np.array([self.inner[bytes([b])] for b in range(256)])
        self.end_tokens = np.array([self.final[bytes([b])] for b in range(256)])
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each left token with the right one; rank ``never`` where none does."""
        key = left * self.size + right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[found] == key, self.pair_ranks[found], self.never), self.pair_tokens[found]

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging, up to rank ``before`` (default: all), keeps each left and right token apart.

        The merges that made both tokens are undone, latest first. If the pieces that then
        touch could merge with each other earlier than the merge just undone, merging would
        have joined them instead.
        """
        fine = np.ones(len(left), dtype=bool)
        at = np.arange(len(left))
        limit = np.full(len(left), self.never) if before is None else before.copy()
        while len(at):
            joins = self.lookup(left, right)[0] < limit
            fine[at[joins]] = False
            left_rank, right_rank = self.rank[left], self.rank[right]
            undo_left = left_rank > right_rank
            # Equal merges run from left to right, so an equal rank joins before the right token only.
            limit = np.where(undo_left, left_rank, right_rank + 1)
            go_on = ~joins & (np.maximum(left_rank, right_rank) >= 0)
            left = np.where(undo_left, self.second[left], left)[go_on]
            right = np.where(undo_left, right, self.first[right])[go_on]
            at, limit = at[go_on], limit[go_on]
        return fine

    def propose(self, word: bytes) -> list[int]:
        """The longest match at each place; the word's last token is one that ends words."""
        tokens, start, end = [], 0, len(word)
        while (last := self.final.get(word[start:])) is None:
            stop = min(start + self.longest, end - 1)
            while (token := self.inner.get(word[start:stop])) is None:
                stop -= 1
            tokens.append(token)
            start = stop
        tokens.append(last)
        return tokens

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the pair of lowest rank, the leftmost first."""
        tokens = [self.inner[word[i : i + 1]] for i in range(len(word) - 1)] + [self.final[word[-1:]]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting = [(*self.merged[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merged]
        waiting = [(rank, i, token) for rank, token, i in waiting]
        heapq.heapify(waiting)
        while waiting:
            rank, i, token = heapq.heappop(waiting)
            j = after[i]
            if j >= len(tokens) or self.merged.get((tokens[i], tokens[j])) != (rank, token):
                continue
            tokens[i], tokens[j], after[i] = token, -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(tokens) and (tokens[a], tokens[b]) in self.merged:
                    new_rank, new = self.merged[tokens[a], tokens[b]]
                    heapq.heappush(waiting, (new_rank, a, new))
        return [t for t in tokens if t >= 0]

    def merge_together(self, words: list[bytes]) -> list[list[int]]:
        """``merge`` for many short words at once: in each round, every word's next merge."""
        sizes = np.array([len(w) for w in words])
        word_of = np.repeat(np.arange(len(words)), sizes)
        tokens = self.byte_tokens[np.frombuffer(b"".join(words), dtype=np.uint8)]
        ends = np.cumsum(sizes) - 1
        tokens[ends] = self.end_tokens[np.frombuffer(bytes(w[-1] for w in words), dtype=np.uint8)]
        result: list[list[int]] = [[] for _ in words]
        while len(tokens):
            rank, merged = self.lookup(tokens[:-1], tokens[1:])
            rank = np.append(np.where(word_of[:-1] == word_of[1:], rank, self.never), self.never)
            starts = np.flatnonzero(np.diff(word_of, prepend=-1))
            sizes = np.diff(starts, append=len(tokens))
            best = np.minimum.reduceat(rank, starts)
            ready = np.repeat(best == self.never, sizes)
            for at in np.flatnonzero(best == self.never):
                result[word_of[starts[at]]] = tokens[starts[at] : starts[at] + sizes[at]].tolist()
            chosen = np.flatnonzero((rank == np.repeat(best, sizes)) & ~ready)
            chosen = chosen[np.diff(word_of[chosen], prepend=-1) != 0]
            tokens[chosen] = merged[chosen]
            keep = ~ready
            keep[chosen + 1] = False
            tokens, word_of = tokens[keep], word_of[keep]
        return result

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        raw = [w.encode() for w in words]
        proposals = [self.propose(w) for w in raw]
        sizes = np.array([len(p) for p in proposals])
        tokens = np.fromiter(chain.from_iterable(proposals), dtype=np.int64, count=sizes.sum())
        word_of = np.repeat(np.arange(len(words)), sizes)
        inside = word_of[:-1] == word_of[1:]
        fails = np.unique(word_of[:-1][inside][~self.compatible(tokens[:-1][inside], tokens[1:][inside])])
        short = [i for i in fails if len(raw[i]) <= SHORT_WORD]
        for i, exact in zip(short, self.merge_together([raw[i] for i in short]) if short else ()):
            proposals[i] = exact
        for i in fails:
            if len(raw[i]) > SHORT_WORD:
                proposals[i] = self.merge(raw[i])
        for word, proposal in zip(words, proposals):
            self.remember(word, np.array(proposal, dtype="<u4").tobytes())

    def remember(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.known_bytes += 200 + len(word) + len(ids)

    def pieces(self, text: str) -> list[str]:
        """The words of a text, each special token as one of them."""
        pieces, start = [], 0
        for special in self.special_pattern.finditer(text) if "<|" in text else ():
            pieces += self.words(text[start : special.start()])
            pieces.append(special[0])
            start = special.end()
        return pieces + self.words(text[start:])

    def words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Letter by letter, capital sigma has one lower case; Python's lower() looks at its place.
        return self.word_pattern.findall(text.replace("Σ", "σ").lower())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers.

        Words never cross white space, so what stands between is encoded and remembered whole.
        """
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        if not self.known:
            self.known = {s: np.array([i], dtype="<u4").tobytes() for s, i in self.specials.items()}
        split = [self.chunks(t or "") for t in texts]
        known = self.known
        new = {c: self.pieces(c) for c in {c for chunks in split for c in chunks if c not in known}}
        if words := list({w for pieces in new.values() for w in pieces if w not in known}):
            self.learn(words)
        for chunk, pieces in new.items():
            if chunk not in known:
                self.remember(chunk, b"".join(map(known.__getitem__, pieces)))
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The text cut at white space; split() alone would also cut at the ASCII separators."""
        return WHITE.split(text) if any(c in text for c in SEPARATORS) else text.split()

    def decode(self, ids: bytes) -> str:
        """The tokens' names, joined with spaces, as the library decodes without a decoder."""
        return " ".join(self.names[np.frombuffer(ids, dtype="<u4")])


@lru_cache(maxsize=1)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    """One encoder per worker, kept between tasks."""
    return WordEncoder(vocabulary)


def _vocabulary(docs: DataFrame, path: str | None):
    """The vocabulary file's content for all workers; 2 MB, read once where the job starts."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return docs.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every text; null and empty texts have no ids.

    ``token_ids`` is binary: the ids as little-endian unsigned 32-bit integers, as training
    jobs map them into memory. Special tokens' names in a text become special tokens; none
    are added. Every row of ``docs`` gives one row.
    """
    vocabulary = _vocabulary(docs, tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value)
        for batch in sliced(batches, "text", TEXT_BYTES):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    columns = bounded_batches(docs.select("doc_id", "text"))
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode(tokens: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``tokens`` (``doc_id``, ``token_ids``) with ``decoded``, special tokens included."""
    vocabulary = _vocabulary(tokens, tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value)
        for batch in sliced(batches, "token_ids"):
            texts = [encoder.decode(ids or b"") for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    columns = bounded_batches(tokens.select("doc_id", "token_ids"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"doc_id {kind}, token_ids binary, decoded string")
