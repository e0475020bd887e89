"""Byte-pair encoding and decoding with a public vocabulary file.

Reads the JSON files of lower-casing word-level BPE vocabularies: text is
normalized (NFC, lower case), cut into letters runs, single digits and symbol
runs, spelt in the vocabulary's byte alphabet and merged pair by pair.  Corpus
text repeats its words, so each task keeps the ids of words it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import frames

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a task remembers before it starts anew (about 50 MB).
MEMORY = 300_000
#: Longer words are merged one by one, from a heap instead of a rank array.
SHORT = 64

NEVER = np.int32(2**31 - 1)  # rank of a pair that doesn't merge
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself if printable
    in Latin-1, else the next free one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary(dict):
    """Maps a word to its ids, as packed int32."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids: dict[str, int] = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        self.merged = pairs[:, 2].astype(np.int32)
        alphabet = byte_alphabet()
        self.inner = np.array([ids[c] for c in alphabet], np.int32)
        self.last = np.array([ids[c + end] for c in alphabet], np.int32)
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        tokens = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_string())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER)

    def words(self, text: str) -> list[str]:
        """Normalized words of a text; special tokens stay as they are written."""
        if self.cut and "<" in text and len(parts := self.cut.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.special else self.words(p))]
        # Lower-casing goes letter by letter: a last capital sigma is no exception.
        return PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def learn(self, words: list[str]) -> None:
        """Find the ids of new words, words of like length together."""
        spelt = sorted(((w, w.encode()) for w in words), key=lambda x: len(x[1]))
        sizes = np.array([len(b) for _, b in spelt])
        short = int(np.searchsorted(sizes, SHORT, "right"))
        start = 0
        while start < short:
            width = int(sizes[start]) * 5 // 4 + 1
            stop = min(int(np.searchsorted(sizes, width, "right")), start + 100_000, short)
            group = spelt[start:stop]
            ids, lengths = self.merge([b for _, b in group], sizes[start:stop], width)
            packed, row = ids.tobytes(), 4 * width
            for i, ((word, _), n) in enumerate(zip(group, lengths.tolist())):
                self[word] = packed[i * row : i * row + 4 * n]
            start = stop
        for word, spelling in spelt[short:]:
            self[word] = self.merge_long(spelling)

    def merge(self, spellings: list[bytes], lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs of many short words at once.

        Each row holds one word's parts and, in ``ranks``, the merge rank of
        each part with the next.  Each turn finds every row's least rank,
        leftmost first, deletes the boundary there and renews the ranks on
        both sides.  Rows in which nothing merges any more are put aside.
        """
        letters = np.frombuffer(b"".join(b.ljust(width, b"\0") for b in spellings), np.uint8).reshape(-1, width)
        ids, lengths, at = self.inner[letters], lengths.copy(), np.arange(len(spellings))
        ids[at, lengths - 1] = self.last[letters[at, lengths - 1]]
        columns = np.arange(width)
        ranks = np.full(ids.shape, NEVER)
        ranks[:, :-1] = self.ranks(ids[:, :-1], ids[:, 1:])
        ranks[columns >= lengths[:, None] - 1] = NEVER
        done, live = ids.copy(), at
        while len(live):
            best = ranks.argmin(axis=1)
            rows = np.arange(len(live))
            least = ranks[rows, best]
            if (still := least < NEVER).sum() < len(live):
                done[live[~still]] = ids[~still]
                live, ids, ranks, best, least = live[still], ids[still], ranks[still], best[still], least[still]
                rows = rows[: len(live)]
            lengths[live] -= 1
            moved = np.minimum(columns + (columns > best[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, moved, 1), np.take_along_axis(ranks, moved, 1)
            ranks[:, -1] = NEVER
            ids[rows, best] = self.merged[least]
            after, before = best + 1 < lengths[live], best > 0
            ranks[rows, best] = NEVER
            i, r = best[after], rows[after]
            ranks[r, i] = self.ranks(ids[r, i], ids[r, i + 1])
            i, r = best[before], rows[before]
            ranks[r, i - 1] = self.ranks(ids[r, i - 1], ids[r, i])
        return done, lengths

    def merge_long(self, spelling: bytes) -> bytes:
        """The same merges for a word of any length, from a heap of ranked pairs."""
        parts = self.inner[np.frombuffer(spelling, np.uint8)]
        parts[-1] = self.last[spelling[-1]]
        first = self.ranks(parts[:-1], parts[1:])
        heap = [(int(first[i]), int(i), int(parts[i]), int(parts[i + 1])) for i in np.flatnonzero(first < NEVER)]
        heapq.heapify(heap)
        ids = parts.tolist()
        right, left = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has merged since
            ids[i], ids[j], right[i] = int(self.merged[rank]), -1, right[j]
            if right[i] >= 0:
                left[right[i]] = i
            for k in (left[i], i):
                if k >= 0 and right[k] >= 0:
                    pair = ids[k], ids[right[k]]
                    if pair not in known:
                        known[pair] = int(self.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if known[pair] < NEVER:
                        heapq.heappush(heap, (known[pair], k, *pair))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """One list of ids per UTF-8 text."""
        if len(self) > MEMORY:
            self.clear()
        self.update(self.special)
        words = [self.words(t.decode("utf-8", "replace")) for t in texts]
        self.learn([w for w in set(chain.from_iterable(words)) if w not in self])
        packed = [b"".join(map(self.__getitem__, w)) for w in words]
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list, joined by one space; the vocabulary has no
        decoder that would turn word ends into spaces."""
        tokens = self.tokens.take(ids.flatten())
        lists = pa.LargeListArray.from_arrays(pc.cast(ids.offsets, pa.int64()), tokens)
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` in place of its text; a NULL text has no ids.

    An input column named ``token_ids`` is replaced.  ``path`` must exist on
    every executor.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() != "token_ids" or c == text])
    return frames.map_texts(docs, text, lambda t: [vocabulary(path).encode(t)], "token_ids array<int>")


def encode_and_decode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """As ``encode``, with the text that the ids decode to as ``decoded``."""

    def columns(texts: list[bytes]) -> list[pa.Array]:
        ids = vocabulary(path).encode(texts)
        return [ids, vocabulary(path).decode(ids).cast(pa.string())]

    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("token_ids", "decoded") or c == text])
    return frames.map_texts(docs, text, columns, "token_ids array<int>, decoded string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = frames.documents(spark, root).select("doc_id", "text")
    return encode_and_decode(docs, vocabulary_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
