"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles, each weighted by its number of occurrences.
Every sample picks one weighted shingle by gamma-distributed numbers that
depend on the shingle alone, so two texts pick the same one with a probability
equal to the generalised Jaccard similarity of their bags: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS = 5
SAMPLES = 128
SEED = 8
#: Shingles that are looked at together, which bounds the memory of a long text.
BLOCK, REPEATED_BLOCK = 4096, 512
#: Each sample hashes the shingles by a multiplier of its own.
MULTIPLIERS = np.random.default_rng(SEED).integers(0, 1 << 63, SAMPLES, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def exponential(hashes: np.ndarray, turn: int = 0) -> np.ndarray:
    """Exponentially distributed numbers, which grow with the hashes at turn 0 and are independent at others."""
    if turn:
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)[turn - 1])
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return -np.log1p(-((hashes >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)


def weighted_scores(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and step of shingles by their weights.

    With gamma(2, 1) distributed r and c and uniform b, a weight of one scores
    c exp(r b - r), which is exponentially distributed.  So the score of weight
    one is drawn first, and c, r and b are drawn to fit it.
    """
    single = exponential(hashes)
    c = single + exponential(hashes, 1)
    apart = np.log(c / single)
    r = apart + exponential(hashes, 2)
    b = 1 - apart / r
    step = np.floor(np.log(weights) / r + b)
    return c * np.exp(-r * (step - b) - r), step


def weighted_shingles(text: bytes, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, ascending, and how often each occurs."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_each, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed, return_counts=True)


def signature(text: bytes) -> np.ndarray:
    """The samples of one text as 16-bit numbers; all zero without words."""
    shingles, weights = weighted_shingles(text)
    if not len(shingles):
        return np.zeros(SAMPLES, np.uint16)
    once, often = shingles[weights == 1], np.flatnonzero(weights > 1)
    every = np.arange(SAMPLES)
    lowest, chosen = np.full(SAMPLES, 2**64 - 1, np.uint64), np.zeros(SAMPLES, np.uint64)
    for start in range(0, len(once), BLOCK):
        part = once[start : start + BLOCK]
        hashes = MULTIPLIERS * part
        best = hashes.argmin(axis=1)
        better = (found := hashes[every, best]) < lowest
        lowest[better], chosen[better] = found[better], part[best[better]]
    least, step = exponential(lowest) if len(once) else np.full(SAMPLES, np.inf), np.zeros(SAMPLES)
    for start in range(0, len(often), REPEATED_BLOCK):
        at = often[start : start + REPEATED_BLOCK]
        scores, steps = weighted_scores(MULTIPLIERS * shingles[at], weights[at])
        best = scores.argmin(axis=1)
        better = (found := scores[every, best]) < least
        least[better], chosen[better], step[better] = found[better], shingles[at[best[better]]], steps[every, best][better]
    mixed = (chosen ^ (step.astype(np.uint64) + np.uint64(1))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples, an estimate of the generalised Jaccard similarity."""
    return float((a == b).mean())


def to_text(samples: np.ndarray) -> str:
    return samples.astype(">u2").tobytes().hex()


COMPARED = T.StructType(
    [
        T.StructField("fingerprint", T.StringType()),
        T.StructField("others", T.ArrayType(T.StringType())),
        T.StructField("likeness", T.ArrayType(T.DoubleType())),
    ]
)


@F.arrow_udf(COMPARED)
def compare(texts: pa.Array, *others: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a text, those of other texts beside
    it, and how like the first each of them is, from 0 to 1.

    Fingerprints are hex digits, four per sample.  NULL counts as empty; texts
    without words are like each other and unlike the rest.
    """
    recent = lru_cache(maxsize=4)(signature)  # neighbouring rows often share a text
    found = []
    for start in range(0, len(texts), 256):  # few texts at once are held as Python objects
        for row in zip(*(c.slice(start, 256).cast(pa.large_binary()).to_pylist() for c in (texts, *others))):
            own, *rest = [recent(t or b"") for t in row]
            found.append((to_text(own), [to_text(x) for x in rest], [likeness(own, x) for x in rest]))
    kinds = pa.string(), pa.list_(pa.string()), pa.list_(pa.float64())
    columns = list(zip(*found)) or [()] * 3
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=COMPARED.names)


def fingerprint(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each document; repeated rows stay repeated."""
    return docs.select(F.col(doc_id).alias("doc_id"), compare(F.col(text))["fingerprint"].alias("fingerprint"))
