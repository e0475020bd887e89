"""Toxicity of texts, scored by a weighted pattern grammar over their clauses.

An insulting word alone says little: it can be denied, quoted, or thrown at
someone.  So a text is read clause by clause through a chain of small
transducers.  The first turns words into symbols (insult, threat, target,
negation, report); each of the others passes symbols on and adds to the weight
of an insult by what stands around it.  Composed, they are one table that takes
a text in a single pass.

Insults are learned from labelled documents, as words or beginnings of words
that toxic documents hold far more often than others.  A logistic curve, fitted
to the same documents, turns the weight of a text into a score between 0 and 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.lineage import cut_lineage
from touchline.llm import frames

#: At most so many labelled documents teach the grammar, chosen by a hash of their id.
MAX_LABELLED = 10_000
#: At most so many word beginnings are weighed, those of most toxic documents first.
MAX_BEGINNINGS = 50_000
MIN_LETTERS = 4
MIN_TOXIC_DOCS = 3
#: An insult's log odds must exceed this by so many standard errors.
MIN_WEIGHT, ERRORS = 1.0, 1.5

INSULT, THREAT, TARGET, NEGATION, REPORT, END = "insult", "threat", "target", "negation", "report", "end"

# Words known beforehand, in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot moron stupid scum dummkopf abschaum versager crétin abruti ordure imbécil escoria",
    THREAT: "kill hurt beat destroy töten schlagen verprügeln tuer frapper détruire matar golpear destruir",
    TARGET: "you he she they him them du dich ihr euch tu toi vous ils tú usted ustedes ellos",
    NEGATION: "not never no nicht nie kein keine pas jamais nunca",
    REPORT: "said says wrote called quoted sagte schrieb nannte disait écrivait dijo escribió llamó",
}
KNOWN_INSULT = 4.0

# Each transducer: (state, symbol) -> (next state, symbol passed on, weight).
# Pairs that aren't listed keep the state and pass the symbol on; the end of a
# clause leads back to the first state, "".
Transducer = dict[tuple[str, str], tuple[str, str, float]]
THREATS: Transducer = {("", THREAT): ("threat", THREAT, 0.0), ("threat", TARGET): ("", INSULT, 3.0)}
TARGETS: Transducer = {
    ("", TARGET): ("aimed", TARGET, 0.0),
    ("aimed", INSULT): ("aimed", INSULT, 0.5),
    ("", INSULT): ("thrown", INSULT, 0.0),
    ("thrown", TARGET): ("aimed", TARGET, 0.5),
}
NEGATIONS: Transducer = {("", NEGATION): ("denied", NEGATION, 0.0), ("denied", INSULT): ("", INSULT, -1.5)}
REPORTS: Transducer = {("", REPORT): ("reported", REPORT, 0.0), ("reported", INSULT): ("reported", INSULT, -1.0)}

#: Curve used when there are no labels to fit it to: constant, weight, length.
CURVE = (-0.6, 3.5, -1.5)


def compose(machines: Iterable[Transducer]) -> dict[tuple[tuple, str], tuple[tuple, bool, float]]:
    """One table for a chain of transducers: whether an insult comes out, and the added weight."""
    machines = list(machines)
    start = ("",) * len(machines)
    table, waiting = {}, [start]
    while waiting:
        states = waiting.pop()
        for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT):
            after, passed, weight = [], symbol, 0.0
            for machine, state in zip(machines, states):
                state, passed, more = machine.get((state, passed), (state, passed, 0.0))
                after.append(state)
                weight += more
            after = tuple(after)
            if after != states and (after, INSULT) not in table and after not in waiting:
                waiting.append(after)
            table[states, symbol] = after, passed == INSULT, weight
        table[states, END] = start, False, 0.0
    return table


class Letters(dict):
    """Translation table: letters stay, marks that end a clause become '.', all else a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = char if char.isalpha() else "." if char in ".,;:!?\n" else " "
        return self[code]


LETTERS = Letters()


def plain(text: str) -> str:
    """Lower-case words between spaces, with clause ends as words of their own."""
    return f" {text.lower().translate(LETTERS).replace('.', ' . ')} "


@dataclass
class Grammar:
    """Insults by their weight, and the fitted curve.

    A key that ends in a space is a whole word, others are beginnings.
    """

    insults: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = CURVE

    def reader(self):
        """The function that gives a text's weight and its number of words."""
        known = {f"{w} ": KNOWN_INSULT for w in WORDS[INSULT].split()}
        symbols = {f" {w}": (INSULT, weight) for w, weight in (known | self.insults).items()}
        symbols |= {f" {w} ": (s, 0.0) for s, words in WORDS.items() if s != INSULT for w in words.split()}
        words = ahocorasick.Automaton()
        for key, (symbol, weight) in {**symbols, ".": (END, 0.0)}.items():
            words.add_word(key, (len(key), symbol, weight))
        words.make_automaton()
        table = compose([THREATS, TARGETS, NEGATIONS, REPORTS])
        start = ("",) * 4

        def read(text: str) -> tuple[float, int]:
            line = plain(text)
            # Of the keys that match at one place, the longest comes last.
            found = {end - length: (symbol, weight) for end, (length, symbol, weight) in words.iter(line)}
            state, total, clause = start, 0.0, 0.0
            for symbol, weight in found.values():
                state, insult, more = table[state, symbol]
                clause += weight + more if insult else more
                if symbol == END:
                    total, clause = total + max(clause, 0.0), 0.0
            return total + max(clause, 0.0), len(line.split()) - line.count(".")

        return read

    def score(self) -> Column:
        """The score of a text from its ``weight`` and ``words``."""
        constant, weight, words = self.curve
        return 1 / (1 + F.exp(-(F.lit(constant) + weight * F.log1p("weight") + words * F.log1p("words"))))


def features(weights: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weights)), np.log1p(weights), np.log1p(words)])


def fit_curve(weights: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, drawn slightly towards zero."""
    x, beta, pull = features(weights, words), np.zeros(3), 0.01
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - pull * beta
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull * np.eye(3), slope)
    return tuple(map(float, beta))


def beginnings(text: str) -> set[str]:
    """All words of a text, followed by a space, and their beginnings."""
    words = set(plain(text).replace(".", " ").split())
    return {w[:n] for w in words for n in range(MIN_LETTERS, len(w) + 1)} | {f"{w} " for w in words}


def document_counts(docs: DataFrame, among: set[str] | None = None) -> DataFrame:
    """How many texts hold each word or beginning, or each of those in ``among``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Counter()
            for text in batch.column(0).to_pylist():
                held.update(beginnings(text or "") if among is None else among & beginnings(text or ""))
            yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["key", "n"])

    return docs.select("text").mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Log odds of the words and beginnings that mark toxic texts.

    Of a beginning and a longer one that the same documents hold, the longer stays.
    """
    size = dict(labelled.groupBy("toxic").count().collect())
    toxic = document_counts(labelled.filter("toxic")).filter(F.col("n") >= MIN_TOXIC_DOCS)
    held = dict(toxic.orderBy(F.desc("n"), "key").limit(MAX_BEGINNINGS).collect())
    clean = dict(document_counts(labelled.filter("NOT toxic"), set(held)).collect()) if held else {}
    weights = {}
    for key, n in held.items():
        m = clean.get(key, 0)
        weight = math.log((n + 0.5) / (size[True] + 1)) - math.log((m + 0.5) / (size.get(False, 0) + 1))
        if weight - ERRORS * math.sqrt(1 / (n + 0.5) + 1 / (m + 0.5)) > MIN_WEIGHT:
            weights[key] = weight
    same = {key[:-1] for key in weights if (held[key], clean.get(key)) == (held.get(key[:-1]), clean.get(key[:-1]))}
    return {key: weight for key, weight in weights.items() if key not in same}


def read_texts(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` without its last column, ``text``, but with its ``weight`` and ``words``."""

    kept = docs.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = grammar.reader()
        for batch in batches:
            weights, words = zip(*(read(t or "") for t in batch.column(len(kept)).to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(weights, pa.float64()), pa.array(words, pa.int64())], names=[*kept, "weight", "words"]
            )

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.mapInArrow(run, ", ".join([*fields, "weight double, words long"]))


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Grammar:
    """A grammar fitted to at most MAX_LABELLED of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; NULL labels are left out.  Without
    toxic or without clean documents, only the words known beforehand count.
    """
    chosen = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).withColumnRenamed("doc_id", "labelled")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # MAX_LABELLED bounds what is sent to the executors and what is stored.
    labelled = cut_lineage(texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("toxic", "text"))
    if labelled.select("toxic").distinct().count() < 2:
        return Grammar()
    grammar = Grammar(learn_insults(labelled))
    toxic, weights, words = np.array(read_texts(labelled, grammar).collect(), float).T
    return Grammar(grammar.insults, fit_curve(weights, words, toxic))


def score(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """All columns of ``docs`` as ``row``, and ``toxicity`` between 0 and 1.

    Whole texts are read; NULL texts count as empty and score low like any text
    without insults.  Rows are scored one by one, so repeated ones score alike.
    """
    read = read_texts(docs.select(frames.as_row(docs), F.col(text).alias("text")), grammar)
    return read.select("row", grammar.score().alias("toxicity"))


def toxicity_report(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score of every document.  A third of the ids is held out: their labels teach nothing."""
    docs = frames.documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    grammar = learn(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out))
    scored = read_texts(docs.select("doc_id", "text"), grammar).withColumn("score", grammar.score())
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
