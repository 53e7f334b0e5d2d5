"""Toxicity scores from a weighted lexicon.

The lexicon holds beginnings of words that labelled toxic texts have and others
lack.  Texts are folded first, so that look-alike letters and digits don't hide a
word, and an Aho-Corasick automaton finds all entries in one pass.
"""
from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import exp, log, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.words import slices
from riskline.plans.storage import run_dir, write_and_read

#: Labelled rows that the lexicon is learned from at most, chosen by hash.
LEARNED_FROM = 12_000
REJECT = 0.7
#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "pond scum")

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs that stand for letters.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ԁ": "d", "к": "k", "м": "m", "т": "t",
              "α": "a", "ε": "e", "ο": "o", "ρ": "p", "υ": "u", "ι": "i", "κ": "k", "τ": "t", "ν": "v"}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_FOLD = str.maketrans(LOOKALIKES | DIGITS)
_WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST = 4, 10


def fold(text: str) -> str:
    """Lower case, with look-alikes and digit substitutions undone."""
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Word beginnings with their weights, and the logistic curve from evidence to a score."""

    weights: dict[str, float]
    slope: float = 1.0
    centre: float = 4.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight, entry))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None, phrase))
        found.make_automaton()
        return found

    def score(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * (evidence - self.centre)))))


def evidence(found: Iterator[str] | set[str], weights: dict[str, float], length: int) -> float:
    """Weight of the distinct entries found, against the text's length in characters."""
    return sum(weights[x] for x in found) / (1 + 0.1 * log1p(length / 1000))


def entries_found(text: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Entries that begin a word of the folded text, but for those within an exception."""
    if not len(automaton):
        return set()
    hits, spared = [], []
    for end, (size, weight, entry) in automaton.iter(text):
        start = end - size + 1
        if start and text[start - 1].isalnum():
            continue
        (spared if weight is None else hits).append((start, end, entry))
    return {e for a, b, e in hits if not any(x <= a and b <= y for x, y, _ in spared)}


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = [fold(t.as_py() or "") for t in batch.column("text")]
        words = pa.array([sorted({w for w in _WORD.findall(t) if len(w) >= SHORTEST}) for t in folded], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(map(len, folded), pa.int64()), words], ["toxic", "length", "words"])


def choose_entries(counts: list[tuple[str, int, int]], bad: int, good: int, candidates: int) -> dict[str, float]:
    """Weights of the entries that mark toxic texts.

    ``counts`` has ``(entry, toxic texts with it, other texts with it)``, of ``bad``
    and ``good`` texts.  An entry must be tied to the label more strongly than any
    of the ``candidates`` would be by chance.  Of entries that begin alike, the
    strongest stays.
    """
    found = []
    for entry, n, m in counts:
        share = (n + m) / (bad + good)
        # Log-likelihood ratio of "depends on the label" against "does not".
        part = lambda k, total: (k * log(k / total / share) if k else 0) + ((total - k) * log((1 - k / total) / (1 - share)) if k < total and share < 1 else 0)
        strength = 2 * (part(n, bad) + part(m, good))
        if strength > 2 * log(candidates):
            found.append((-round(strength, 6), -len(entry), entry, log((n + 0.5) / (bad + 1)) - log((m + 0.5) / (good + 1))))
    weights: dict[str, float] = {}
    for _, _, entry, weight in sorted(found):
        if not any(entry.startswith(e) or e.startswith(entry) for e in weights):
            weights[entry] = weight
    return weights


def calibrate(lexicon: Lexicon, points: list[tuple[bool, float]]) -> None:
    """Set the curve from ``(toxic, evidence)``: the lowest cut that parts the classes best, steep enough for half the usual evidence to decide."""
    y, x = np.array([t for t, _ in points], bool), np.array([e for _, e in points], float)
    if (some := y & (x > 0)).any():
        usual = float(np.median(x[some]))
        cuts = np.linspace(0.1, 0.9, 17) * usual
        lexicon.centre, lexicon.slope = 0.9 * float(cuts[np.argmax([((x >= c) == y).sum() for c in cuts])]), 8 / usual


def _evidence(batches: Iterator[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = ({w[:k] for w in words.as_py() for k in range(SHORTEST, LONGEST + 1)} & weights.keys() for words in batch.column("words"))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([evidence(f, weights, n) for f, n in zip(found, batch.column("length").to_pylist())], pa.float64())], ["toxic", "evidence"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = LEARNED_FROM, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from at most ``most`` rows of ``labels`` ``(doc_id, toxic)``, or fewer if there are fewer.

    Without texts of both kinds the lexicon is empty.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sample = write_and_read(texts.mapInArrow(_words, "toxic boolean, length long, words array<string>"), os.path.join(run_dir(docs.sparkSession, "toxicity"), "sample"))
    bad, good = sample.select(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not bad or not good:
        return Lexicon({}, exceptions=exceptions)
    entry = F.expr(f"explode(array_distinct(flatten(transform(words, w -> transform(sequence({SHORTEST}, least(length(w), {LONGEST})), k -> left(w, k))))))").alias("entry")
    toxic = sample.where("toxic").select(entry).groupBy("entry").agg(F.count("*").alias("n"))
    toxic = write_and_read(toxic, os.path.join(run_dir(docs.sparkSession, "toxicity"), "entries"))
    often = toxic.where("n >= 3")
    other = sample.where("not toxic").select(entry).join(often.select("entry"), "entry", "left_semi").groupBy("entry").agg(F.count("*").alias("m"))
    counts = often.join(other, "entry", "left").select("entry", "n", F.coalesce("m", F.lit(0)).alias("m")).where(F.col("m") * bad < 0.05 * good * F.col("n"))
    lexicon = Lexicon(choose_entries([tuple(r) for r in counts.collect()], bad, good, toxic.count()), exceptions=exceptions)
    calibrate(lexicon, [tuple(r) for r in sample.mapInArrow(partial(_evidence, weights=lexicon.weights), "toxic boolean, evidence double").collect()])
    return lexicon


def _score(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    automaton = lexicon.automaton()
    for batch in batches:
        scores = []
        for text in batch.column("text"):
            folded = fold(text.as_py() or "")
            scores.append(lexicon.score(evidence(entries_found(folded, automaton), lexicon.weights, len(folded))))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score)``, a row for each row of ``docs``; a null or empty text has no evidence.  Other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(partial(_score, lexicon=lexicon), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """The third of all documents that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity(docs: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` with a lexicon learned from the labels that aren't held out."""
    lexicon = learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(docs, lexicon).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= reject).cast("int").alias("predicted"))


def _keep(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, reject: float) -> Iterator[pa.RecordBatch]:
    automaton = lexicon.automaton()
    for batch in chain.from_iterable(map(slices, batches)):
        folded = (fold(t.as_py() or "") for t in batch.column("text"))
        yield batch.filter(pa.array([lexicon.score(evidence(entries_found(t, automaton), lexicon.weights, len(t))) < reject for t in folded], pa.bool_()))


def drop_toxic(docs: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """Rows of ``docs`` that score below ``reject``, with all their columns."""
    lexicon = learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.mapInArrow(partial(_keep, lexicon=lexicon, reject=reject), docs.schema)
