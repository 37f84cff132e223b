"""Quality classifier: naive Bayes support vectors.

A text is the set of its n-grams (Wang and Manning, "Baselines and Bigrams",
ACL 2012).  Each n-gram weighs as much as the logarithm of how much more often
it is found in documents of one class than of the other, counted over all
labelled documents.  A linear model on these weighted indicators is then fitted
with the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

N-grams are taken from the words and from their forms: letter case, length,
digits and symbols, and whether a word repeats the one before.  Forms tell
noise from prose in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.stored import stored
from eventloom.llm.words import WordHasher, map_rows, mix, rolling, seeds, text_bytes, text_function

#: N-grams are counted in so many slots.
SLOTS = 1 << 18
#: Labelled documents of each class that n-grams are counted in, and that the linear model is fitted on.
COUNTED_DOCUMENTS, FITTED_DOCUMENTS = 50_000, 3000
PENALTY, ROUNDS, SMOOTHING = 0.1, 20, 1.0
#: From this score on a document counts as good.
GOOD = 0.7

_SYMBOL, _UPPER, _LOWER, _DIGIT, _OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL)
    kinds[65:91], kinds[97:123], kinds[48:58], kinds[128:] = _UPPER, _LOWER, _DIGIT, _OTHER
    kinds[list(b".,;:'\"()!?-")] = 5  # punctuation of prose
    return kinds


class Grams:
    """The n-gram slots of a text, each once."""

    def __init__(self, slots: int = SLOTS):
        self.slots, self.hasher, self.kinds = slots, WordHasher(), _byte_kinds()
        self.seen = np.zeros(slots, dtype=np.int64)

    def _forms(self, text: bytes, words: np.ndarray) -> np.ndarray:
        """A small number for each word: which kinds of bytes it has, its
        length in steps, and whether it repeats the word before."""
        data = np.frombuffer(text, dtype=np.uint8)
        start, end = self.hasher.spans(data)
        has = np.bitwise_or.reduceat(np.left_shift(1, self.kinds.take(data)), start) if len(start) else start
        has = np.where(has & 1 << _OTHER, (has & ~(1 << _OTHER)) | 1 << _LOWER, has)
        size = np.minimum(np.log2(end - start).astype(np.int64), 6)
        same = np.zeros(len(words), dtype=np.int64)
        same[1:] = words[1:] == words[:-1]
        return has + 64 * size + 512 * same

    def __call__(self, text: bytes | None) -> np.ndarray:
        text = text or b""
        words = self.hasher.hashes(text)
        forms = np.concatenate([[1], self._forms(text, words), [2]]).astype(np.uint64) * seeds(1, 23)[0]
        grams = np.concatenate([words, rolling(words, 2), *(rolling(mix(forms), n) for n in (2, 3))])
        slots = (grams >> np.uint64(32)).astype(np.int64) % self.slots
        place = np.arange(len(slots))
        self.seen[slots] = place  # the last one of each stays
        return slots[self.seen[slots] == place]


def gram_counts(labelled: DataFrame, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """In how many documents of either class each slot is found; the last number
    counts the documents.  ``labelled``: ``text`` as bytes, ``label`` 0 or 1.
    Tasks add up their documents before anything is sent, and the result has
    one row for each slot, whatever the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = Grams(slots), np.zeros((2, slots + 1), dtype=np.int64)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                counts[label.as_py(), grams(text.as_py())] += 1
                counts[label.as_py(), slots] += 1
        found = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts[:, found])], names=["slot", "bad", "good"])

    rows = (labelled.select("text", "label").mapInArrow(run, "slot long, bad long, good long")
            .groupBy("slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    out = np.zeros((2, slots + 1))
    out[:, rows["slot"].to_numpy(dtype=np.int64)] = rows[["bad", "good"]].to_numpy().T
    return out[0], out[1]


def log_ratios(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    p, q = good[:-1] + SMOOTHING, bad[:-1] + SMOOTHING
    return np.log(p / p.sum()) - np.log(q / q.sum())


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, penalty: float = PENALTY,
              rounds: int = ROUNDS, seed: int = 1) -> np.ndarray:
    """Dual coordinate descent for the squared hinge loss.  ``rows``: places and
    values of each document; ``labels``: 1 and -1.  The last weight is the
    constant.  Classes weigh the same in total."""
    weights, dual = np.zeros(size + 1), np.zeros(len(rows))
    share = np.where(labels > 0, (labels < 0).mean(), (labels > 0).mean()) * 2
    diagonal = 0.5 / (penalty * np.maximum(share, 1e-9))
    norms = np.array([v @ v + 1.0 for _, v in rows]) + diagonal
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            slope = labels[i] * (weights[at] @ value + weights[-1]) - 1 + diagonal[i] * dual[i]
            new = max(dual[i] - slope / norms[i], 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * labels[i]
                weights[at] += step * value
                weights[-1] += step
                dual[i] = new
    return weights


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and constant of a logistic curve from margins to probabilities, by
    Newton steps; targets are smoothed as Platt did."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, w = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
    return (float(w[0]), float(w[1])) if w[0] > 0 else (1.0, 0.0)


class QualityModel:
    """Weights for n-gram slots, with the curve that turns sums into scores."""

    def __init__(self, weights: np.ndarray, slope: float, constant: float):
        self.weights, self.slope, self.constant = weights, slope, constant

    def margin(self, slots: np.ndarray) -> float:
        """Longer texts have more n-grams; dividing by the square root of their
        number makes texts of all lengths comparable."""
        return float(self.weights[slots].sum() / np.sqrt(max(len(slots), 1)) + self.weights[-1])

    def score(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(slots) + self.constant, -30, 30))))


def fit_quality(docs: DataFrame, labels: DataFrame, counted: int = COUNTED_DOCUMENTS,
                documents: int = FITTED_DOCUMENTS) -> QualityModel:
    """Fit the classifier on ``docs`` (``doc_id``, ``text`` as bytes) with ``labels``
    (``doc_id``, ``label`` 0 or 1, one row for each id).

    N-grams are counted in up to ``counted`` labelled documents of each class, picked by a hash
    of the id.  The linear model sees whole texts of the first ``documents`` of them; every fifth
    is kept back for calibration.  The picked ids are few, so they go to where the texts lie.
    Without documents of both classes every score is 0.5."""
    docs = docs.where(F.col("text").isNotNull())
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int"))

    def picked(most: int) -> DataFrame:
        first = [labels.where(F.col("label") == label).orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id").limit(most)
                 for label in (0, 1)]
        return F.broadcast(stored(first[0].union(first[1]), "labels"))

    labelled = docs.join(picked(counted), "doc_id")
    bad, good = gram_counts(labelled)
    if not bad[-1] or not good[-1]:
        return QualityModel(np.zeros(SLOTS + 1), 1.0, 0.0)
    ratios = log_ratios(bad, good)

    def make():
        grams = Grams()

        def one(row):
            return grams(row[0]).astype(np.int32).tobytes(), row[1], row[2]

        return one

    sample = map_rows(docs.join(picked(documents), "doc_id").select("text", "label", "doc_id"), make,
                      "slots binary, label int, doc_id long").collect()
    sample.sort(key=lambda r: (r["doc_id"], r["slots"]))  # the same order on every run
    rows = [np.frombuffer(r["slots"], dtype=np.int32) for r in sample]
    rows = [(at, ratios[at] / np.sqrt(max(len(at), 1))) for at in rows]
    labels = np.array([1.0 if r["label"] else -1.0 for r in sample])
    back = np.random.default_rng(2).permutation(len(rows)) % 5 == 4
    fitted = fit_hinge([r for r, b in zip(rows, back) if not b], labels[~back], SLOTS)
    margins = np.array([fitted[at] @ value + fitted[-1] for at, value in rows])
    held = back if len(set(labels[back])) == 2 else ~back
    slope, constant = _calibrate(margins[held], labels[held] > 0)
    return QualityModel(np.append(fitted[:-1] * ratios, fitted[-1]), slope, constant)


def held_out(id_col: str) -> Column:
    """Documents kept from training: the checksum of the id leaves 2 by 4."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2, F.lit(False))


def model_from_tables(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Fit on the labelled documents of ``documents`` and ``labels`` that aren't
    held out.  Ids labelled both ways are left out."""
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id")).groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", text_bytes("text").alias("text"))
    return fit_quality(docs, labels)


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """The score of each text of ``docs``, 0 to 1, higher is better.  Null texts
    score as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed

    def make():
        grams, fitted = Grams(), sent.value
        return lambda text: fitted.score(grams(text))

    return text_function(make, "double")(text_bytes(text_col))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score``, ``predicted``
    (1 from ``GOOD`` on).  One row for each input row; only the text counts."""
    scored = docs.select(docs[id_col].cast("long").alias("doc_id"), held_out(id_col).alias("held_out"),
                         quality_score(docs, model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_from_tables(spark, tables_dir))
