"""Toxicity scoring with a subsequence string kernel, a linear SVM and Nystroem landmarks.

The kernel compares words by their common subsequences of three characters. A subsequence that spans
more characters weighs less, so an insult with gaps or inserted characters stays close to the plain one.
Landmark words turn the kernel into a finite feature space in which a linear SVM separates the words of
toxic texts from those of clean ones. A text is scored by its most toxic words, calibrated on whole texts.

Because the SVM is linear, its weight on all landmarks folds into one table of subsequence weights,
which is all that workers need; each word is scored once per worker process.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.llm.rows import per_batch
from rackhouse.session import checkpoint_dir

TEXTS_PER_CLASS = 10_000   # most labelled texts of each class that are learned from
WORDS = 12_000             # most words from those texts, the most telling first
LANDMARKS = 512
SPAN, DECAY = 6, 0.6       # longest subsequence span; weight lost with each character spanned
CLEAN_WEIGHT = 3.0         # how much more a word's use in clean texts counts than in toxic ones
LETTERS = 128              # characters are told apart by this many codes
WIDTH = 32                 # longer words are scored in overlapping parts of this size
STEPS = tuple((a, b) for a in range(1, SPAN - 1) for b in range(1, SPAN - a))
CACHED_WORDS = 400_000
PUNCTUATION = dict.fromkeys(map(ord, string.punctuation))
SPACED_OUT = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words without punctuation; letters written one by one with spaces between count as one word."""
    text = (text or "").lower().translate(PUNCTUATION)
    return SPACED_OUT.sub(lambda m: m[0].replace(" ", ""), text).split()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, subsequence code, weight) of words up to WIDTH characters, with weights of unit length per word."""
    size = max(map(len, words), default=0) + SPAN
    points = np.zeros((len(words), size), np.int64)
    text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.array([len(w) for w in words], np.int64)
    points[np.arange(size) < lengths[:, None]] = 1 + (text ^ (text >> 7) * 37) % (LETTERS - 1)
    codes, weights = [], []
    for a, b in STEPS:
        first, second, third = points[:, :size - SPAN], points[:, a:size - SPAN + a], points[:, a + b:size - SPAN + a + b]
        codes.append(np.where(third > 0, (first * LETTERS + second) * LETTERS + third, 0))
        weights.append(np.full(first.shape, DECAY ** (a + b - 2)))
    codes, weights = np.concatenate(codes, axis=1), np.concatenate(weights, axis=1)
    owner, column = np.nonzero(codes)
    keys, inverse = np.unique(owner * LETTERS**3 + codes[owner, column], return_inverse=True)
    total = np.bincount(inverse, weights[owner, column], len(keys))
    owner = keys // LETTERS**3
    norms = np.sqrt(np.bincount(owner, total**2, len(words)))
    return owner, keys % LETTERS**3, total / norms[owner]


@dataclass
class ToxicityModel:
    """Subsequence weights and bias of the word classifier, and the calibration of whole texts."""

    table: np.ndarray
    bias: float
    calibration: np.ndarray
    known: dict[str, float] = field(default_factory=dict)  # words scored so far in this process

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the boundary; words under three characters get the bias alone."""
        parts = [w[i:i + WIDTH] for w in words for i in range(0, max(len(w) - SPAN, 1), WIDTH - SPAN)]
        owners = np.repeat(np.arange(len(words)), [len(range(0, max(len(w) - SPAN, 1), WIDTH - SPAN)) for w in words])
        scores = np.full(len(words), -np.inf)
        for start in range(0, len(parts), 4000):
            part = parts[start:start + 4000]
            owner, codes, weights = subsequences(part)
            found = np.bincount(owner, self.table[codes] * weights, len(part)) + self.bias
            np.maximum.at(scores, owners[start:start + 4000], found)
        return scores


def fit_svm(features: np.ndarray, positive: np.ndarray, negative: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss, where each row is a positive and a negative example of given weights."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    theta = np.zeros(rows.shape[1])
    for _ in range(20):  # Newton steps: the loss is quadratic on the examples inside the margin
        value = rows @ theta
        up, down = positive * (value < 1), negative * (value > -1)
        curve = (rows * (up + down)[:, None]).T @ rows + ridge * np.eye(len(theta))
        new = np.linalg.solve(curve, rows.T @ (up - down))
        if np.allclose(new, theta, atol=1e-9):
            break
        theta = new
    return theta[:-1], float(theta[-1])


def top_scores(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """Scores of the two most toxic different words of each text."""
    known = model.known
    out = np.full((len(texts), 2), -2.0)
    for row, text in enumerate(texts):
        words = set(words_of(text))
        if new := words.difference(known):
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = words
            new = list(new)
            scores = dict(zip(new, model.word_scores(new).tolist()))
            known.update((word, score) for word, score in scores.items() if len(word) <= WIDTH)
            best = sorted(scores[word] if word in scores else known[word] for word in words)[-2:]
        else:
            best = sorted(map(known.__getitem__, words))[-2:]
        out[row, :len(best)] = np.maximum(best[::-1], -2.0)
    return out


def calibrated(scores: np.ndarray, calibration: np.ndarray) -> np.ndarray:
    """Probability of a toxic text from the scores of its two most toxic words."""
    return 1 / (1 + np.exp(-np.clip(scores @ calibration[:2] + calibration[2], -30, 30)))


def drawn(labelled: DataFrame) -> DataFrame:
    """Rows (id, toxic, ...) of both classes, at most TEXTS_PER_CLASS of either, drawn by hash of the id.

    Hashes below a limit leave slightly more rows than are wanted, and only those are sorted.
    """
    counts = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    order, parts = F.xxhash64("id"), []
    for toxic in (1, 0):
        rows, count = labelled.where(F.col("toxic") == toxic), counts.get(toxic, 0)
        if count > TEXTS_PER_CLASS:
            share = (TEXTS_PER_CLASS + 10 * TEXTS_PER_CLASS**0.5) / count
            rows = rows.where(order < F.lit(min(int((2 * share - 1) * 2**63), 2**63 - 1))).orderBy(order).limit(TEXTS_PER_CLASS)
        parts.append(rows)
    return parts[0].union(parts[1])


def learn(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (id, text, toxic), at most TEXTS_PER_CLASS of either class.

    Without examples of both classes the model calls nothing toxic.
    """
    checkpoint_dir(labelled.sparkSession)
    sample = drawn(labelled).checkpoint()

    def distinct_words(toxic, texts):
        found = [set(words_of(t)) for t in texts]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return [toxic.take(pa.array(rows)), pa.array([w for f in found for w in f], pa.string())]

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(LETTERS**3, np.float32), -1.0, np.array([0.0, 0.0, -5.0]))
    used = (per_batch(sample.select("toxic", "text"), distinct_words, {"word": "string"})
            .where(F.length("word") <= WIDTH).groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))  # whole numbers add up alike in any order
            .select("word", (F.col("toxic") / sizes[1]).alias("toxic"), (F.col("clean") / sizes[0]).alias("clean"))
            .orderBy(F.abs(F.col("toxic") - F.col("clean")).desc(), "word").limit(WORDS).toArrow())
    words = used.column("word").to_pylist()
    toxic, clean = (used.column(c).to_numpy() for c in ("toxic", "clean"))

    telling = np.argsort(-(toxic - CLEAN_WEIGHT * clean), kind="stable")
    usable = [i for i in telling if len(words[i]) >= 3]
    landmarks = usable[:LANDMARKS * 3 // 4] + usable[-(LANDMARKS // 4):] if len(usable) > LANDMARKS else usable
    owner, codes, weights = subsequences([words[i] for i in landmarks])
    held, column = np.unique(codes, return_inverse=True)
    spread = np.zeros((len(landmarks), len(held)))
    spread[owner, column] = weights
    kernel = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 1000):
        owner, codes, weights = subsequences(words[start:start + 1000])
        column = np.searchsorted(held, codes).clip(max=len(held) - 1)
        met = held[column] == codes
        part = np.zeros((len(words[start:start + 1000]), len(held)))
        part[owner[met], column[met]] = weights[met]
        kernel[start:start + 1000] = part @ spread.T
    values, vectors = np.linalg.eigh(kernel[landmarks])
    whiten = vectors * (1 / np.sqrt(np.maximum(values, 1e-3)))  # Nystroem: features = kernel @ whiten
    # Square roots keep the few very frequent insults from outweighing all others.
    use = toxic + CLEAN_WEIGHT * clean
    theta, bias = fit_svm(kernel @ whiten, toxic / np.sqrt(use), CLEAN_WEIGHT * clean / np.sqrt(use))
    table = np.zeros(LETTERS**3, np.float32)
    table[held] = whiten @ theta @ spread
    model = ToxicityModel(table, bias, np.zeros(3))

    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(toxic, texts):
        scores = top_scores(texts, shared.value)
        return [toxic, pa.array(scores[:, 0]), pa.array(scores[:, 1])]

    seen = per_batch(sample.select("toxic", "text"), measure, {"first": "double", "second": "double"}).toArrow()
    scores = np.column_stack([seen.column(c).to_numpy() for c in ("first", "second")])
    labels = seen.column("toxic").to_numpy().astype(float)
    order = np.lexsort((labels, *scores.T))
    model.calibration = fit_logistic(scores[order], labels[order])
    return model


def fit_logistic(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and intercept by Newton's method, with a little ridge so that separable classes stay finite."""
    rows, theta = np.hstack([scores, np.ones((len(scores), 1))]), np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ theta, -30, 30)))
        slope = rows.T @ (chance - labels) + 0.1 * theta
        theta = theta - np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(3), slope)
    return theta


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, `score` (0 to 1) and `predicted` (1 from a score of 0.5) for each row.

    A null text counts as empty and is scored as a text without toxic words. Rows with repeated or null
    ids are scored each on their own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(ids, texts):
        found = calibrated(top_scores(texts, shared.value), shared.value.calibration)
        return [ids, pa.array(found), pa.array((found >= 0.5).astype(np.int32))]

    return per_batch(docs.select(id_col, text_col), score, {"score": "double", "predicted": "int"})


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents, except the fifth whose crc32(doc_id as text) divides by 5.

    The documents are drawn by their ids alone; only the texts of those at most 2 * TEXTS_PER_CLASS are read on.
    """
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    chosen = drawn(labels.where(learned & F.col("toxic").isNotNull()).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")))
    return learn(docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id").select("id", "text", "toxic"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold that was held out from learning marked."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = learn_from_labels(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
