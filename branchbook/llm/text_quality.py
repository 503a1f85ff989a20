"""A quality classifier that finds the bad passage in a long text.

A label says whether a document is good, not which of its passages made it bad.
So each document is a bag of passages.  Every passage is encoded from its characters,
the shape of its words, and how far its words are typical of good or bad documents.
Gated attention learns from the document labels which passages matter, and the
document is scored on the attention-weighted encoding.  Long texts are scored on all
their passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.tables import read_table
from branchbook.llm.text_arrays import LOWERED_VALUES, RangeHasher, as_bytes, word_bounds

PASSAGE_WORDS = 64
#: Characters counted one by one; others are counted as lower case, upper case, digits, line ends, blanks, beyond ASCII or rest.
MARKS = ".,;:!?*%&$#|-/\\\"'()[]{}<>=+_@~^`"
_KINDS = len(MARKS) + 7


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _KINDS - 1)
    for k, mark in enumerate(MARKS):
        kinds[ord(mark)] = k
    groups = (range(97, 123), range(65, 91), range(48, 58), (10, 11, 12, 13), (9, 32), range(128, 256))
    for k, group in enumerate(groups):
        kinds[list(group)] = len(MARKS) + k
    return kinds


_BYTE_KINDS = _byte_kinds()
_IS_MARK = np.isin(np.arange(256), [ord(c) for c in MARKS])
SHAPES = _KINDS + 7
FEATURES = SHAPES + 2
VOCABULARY = 2**16  # words are told by this many hash values
FOLDS = 5


def passage_shapes(text: bytes | str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage of ``PASSAGE_WORDS`` words, and the hash value of each word.

    A text without words is one passage of zeros.
    """
    data = as_bytes(text)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros((1, SHAPES), np.float32), np.zeros(0, np.uint16)
    first = np.arange(0, len(starts), PASSAGE_WORDS)
    words = np.diff(np.append(first, len(starts)))
    bounds = np.append(starts[first], len(data))
    passage = np.repeat(np.arange(len(first)), np.diff(bounds))
    kinds = np.bincount(passage * _KINDS + _BYTE_KINDS[data[bounds[0] :]], minlength=len(first) * _KINDS)
    kinds = kinds.reshape(len(first), _KINDS) / np.diff(bounds)[:, None]

    codes = RangeHasher(data, LOWERED_VALUES).ranges(starts, ends)
    of_word = np.repeat(np.arange(len(first)), words)
    own = np.sort((codes & ~np.uint64(0xFFFFF)) ^ of_word.astype(np.uint64))
    fresh = own[np.append(True, own[1:] != own[:-1])] & np.uint64(0xFFFFF)
    fresh = np.bincount(fresh.astype(np.int64), minlength=len(first))
    marks = np.append(0, np.cumsum(_IS_MARK[data]))
    marks, length = marks[ends] - marks[starts], ends - starts
    again = np.append(False, codes[1:] == codes[:-1])
    each = [again, marks > 0, marks >= 2, marks == length, length / 10]
    means = [np.add.reduceat(x.astype(np.float32), first) / words for x in each]
    shapes = np.column_stack([kinds, *means, fresh / words, np.log1p(words)]).astype(np.float32)
    return shapes, (codes >> np.uint64(48)).astype(np.uint16)


def with_leanings(shapes: np.ndarray, words: np.ndarray, leanings: np.ndarray) -> np.ndarray:
    """All features of a text's passages: ``shapes``, and the mean leaning of the words and of those towards bad."""
    if not len(words):
        return np.column_stack([shapes, np.zeros((len(shapes), 2), np.float32)])
    first = np.arange(0, len(words), PASSAGE_WORDS)
    own = leanings[words]
    count = np.diff(np.append(first, len(words)))
    means = [np.add.reduceat(x, first) / count for x in (own, np.minimum(own, 0))]
    return np.column_stack([shapes, *means]).astype(np.float32)


def word_leanings(documents: list[np.ndarray], labels: np.ndarray, weight: float = 2.0) -> np.ndarray:
    """For each hash value, how much likelier a document with such a word is good, as a difference of log odds.

    Words in few documents are drawn towards 0, as if ``weight`` average documents had them too.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    seen, good = np.zeros(VOCABULARY), np.zeros(VOCABULARY)
    for words, label in zip(documents, labels, strict=True):
        own = np.unique(words)
        seen[own] += 1
        good[own] += label
    likely = (good + weight * share) / (seen + weight)
    return (np.log(likely / (1 - likely)) - np.log(share / (1 - share))).astype(np.float32)


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, features: int, hidden: int = 24, gates: int = 12, seed: int = 3):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (features, hidden), "see": (hidden, gates), "gate": (hidden, gates), "weigh": (gates,), "score": (hidden,)}
        self.weights = {k: draw.normal(0, 1 / np.sqrt(shape[0]), shape) for k, shape in shapes.items()}
        self.weights |= {"encode_bias": np.zeros(hidden), "score_bias": np.zeros(1)}
        self.centre, self.scale = np.zeros(features), np.ones(features)
        self.leanings = np.zeros(VOCABULARY, np.float32)

    def _forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        count = np.diff(np.append(first, len(passages)))
        x = np.clip((passages - self.centre) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        seen, gate = np.tanh(h @ w["see"]), 1 / (1 + np.exp(-h @ w["gate"]))
        pull = (seen * gate) @ w["weigh"]
        pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, first), count))
        attention = pull / np.repeat(np.add.reduceat(pull, first), count)
        z = np.add.reduceat(attention[:, None] * h, first)
        score = 1 / (1 + np.exp(-(z @ w["score"] + w["score_bias"])))
        return {"x": x, "h": h, "seen": seen, "gate": gate, "attention": attention, "z": z, "score": score, "count": count}

    def scores(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A score for each document; ``first`` holds the place of its first passage."""
        return self._forward(passages, first)["score"]

    def fit(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.02) -> None:
        """Least log loss by Adam over all documents at once."""
        self.centre, self.scale = passages.mean(axis=0), passages.std(axis=0) + 1e-3
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, slope in self._slopes(passages, first, labels).items():
                mean, square = moments[k]
                slope = slope + 1e-4 * self.weights[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                self.weights[k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _slopes(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, v = self.weights, self._forward(passages, first)
        h, seen, gate, attention, count = (v[k] for k in ("h", "seen", "gate", "attention", "count"))
        miss = (v["score"] - labels) / len(labels)
        to_z = np.repeat(miss, count)[:, None] * w["score"]
        gain = (h * to_z).sum(axis=1)
        pull = attention * (gain - np.repeat(np.add.reduceat(attention * gain, first), count))
        to_seen = pull[:, None] * w["weigh"] * gate * (1 - seen**2)
        to_gate = pull[:, None] * w["weigh"] * seen * gate * (1 - gate)
        to_h = attention[:, None] * to_z + to_seen @ w["see"].T + to_gate @ w["gate"].T
        to_h *= 1 - h**2
        return {
            "encode": v["x"].T @ to_h, "encode_bias": to_h.sum(axis=0), "see": h.T @ to_seen, "gate": h.T @ to_gate,
            "weigh": (seen * gate).T @ pull, "score": v["z"].T @ miss, "score_bias": miss.sum(keepdims=True),
        }


def is_held_out(id_column: str | Column) -> Column:
    """A fifth of all documents, by their id, never used for fitting."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def fitted_model(
    documents: DataFrame,
    labels: DataFrame,
    most_documents: int = 3000,
    most_passages: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AttentionModel:
    """A model fitted on labelled documents outside the held-out fifth.

    At most ``most_documents`` labels are used, chosen by a hash of the id, and of
    those the documents of at most ``most_passages`` passages; only their passages'
    features and hashed words reach the driver, 220 MB at most.  A document's words are
    weighed by labels of other documents only, so that the model sees in fitting what it
    will see in unknown texts.  Null ids and labels are passed over.  Without any
    usable label every document scores 0.5.
    """
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~is_held_out(id_column))
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label").limit(most_documents)
    )

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [passage_shapes(text) for text in frame["text"]]
            short = np.array([len(shapes) <= most_passages for shapes, _ in rows], bool)
            yield pd.DataFrame({
                "id": frame["id"], "label": frame["label"],
                "shapes": [shapes.tobytes() for shapes, _ in rows], "words": [words.tobytes() for _, words in rows],
            })[short]

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    sample = texts.join(chosen, "id").mapInPandas(features, "id long, label int, shapes binary, words binary").toPandas()
    model = AttentionModel(FEATURES)
    if not len(sample):
        model.weights["score"][:] = 0
        return model
    sample = sample.sort_values(["id", "label", "words"], kind="stable")
    labels = sample["label"].to_numpy(float)
    shapes = [np.frombuffer(x, np.float32).reshape(-1, SHAPES) for x in sample["shapes"]]
    words = [np.frombuffer(x, np.uint16) for x in sample["words"]]
    # Copies of a text share a fold, or they would give each other's label away.
    fold = np.array([len(x) and int(x.astype(np.int64).sum() % FOLDS) for x in words])
    bags: list[np.ndarray] = [None] * len(words)
    for k in range(FOLDS):
        others = np.flatnonzero(fold != k)
        leanings = word_leanings([words[n] for n in others], labels[others])
        for n in np.flatnonzero(fold == k):
            bags[n] = with_leanings(shapes[n], words[n], leanings)
    first = np.cumsum([0, *map(len, bags)])[:-1]
    model.fit(np.concatenate(bags).astype(float), first, labels)
    model.leanings = word_leanings(words, labels)
    return model


def text_score(model: AttentionModel):
    """A column function that scores whole texts from 0 to 1; null and empty ones too."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            bags = [with_leanings(*passage_shapes(text), model.leanings) for text in texts]
            first = np.cumsum([0, *map(len, bags)])[:-1]
            yield pd.Series(model.scores(np.concatenate(bags), first) if bags else np.zeros(0))

    return lambda text_column: score(F.col(text_column).cast("binary"))


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3, text_column: str = "text", **settings) -> DataFrame:
    """The documents that score at least ``least``, with their own columns."""
    score = text_score(fitted_model(documents, labels, text_column=text_column, **settings))
    return documents.where(score(text_column) >= least)


def run_text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, and whether the model may have seen its label."""
    documents = read_table(spark, source_dir, "documents")
    score = text_score(fitted_model(documents, read_table(spark, source_dir, "labels")))
    return documents.select(
        "doc_id", F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
