"""Quality scores learned from trusted positives and unlabelled text.

Nobody has to label bad text. With the share of good documents (the class prior) known,
the risk of a classifier can be written in terms of good and unlabelled documents alone:

    prior * E_good[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_good[loss(-)])

The second term estimates the risk on bad documents. It can't be negative in truth, so when
an overfitted model drives it below zero, the step is reversed instead of rewarded.
The clipped risk ranks well but leaves scores too mild, so a last step fits two numbers,
slope and offset, that turn the model's margin into a probability on audited labels.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.columns import text_or_empty

LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")
#: Byte classes whose shares of the text are features.
CLASSES = (
    bytes(LETTERS),
    bytes(range(65, 91)),
    b"0123456789",
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)


def style_features(text: str) -> list[float]:
    """Shares of byte classes, word lengths, and how often words and lines repeat, over the whole text."""
    raw = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(len(raw), 1)
    words, lines = raw.split(), raw.split(b"\n")
    n = max(len(words), 1)
    distinct = len(set(words))
    return [
        *(float(counts[list(c)].sum()) / size for c in CLASSES),
        np.log1p(len(raw)),
        len(raw) / n,
        distinct / n,
        distinct / n**0.7,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(map(bytes.isalpha, words)) / n,
        len(set(lines)) / len(lines),
        len(lines) / n,
    ]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class QualityModel:
    """An additive model: each feature's bin adds its weight, and the sum gives the score."""

    edges: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def design(self, features: np.ndarray) -> np.ndarray:
        bins = self.edges.shape[1] + 1
        columns = [np.searchsorted(e, f) + i * bins for i, (e, f) in enumerate(zip(self.edges, features.T, strict=True))]
        return np.stack([*columns, np.full(len(features), self.edges.shape[0] * bins)], axis=1)

    def margin(self, features: np.ndarray) -> np.ndarray:
        return self.weights[self.design(features)].sum(axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margin(features) + self.offset)


def fit_nnpu(good: np.ndarray, unlabelled: np.ndarray, prior: float, bins: int = 12, steps: int = 400, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative risk with logistic loss by full-batch Adam."""
    both = np.concatenate([good, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    model = QualityModel(edges, np.zeros(edges.shape[0] * bins + 1))
    x_good, x_rest = model.design(good), model.design(unlabelled)

    def gradient(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.bincount(x.ravel(), np.repeat(slope / len(x), x.shape[1]), len(model.weights))

    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        p_good, p_rest = (_sigmoid(model.weights[x].sum(axis=1)) for x in (x_good, x_rest))
        bad_risk = -np.log(1 - p_rest + 1e-12).mean() + prior * np.log(1 - p_good + 1e-12).mean()
        bad = gradient(x_rest, p_rest) - prior * gradient(x_good, p_good)
        g = prior * gradient(x_good, p_good - 1) + bad if bad_risk >= 0 else -bad
        g += 1e-4 * model.weights
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        model.weights[:] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def calibrate(model: QualityModel, features: np.ndarray, is_good: np.ndarray, steps: int = 50) -> QualityModel:
    """Fit slope and offset by Newton steps, with targets kept off 0 and 1 so that separable labels stay finite."""
    n_good, n_bad = int(is_good.sum()), int((~is_good).sum())
    if not n_good or not n_bad:
        return model
    target = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.stack([model.margin(features), np.ones(len(features))], axis=1)
    fit = np.array([0.0, np.log((n_good + 1) / (n_bad + 1))])

    def loss(at: np.ndarray) -> float:
        z = x @ at
        return float((np.logaddexp(0, z) - target * z).sum())

    for _ in range(steps):
        p = _sigmoid(x @ fit)
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target))
        while loss(fit - step) > loss(fit) and np.abs(step).max() > 1e-9:
            step = step / 2
        fit = fit - step
    return replace(model, slope=float(fit[0]), offset=float(fit[1]))


def is_held_out(id_col: Column, folds: int = 5) -> Column:
    """One id in ``folds``, by checksum, takes no part in learning."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))), F.lit(folds)) == 0


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([style_features(t) for t in texts], np.float64).reshape(len(texts), -1)


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 20_000
) -> QualityModel:
    """Fit on at most about ``max_rows`` labelled rows and as many unlabelled documents.

    Both are drawn by a hash of the id from the learning folds. The class prior is the share
    of positives among all labels of those folds. Without a labelled positive, or without
    documents, every document scores by the prior alone.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(F.col(id_col)))
    found = known.agg(F.count("*").alias("n"), F.sum(F.col(label_col).cast("long")).alias("good")).first()
    rows = docs.count()
    prior = min(max((found["good"] or 0) / found["n"], 0.01), 0.99) if found["n"] else 0.5

    def drawn(total: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("draw"), id_col), F.lit(1_000_000)) < int(1_000_000 * min(1, max_rows / max(total, 1)))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features(texts)))

    audited = known.where(drawn(found["n"])).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
    learning = docs.where(~is_held_out(F.col(id_col))).select(F.col(id_col), F.col(text_col).alias("_text"), drawn(rows).alias("_rest"))
    marked = learning.join(F.broadcast(audited), F.col(id_col) == F.col("_id"), "left")
    marked = marked.where(F.col("_label").isNotNull() | F.col("_rest")).select(
        F.coalesce(F.col("_label").cast("int"), F.lit(-1)).alias("label"),
        F.col("_rest").alias("rest"),
        features(text_or_empty(F.col("_text"))).alias("f"),
    )
    learned = marked.toPandas()
    label, rest = learned["label"].to_numpy(), learned["rest"].to_numpy(bool)
    if not (label == 1).any() or not rest.any():
        width = len(style_features(""))
        return QualityModel(np.zeros((width, 1)), np.zeros(2 * width + 1), offset=float(np.log(prior / (1 - prior))))
    x = np.array(learned["f"].tolist(), np.float64)
    return calibrate(fit_nnpu(x[label == 1], x[rest], prior), x[label >= 0], label[label >= 0] == 1)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The estimated probability that the text is good. NULL counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_features(texts)))

    return score(text_or_empty(text))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Each document's score, whether it was held out from learning, and the decision at ``threshold``."""
    scored = docs.select("doc_id", quality_score(F.col("text"), train_quality(docs, labels)).alias("score"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, all columns as they were, repeated rows as often as they come.

    A NULL text is judged like an empty one. An empty table stays empty; without labels every
    document scores 0.5.
    """
    return docs.where(quality_score(F.col(text_col), train_quality(docs, labels)) >= threshold)
