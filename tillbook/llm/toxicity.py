"""Toxicity scoring based on the log-likelihood ratio (margin) between toxic and non-toxic language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.kneser_ney import ClassModels, SmoothingConfig, fit_class_models
from tillbook.llm.runtime import Columns, add_text_features, stored, sanitize_text
from tillbook.operators.frames import with_columns, summarize

# Broadcast up to this many labels (12 bytes each); larger label sets use a shuffle join.
_MAX_BROADCAST_LABELS = 1 << 21

# Bin width, in nats per word, of the margin histogram used for calibration.
_MARGIN_STEP = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """The two class language models and the logistic calibration that maps their margin to a probability."""

    classes: ClassModels
    slope: float = 1.0
    intercept: float = 0.0


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ToxicityModel:
    """Train on the full ``text`` of each document that has a ``toxic`` label (1 or 0), joined on ``doc_id``.

    Null ids and null labels are ignored, and conflicting labels resolve to toxic. With no toxic examples,
    every text scores 0; with only toxic examples, every text containing a word scores 1.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = stored(
        summarize(valid_labels, ["doc_id"], label="max(int(boolean(toxic)))"),
        "toxicity-labels",
    )
    if valid_labels.count() <= _MAX_BROADCAST_LABELS:
        valid_labels = F.broadcast(valid_labels)
    train_df = stored(
        docs.select("doc_id", "text")
        .join(valid_labels, "doc_id")
        .select("label", sanitize_text()),
        "labelled",
    )
    class_models = fit_class_models(train_df, smoothing)

    scored = score_toxicity(train_df, ToxicityModel(class_models)).where("n_words > 0")
    binned = with_columns(
        scored,
        step=f"round((toxic_log_likelihood - ordinary_log_likelihood) / {_MARGIN_STEP})",
    )
    bins, bin_labels, counts = (
        np.array(sorted(binned.groupBy("step", "label").count().collect()))
        .reshape(-1, 3)
        .T
    )
    return ToxicityModel(
        class_models, *_fit_platt_scaling(bins * _MARGIN_STEP, bin_labels, counts)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``n_words`` and each class's per-word log-likelihood, using the full text.

    Null texts and texts with no alphabetic words score 0. Identical texts get identical scores. The new columns
    overwrite existing columns of the same name, and no shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        (ordinary_ll, toxic_ll), n_words = model_bc.value.classes.log_likelihoods(texts)
        scores = _sigmoid(
            model_bc.value.slope * (toxic_ll - ordinary_ll) + model_bc.value.intercept
        ) * (n_words > 0)
        return {
            "score": scores,
            "n_words": n_words,
            "toxic_log_likelihood": toxic_ll,
            "ordinary_log_likelihood": ordinary_ll,
        }

    schema = "score double, n_words long, toxic_log_likelihood double, ordinary_log_likelihood double"
    return add_text_features(docs, score_batch, schema, text_col)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing prevents divergence on separable classes."""
    n_toxic = counts[labels == 1].sum()
    n_ordinary = counts[labels == 0].sum()
    if not n_toxic or not n_ordinary:
        return 0.0, np.inf if n_toxic else -np.inf
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack([margins, np.ones_like(margins)])

    def log_loss(params: np.ndarray) -> float:
        logits = features @ params
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    params = np.array([0.0, np.log(n_toxic / n_ordinary)])
    for _ in range(50):
        probs = _sigmoid(features @ params)
        hessian = features.T @ (features * (counts * probs * (1 - probs))[:, None])
        newton_step = np.linalg.lstsq(
            hessian, features.T @ (counts * (targets - probs))
        )[0]
        params = min(
            (params + newton_step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return float(params[0]), float(params[1])
