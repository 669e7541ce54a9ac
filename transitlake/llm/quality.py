"""Text quality by attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it is bad.  So a
document is a bag of passages:

* Every passage of the whole text is encoded: how often one kind of character
  follows another, and how much of it repeats.
* A gated attention (a tanh layer times a sigmoid layer) weighs the passages,
  and the weighted mean of their encodings is classified.  Encoder, attention
  and classifier are learned together from the document labels alone.

Training uses a bounded sample: ``SAMPLE_TEXTS`` different texts of each label,
and of long ones ``SAMPLE_PASSAGES`` passages spread evenly.  Passages are
encoded on the executors; only the sample's encodings reach the driver.
Scoring uses all passages of all texts.

Defined results: NULL and empty texts have one empty passage.  Without examples
of both labels every text gets the share of good ones among different texts, with
one more of each label added.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.columns import labelled_sample

#: Different texts of each label, and passages of one text, that the model is fitted on.
SAMPLE_TEXTS = 3000
SAMPLE_PASSAGES = 32
#: Characters of a passage.
PASSAGE = 600
#: Widths of the learned encoding and of the attention, and passes over the sample.
ENCODED, ATTENTION, PASSES = 16, 8, 400

#: Kinds of characters; all beyond the table count as other letters.
LOWER, UPPER, LETTER, DIGIT, SPACE, NEWLINE, POINT, SYMBOL = range(8)
_BY_CATEGORY = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER, "Nd": DIGIT, "Zs": SPACE, "Po": POINT, "Pd": POINT, "Ps": POINT,
                "Pe": POINT, "Pi": POINT, "Pf": POINT}


def _kind(code: int) -> int:
    character = chr(code)
    if character in "\n\r":
        return NEWLINE
    if character in "\t ":
        return SPACE
    if character in "#$%&*@\\/+=<>^_`|~{}[]":
        return SYMBOL
    category = unicodedata.category(character)
    return _BY_CATEGORY.get(category, LETTER if category[0] in "LM" else SYMBOL)


KINDS = np.array([_kind(c) for c in range(0x3000)] + [LETTER], np.int64)
WIDTH = 64 + 3


def encode_passages(text: str) -> np.ndarray:
    """One row per passage: shares of the 64 successions of two kinds, and three measures of repetition and length."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    passages = max(1, -(-len(codes) // PASSAGE))
    if passages > 1 and len(codes) % PASSAGE < PASSAGE // 4 and len(codes) % PASSAGE:
        passages -= 1  # a short rest belongs to the passage before it
    place = np.minimum(np.arange(len(codes)) // PASSAGE, passages - 1)
    size = np.maximum(np.bincount(place, minlength=passages), 1)[:, None]
    kinds = KINDS[np.minimum(codes, len(KINDS) - 1)]
    successions = np.bincount(place[1:] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=passages * 64).reshape(passages, 64)
    repeats = []
    for length in (4, 8):
        grams = np.zeros(max(0, len(codes) - length + 1), np.int64)
        for i in range(length):
            grams = (grams * 1_000_003 + codes[i:i + len(grams)]) & ((1 << 40) - 1)
        of = place[:len(grams)]
        keys = np.sort((of << 40) | grams)
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        repeats.append(1 - np.bincount(keys[new] >> 40, minlength=passages) / np.maximum(np.bincount(of, minlength=passages), 1))
    return np.concatenate((np.sqrt(successions / size), np.stack((*repeats, np.log1p(size[:, 0]) / 7), 1)), 1).astype(np.float32)


class QualityModel(NamedTuple):
    """Weights of the encoder, the attention and the classifier, and the log odds to add."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]
    offset: float

    def score(self, text: str) -> float:
        passages = (encode_passages(text) - self.centre) / self.spread
        return float(_sigmoid(_forward(self.weights, passages, np.zeros(len(passages), int), 1)["logit"][0] + self.offset))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _sums(values: np.ndarray, bag: np.ndarray, bags: int) -> np.ndarray:
    """Sums per bag; the rows of a bag are neighbours and no bag is empty."""
    return np.add.reduceat(values, np.searchsorted(bag, np.arange(bags)), axis=0)


def _forward(w: dict[str, np.ndarray], x: np.ndarray, bag: np.ndarray, bags: int) -> dict[str, np.ndarray]:
    """The weighted representation of each bag and the logit of its label."""
    h = np.tanh(x @ w["encode"] + w["encode_0"])
    t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
    e = np.exp(np.clip((t * g) @ w["attend"], -30, 30))
    a = e / _sums(e, bag, bags)[bag]
    z = _sums(a[:, None] * h, bag, bags)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "logit": z @ w["classify"] + w["classify_0"][0]}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, bag: np.ndarray, good: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Derivatives of the weighted logistic loss."""
    f = _forward(w, x, bag, len(good))
    h, t, g, a, z = (f[k] for k in "htgaz")
    d_logit = (_sigmoid(f["logit"]) - good) * weight
    d_z = d_logit[:, None] * w["classify"]
    d_attention = a * ((h - z[bag]) * d_z[bag]).sum(1)
    d_t = d_attention[:, None] * w["attend"] * g * (1 - t * t)
    d_g = d_attention[:, None] * w["attend"] * t * g * (1 - g)
    d_h = (a[:, None] * d_z[bag] + d_t @ w["tanh"].T + d_g @ w["gate"].T) * (1 - h * h)
    return {"encode": x.T @ d_h, "encode_0": d_h.sum(0), "tanh": h.T @ d_t, "gate": h.T @ d_g, "attend": d_attention @ (t * g),
            "classify": d_logit @ z, "classify_0": d_logit.sum(keepdims=True)}


def fit(bags: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Learn all weights from encoded bags and their labels, both labels counting alike (Adam, whole batches)."""
    x = np.concatenate(bags).astype(np.float64)
    bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    centre, spread = x.mean(0), x.std(0) + 0.02
    x = (x - centre) / spread
    random = np.random.default_rng(0)
    shapes = {"encode": (WIDTH, ENCODED), "encode_0": (ENCODED,), "tanh": (ENCODED, ATTENTION), "gate": (ENCODED, ATTENTION),
              "attend": (ATTENTION,), "classify": (ENCODED,), "classify_0": (1,)}
    w = {k: random.normal(size=s) / np.sqrt(s[0]) * (not k.endswith("_0")) for k, s in shapes.items()}
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    weight = np.where(good == 1, 0.5 / (good == 1).sum(), 0.5 / (good == 0).sum())
    for turn in range(1, PASSES + 1):
        for k, d in _gradients(w, x, bag, good, weight).items():
            d = d + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * d
            second[k] = 0.99 * second[k] + 0.01 * d * d
            w[k] = w[k] - 0.02 * first[k] / (1 - 0.9 ** turn) / (np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-8)
    return QualityModel(centre, spread, w, 0.0)


def train(docs: DataFrame, labels: DataFrame, quality: str = "quality", sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Train on about ``sample_texts`` different texts of each label at most (1 is good, 0 is not; others are ignored).

    ``docs`` has doc_id and text, ``labels`` doc_id and the label.
    """
    sample, counts = labelled_sample(docs, labels, quality, sample_texts)

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            encoded = []
            for t in texts.to_pylist():
                rows = encode_passages(t)
                if len(rows) > SAMPLE_PASSAGES:
                    rows = rows[np.linspace(0, len(rows) - 1, SAMPLE_PASSAGES).astype(int)]
                encoded.append(rows.tobytes())
            yield pa.array(encoded, pa.binary())

    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if len(counts) < 2:
        silent = {"encode": np.zeros((WIDTH, 1)), "encode_0": np.zeros(1), "tanh": np.zeros((1, 1)), "gate": np.zeros((1, 1)),
                  "attend": np.zeros(1), "classify": np.zeros(1), "classify_0": np.zeros(1)}
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), silent, float(np.log(share / (1 - share))))
    encoded = sample.select("label", F.arrow_udf(encode, "binary")("text").alias("passages"))
    bags = sorted((r.label, bytes(r.passages)) for r in encoded.collect())
    model = fit([np.frombuffer(b, np.float32).reshape(-1, WIDTH) for _, b in bags], np.array([y for y, _ in bags]))
    # Both labels counted alike in training: move the odds to those of the table.
    return model._replace(offset=float(np.log(share / (1 - share))))


def quality(text: Column, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is good."""
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())

    return F.arrow_udf(score, "double")(text)
