"""Toxicity scores from a subsequence-kernel support vector machine.

Insults survive inflection, gaps and inserted characters, so words are
compared by a string kernel: two words are alike when they share letter
triples in order, and a triple counts less the more it is stretched.  The
kernel's feature space is approximated by Nystroem landmarks, words that the
training texts single out, and a linear support vector machine is trained in
it.

A text is a bag of words, and labels belong to texts.  A toxic text is one
with at least one toxic word, so training alternates: pick from every text the
word that looks most toxic, fit the machine on the picks, repeat.  A text's
score is that of its worst word, mapped to a probability.

As the kernel is a dot product, the trained machine folds into one weight per
letter triple, and scoring is a table lookup per letter of the whole text.

Words are separated by white space; case, digits and signs inside a word are
ignored, and single letters in a row are read as one word, so that letters
set apart are seen.  Defined results: an empty or NULL text, and a text
without words, gets the lowest score that the machine can give.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.columns import labelled_sample

#: Distances of the second and third letter of a triple from the first.
GAPS = tuple((a, b) for b in range(2, 6) for a in range(1, b))
#: Weight of each further letter that a triple spans.
DECAY = 0.6
LANDMARKS = 400
#: Most labelled texts of either label that the machine is trained on.
SAMPLE_TEXTS = 6000
ROUNDS = 5
#: What a misjudged word costs, against the width of the margin.
COST = 1.0
#: Letters of text handled at once.
CHUNK = 1 << 19

SPACED_LETTERS = re.compile(r"(?<!\S)[^\W\d_](?:[ .*_-]{1,3}[^\W\d_]){3,}(?!\S)")


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """A number from 2 to 63 per letter, 1 for white space, 0 for signs to skip."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 95 if 97 <= low <= 122 else 28 + low % 36
        elif letter.isspace():
            table[code] = 1
    return table


def letters_of(text: str) -> np.ndarray:
    """The text as symbols, with each word between two breaks (1)."""
    if " " in text:
        text = SPACED_LETTERS.sub(lambda m: re.sub(r"[\W_]", "", m[0]), text)
    symbols = _symbols()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    return symbols[symbols > 0]


def triples(symbols: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For each gap pattern its weight, the triples' codes, and whether they lie in one word.

    The break before a word counts as its first letter, that after it as its last.
    """
    breaks = np.cumsum(symbols == 1, dtype=np.int32)
    wide = symbols.astype(np.int32)
    for a, b in GAPS:
        n = max(0, len(wide) - b)
        codes = (wide[:n] << 12) + (wide[a:n + a] << 6) + wide[b:]
        within = breaks[b:] - (wide[b:] == 1) == breaks[:n]
        yield DECAY ** (b - 2), codes, within


#: Squared length of a feature vector by a word's number of letters and breaks, up to the longest triple.
SHORT = np.array([1e-9 + sum(DECAY ** (2 * b - 4) * max(n - b, 0) for _, b in GAPS) for n in range(8)])


def norms(lengths: np.ndarray) -> np.ndarray:
    """The length of a word's feature vector, from its number of letters and breaks."""
    return np.sqrt(SHORT[np.minimum(lengths, 7)] + np.maximum(lengths - 7, 0) * (SHORT[7] - SHORT[6]))


def word_scores(symbols: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The dot product of each word's unit feature vector with the weights per triple."""
    starts = np.flatnonzero(symbols == 1)
    total = np.zeros(len(symbols), np.float32)
    for weight, codes, within in triples(symbols):
        total[:len(codes)] += np.float32(weight) * weights[codes] * within
    lengths = np.diff(starts) + 1
    return np.where(lengths > 2, np.add.reduceat(total, starts)[:-1] / norms(lengths), -np.inf)


class ToxicityModel:
    """Weights per letter triple, and the line that maps a score to a probability."""

    def __init__(self, weights: np.ndarray, slope: float, offset: float, floor: float):
        self.weights, self.slope, self.offset, self.floor = weights.astype(np.float32), slope, offset, floor

    def worst(self, text: str) -> float:
        symbols = letters_of(text)
        worst, at = self.floor, 0
        while at < len(symbols) - 1:
            end = at + CHUNK
            if end < len(symbols):  # cut at a break, so that no word is split
                after = np.flatnonzero(symbols[end:] == 1)
                end += int(after[0])
            worst = max(worst, float(word_scores(symbols[at:end + 1], self.weights).max(initial=self.floor)))
            at = end
        return worst

    def probability(self, worst: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30))))

    def score(self, text: str) -> float:
        return self.probability(self.worst(text))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit feature vectors of words over letter triples, as sparse entries ``(word, triple, value)`` by word."""
    symbols = letters_of(" ".join(words))
    starts = np.flatnonzero(symbols == 1)
    word = np.cumsum(symbols == 1) - 1
    scale = 1 / norms(np.diff(starts) + 1)
    parts = [(word[:len(codes)][within], codes[within], weight * scale[word[:len(codes)][within]])
             for weight, codes, within in triples(symbols)]
    rows, codes, values = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(rows, kind="stable")
    return rows[order], codes[order], values[order]


def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` that share a row number; the numbers are in order."""
    out = np.zeros((size, values.shape[1]))
    if len(rows):
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        out[rows[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def altered(word: str) -> list[str]:
    """Spellings that people use to get a word past a filter: a letter put in, and a letter added."""
    middle = len(word) // 2
    return [word[:middle] + "x" + word[middle:], word + word[-1]]


def words_of(text: str) -> list[str]:
    """The distinct words of a text, letters only."""
    text = SPACED_LETTERS.sub(lambda m: re.sub(r"[\W_]", "", m[0]), text).lower()
    return sorted({w if w.isalpha() else re.sub(r"[\W\d_]+", "", w) for w in set(text.split())} - {""})


def support_vector_machine(rows: np.ndarray, signs: np.ndarray, cost: np.ndarray, passes: int = 15) -> np.ndarray:
    """Weights of a linear machine with hinge loss, by dual coordinate descent; the last column is the constant."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    squares = (rows * rows).sum(1)
    alpha, weights = np.zeros(len(rows)), np.zeros(rows.shape[1])
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            step = (1 - signs[i] * (rows[i] @ weights)) / squares[i]
            new = min(max(alpha[i] + step, 0.0), cost[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * signs[i] * rows[i]
                alpha[i] = new
    return weights


def fit(texts: list[str], toxic: list[int], landmarks: int = LANDMARKS, rounds: int = ROUNDS) -> ToxicityModel:
    """Train on a bounded list of labelled texts."""
    labels = np.array(toxic, bool)
    if labels.all() or not labels.any():
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
        return ToxicityModel(np.zeros(1 << 18), 0.0, float(np.log(share / (1 - share))), 0.0)
    bags = [words_of(t) for t in texts]
    seen = [Counter(w for bag, label in zip(bags, labels) if label == side for w in bag) for side in (False, True)]
    clean, bad = int((~labels).sum()), int(labels.sum())
    # How much likelier a word is in toxic texts, in standard deviations.
    telling = {}
    for word, n in seen[True].items():
        share = (n + seen[False][word]) / len(texts)
        telling[word] = (n / bad - seen[False][word] / clean) / np.sqrt(share * (1 - share + 1e-9) * (1 / bad + 1 / clean))
    marks = sorted(telling, key=lambda w: (-telling[w], w))[:landmarks * 3 // 4]
    common = sorted(seen[False], key=lambda w: (-seen[False][w], w))
    marks += [w for w in common if w not in set(marks)][:landmarks - len(marks)]

    row, code, value = features(marks)
    known, column = np.unique(code, return_inverse=True)  # triples that no landmark has count for nothing
    of_marks = np.zeros((len(marks), len(known)))
    np.add.at(of_marks, (row, column), value)
    spectrum, axes = np.linalg.eigh(of_marks @ of_marks.T)
    strong = spectrum > 1e-3
    basis = of_marks.T @ (axes[:, strong] / np.sqrt(spectrum[strong]))  # each axis as weights per triple

    every = [letters_of(" ".join(bag)) for bag in bags]
    model = np.zeros(1 << 18, np.float32)
    clean_picks: Counter = Counter()
    for turn in range(rounds):
        toxic_picks: Counter = Counter()
        for bag, symbols, label in zip(bags, every, labels):
            if not bag:
                continue
            scores = word_scores(symbols, model) if turn else np.array([telling.get(w, -9.0) for w in bag])
            if label:
                toxic_picks[bag[int(scores.argmax())]] += 1
            else:
                clean_picks.update(bag[i] for i in np.argsort(-scores, kind="stable")[:3])
        examples = Counter({(w, 1): float(n) for w, n in toxic_picks.items()})
        for word, n in toxic_picks.items():
            for other in altered(word) if n > 1 else ():
                if other not in seen[False]:
                    examples[other, 1] += n / 2
        examples.update({(w, -1): float(n) for w, n in clean_picks.items()})
        pairs = sorted(examples)
        row, code, value = features([w for w, _ in pairs])
        place = np.minimum(np.searchsorted(known, code), len(known) - 1)
        shared = known[place] == code
        row, place, value = row[shared], place[shared], value[shared]
        mapped = np.zeros((len(pairs), basis.shape[1]))
        for part in np.array_split(np.arange(len(row)), max(1, len(row) // 20_000)):
            mapped += summed(row[part], basis[place[part]] * value[part, None], len(pairs))
        count = np.array([examples[p] for p in pairs])
        sides = np.array([s for _, s in pairs])
        even = np.where(sides > 0, 1 / count[sides > 0].sum(), 1 / count[sides < 0].sum()) * len(pairs)
        weights = support_vector_machine(mapped, sides, COST * count * even)
        model = np.zeros(1 << 18, np.float32)
        model[known] = basis @ weights[:-1]

    worst = np.array([word_scores(s, model).max(initial=-9.0) if len(s) > 2 else -9.0 for s in every])
    floor = float(worst[worst > -9].min())
    worst = np.maximum(worst, floor)
    return ToxicityModel(model, *_sigmoid(worst, labels), floor)


def _sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, by Newton's method on standard scores."""
    middle, spread = float(scores.mean()), float(scores.std()) + 1e-9
    inputs = np.stack([(scores - middle) / spread, np.ones(len(scores))], 1)
    line = np.array([0.0, np.log(labels.mean() / (1 - labels.mean()))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        uphill = inputs.T @ (labels - p) - 1e-2 * line
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        line = line + np.linalg.solve(bend, uphill)
    slope = float(line[0]) / spread
    return slope, float(line[1]) - slope * middle


def train(docs: DataFrame, labels: DataFrame, toxic: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Train on about ``sample_texts`` different labelled texts at most, copies counting once.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label.  Toxic texts
    are the fewer, so each label gets up to half of the sample.
    """
    rows, counts = labelled_sample(docs.where(F.col("text").isNotNull()), labels, toxic, sample_texts // 2)
    limits = {y: min(1.0, sample_texts / 2 / n) for y, n in counts.items()}
    sample = sorted((r.text, r.label) for r in rows.collect())
    model = fit([t for t, _ in sample], [y for _, y in sample])
    # The sample may hold a larger share of one label: move the odds back to the table's.
    odds = limits[0] / limits[1] if len(limits) == 2 else 1.0
    return ToxicityModel(model.weights, model.slope, model.offset + float(np.log(odds)), model.floor)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())

    return F.arrow_udf(score, "double")(text)
