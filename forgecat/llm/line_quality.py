"""Document quality from a conditional random field over lines."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a model is fitted on at most.
FIT_DOCUMENTS = 4000
#: Lines of one of them that go into the fit at most.
FIT_LINES = 200


def _kinds() -> np.ndarray:
    """Class of each byte: 0 lower case and other letters, 1 upper case,
    2 digit, 3 space, 4 sentence marks, 5 other marks."""
    kind = np.full(256, 5, np.uint8)
    kind[97:123] = kind[128:] = 0
    kind[65:91] = 1
    kind[48:58] = 2
    kind[[9, 10, 11, 12, 13, 32]] = 3
    kind[[ord(c) for c in ".,;:'\"-?()"]] = 4
    return kind


KINDS = _kinds()
FEATURES = 12


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line that is not blank, and the lines' lengths in
    bytes. A line also gets its neighbours' features and whether it occurs
    before in the text. A text without such lines counts as one empty line."""
    lines = [line for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n") if line.strip()] or [b""]
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    own, seen = np.zeros((len(lines), FEATURES)), set()
    joined = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    kinds = KINDS[joined]
    size = np.maximum(lengths, 1)
    for k in range(1, 6):
        own[:, k - 1] = np.add.reduceat(kinds == k, starts, dtype=np.int64) / size
    for i, line in enumerate(lines):
        words = line.split()
        n = len(words)
        own[i, 5] = 1 - len(set(words)) / n if n else 0
        own[i, 6] = sum(map(bytes.__eq__, words, words[1:])) / n if n else 0
        own[i, 7] = line in seen
        own[i, 8] = min(len(line) / max(n, 1), 40) / 10
        seen.add(line)
    own[:, 9] = np.log1p(lengths) / 5
    own[:, 10] = own[:, 4] > 0.06
    own[:, 11] = own[:, 0] > 0.3
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[0], after[-1] = 0, 0
    return np.hstack([np.ones((len(lines), 1)), own, before, after]), lengths


def marginals(energy: list[float], stay: float) -> list[float]:
    """P(good) of every line of a chain, by forward-backward.

    ``energy`` is a line's log-odds for good on its own, ``stay`` what two
    equal neighbours add. Messages are log-odds too: between two states one
    number is all that a message can say."""
    weight = math.exp(stay)
    log, exp = math.log, math.exp

    def passed(chain: list[float]) -> list[float]:
        message, out = 0.0, []
        for e in chain:
            out.append(message)
            odds = exp(max(-40.0, min(40.0, message + e)))
            message = log((odds * weight + 1) / (odds + weight))
        return out

    ahead, back = passed(energy), passed(energy[::-1])[::-1]
    return [1 / (1 + exp(-max(-40.0, min(40.0, e + a + b)))) for e, a, b in zip(energy, ahead, back)]


@dataclass(frozen=True)
class LineModel:
    """``weights`` of a line's features, ``stay`` for equal neighbours, and
    the logistic map from a document's share of good text to its score."""

    weights: np.ndarray
    stay: float
    slope: float = 1.0
    offset: float = 0.0

    def good_share(self, features: np.ndarray, lengths: np.ndarray) -> float:
        good = np.array(marginals((features @ self.weights).tolist(), self.stay))
        return float(good @ (lengths + 1) / (lengths + 1).sum())

    def score(self, text: str | None) -> float:
        share = self.good_share(*line_features(text))
        return 1 / (1 + math.exp(-(self.slope * share + self.offset)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (weight * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _chain_gradient(energy: np.ndarray, link: np.ndarray, good: np.ndarray, stay: float) -> tuple[np.ndarray, float]:
    """Gradient of the chains' log-likelihood by their energies and ``stay``.
    Rows are chains; ``link`` tells whether a line has a next one."""
    n, width = energy.shape
    ahead, back = np.zeros((n, width)), np.zeros((n, width))
    message = lambda x, s: np.logaddexp(x + s, 0) - np.logaddexp(x, s)
    for t in range(1, width):
        ahead[:, t] = message(ahead[:, t - 1] + energy[:, t - 1], stay * link[:, t - 1])
    for t in range(width - 2, -1, -1):
        back[:, t] = message(back[:, t + 1] + energy[:, t + 1], stay * link[:, t])
    p = 1 / (1 + np.exp(-np.clip(energy + ahead + back, -60, 60)))
    a, b = (ahead + energy)[:, :-1], (back + energy)[:, 1:]
    equal = np.logaddexp(stay, a + b + stay)
    expected = np.exp(equal - np.logaddexp(equal, np.logaddexp(a, b)))
    return good - p, float(((good[:, 1:] == good[:, :-1]) - expected)[link[:, :-1]].sum())


def fit_chains(chains: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 60) -> LineModel:
    """Fit a model to documents given as features, line lengths and label.

    Lines have no labels of their own. A regression on the documents' labels
    first tells which lines of bad documents look like those of good ones;
    these count as good from then on. The field is then fitted to the chains
    of line labels by gradient steps, and the map to scores to the documents'
    labels. If only one label occurs, the score is that label for all."""
    labels = np.array([y for _, _, y in chains], float)
    width = 1 + 3 * FEATURES
    if len(chains) == 0 or labels.min() == labels.max():
        sure = 0.0 if len(chains) == 0 else 4.0 * (2 * labels[0] - 1)
        return LineModel(np.zeros(width), 0.0, 0.0, sure)
    x = np.concatenate([f for f, _, _ in chains]).astype(float)
    counts = np.array([len(n) for _, n, _ in chains])
    y = np.repeat(labels, counts)
    share = np.repeat(1 / counts, counts) * np.where(y == 1, 1, (labels == 1).sum() / (labels == 0).sum())
    w = _logistic(x, y, share, 1.0)
    good = np.where((y == 0) & (x @ w > 0), 1.0, y)

    rows, places = np.repeat(np.arange(len(chains)), counts), np.concatenate([np.arange(n) for n in counts])
    grid = (len(chains), counts.max())
    link, truth, energy = np.zeros(grid, bool), np.zeros(grid), np.zeros(grid)
    link[rows, places] = places < counts[rows] - 1
    truth[rows, places] = good
    params = np.append(w, 0.5)
    m, v = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        energy[rows, places] = x @ params[:-1]
        by_energy, by_stay = _chain_gradient(energy, link, truth, params[-1])
        g = np.append(x.T @ by_energy[rows, places] - params[:-1], by_stay - params[-1]) / len(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        params = params + 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        params[-1] = min(max(params[-1], 0), 4)
    model = LineModel(params[:-1], float(params[-1]))
    shares = np.array([[1, model.good_share(f, n)] for f, n, _ in chains])
    offset, slope = _logistic(shares, labels, np.ones(len(chains)), 0.01)
    return LineModel(model.weights, model.stay, float(slope), float(offset))


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS,
                   lines: int = FIT_LINES) -> LineModel:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1, others ignored).

    The fit uses at most ``documents`` labelled documents, those first in the
    order of a hash of ``doc_id``, and of a longer one a run of ``lines``
    lines; their features come to the driver, never their texts."""
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .select("doc_id", F.col("quality").alias("_label"), F.xxhash64("doc_id", F.lit(3)).alias("_order"))
              .orderBy("_order", "doc_id").limit(documents))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, label, order in zip(batch["text"], batch["_label"], batch["_order"]):
                x, n = line_features(text)
                start = int(order) % (len(n) - lines + 1) if len(n) > lines else 0
                out.append((x[start:start + lines].astype("<f4").tobytes(), n[start:start + lines].tobytes(), label, order))
            yield pd.DataFrame(out, columns=["x", "n", "label", "place"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").drop("doc_id")
            .mapInPandas(features, "x binary, n binary, label int, place long").collect())
    return fit_chains([(np.frombuffer(r.x, "<f4").reshape(-1, 1 + 3 * FEATURES), np.frombuffer(r.n, np.int64), r.label)
                       for r in sorted(rows, key=lambda r: (r.place, r.x))])


def quality_score(text: Column, model: LineModel) -> Column:
    """Quality from 0 to 1 of every text, from all of its lines.

    A line is good with the marginal probability that the field gives it; the
    share of good text is their mean by line length. Null, empty and blank
    texts score as one empty line."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(text) for text in batch], dtype=float)

    return score(text)
