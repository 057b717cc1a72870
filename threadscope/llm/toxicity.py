"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters the network as the sum of a
hashed word embedding and the embeddings of its runs of four characters; two gated recurrent
layers read the window in both directions, attention weighs their states, and a document gets
the score of its most toxic window. The network is trained with numpy on the driver from a
bounded sample of labelled documents; scoring runs in the tasks that hold the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.tables import fold, sample_texts_per_class, table

WORD_CELLS, CHAR_CELLS = 1 << 14, 1 << 13
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def window_starts(words: int, width: int, stride: int) -> np.ndarray:
    """Starts of overlapping windows that cover all words; none for an empty text."""
    return np.arange(0, max(words - (width - stride), 1), stride) if words else np.zeros(0, int)


def word_inputs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word cell of each word, the cells of all words' four-byte runs in a row, and where each word's begin.

    Runs may reach over a word's ends into the spaces around it, never into another word.
    """
    data = np.frombuffer(f" {'   '.join(words)}   ".encode(), np.uint8).astype(np.uint32)
    runs = ((data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]) * np.uint32(0x9E3779B1)) >> np.uint32(19)
    sizes = np.array([len(w.encode()) for w in words]) + 3
    return np.array([crc32(w.encode()) % WORD_CELLS for w in words]), runs[:sizes.sum()].astype(np.int64), np.cumsum(sizes) - sizes


def _summed(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that go to each of `size` places."""
    return np.stack([np.bincount(at, column, size) for column in rows.T], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Weights of the network in `p`; all methods take windows as rows of word numbers and a mask."""

    def __init__(self, size: int = 12, hidden: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.hidden = hidden
        self.p = {"word": np.zeros((WORD_CELLS, size), np.float32), "char": np.zeros((CHAR_CELLS, size), np.float32),
                  "attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"{side}x": draw(size, 3 * hidden), f"{side}h": draw(hidden, 3 * hidden),
                       f"{side}c": np.zeros(3 * hidden, np.float32)}
        self.slope, self.shift = 1.0, 0.0

    def embed(self, inputs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        cells, runs, begins = inputs
        sizes = np.diff(np.append(begins, len(runs)))
        return self.p["word"][cells] + np.add.reduceat(self.p["char"][runs], begins) / np.sqrt(sizes)[:, None]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, forwards then backwards."""
        return np.hstack([vectors @ self.p["fx"] + self.p["fc"], vectors @ self.p["bx"] + self.p["bc"]])

    def _read(self, side: str, gates: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States (time, window, hidden); gates: (time, window, 3 * hidden) in reading order."""
        h, u, n = np.zeros((gates.shape[1], self.hidden), np.float32), self.p[f"{side}h"], self.hidden
        states, steps = np.empty((*gates.shape[:2], n), np.float32), []
        for t, x in enumerate(gates):
            a = h @ u
            zr = _sigmoid(x[:, :2 * n] + a[:, :2 * n])
            z, r = zr[:, :n], zr[:, n:]
            new = np.tanh(x[:, 2 * n:] + r * a[:, 2 * n:])
            m = mask[t][:, None]
            if keep:
                steps.append((h, z, r, new, a[:, 2 * n:], m))
            h = h + m * (1 - z) * (new - h)
            states[t] = h
        return states, steps

    def forward(self, gates: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logit of each window; gates: (window, time, 6 * hidden), mask: (window, time)."""
        gates, m, n = gates.transpose(1, 0, 2), mask.T.astype(np.float32), 3 * self.hidden
        ahead, steps_f = self._read("f", gates[:, :, :n], m, keep)
        back, steps_b = self._read("b", gates[::-1, :, n:], m[::-1], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        weigh = np.where(m > 0, states @ self.p["attend"], -1e9)
        weigh = np.exp(weigh - weigh.max(axis=0))
        weigh /= weigh.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", weigh, states)
        return pooled @ self.p["out"] + self.p["bias"], (states, weigh, pooled, steps_f, steps_b)

    def gradients(self, inputs, numbers: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of windows; numbers: positions in `inputs` of each window's words."""
        vectors, n = self.embed(inputs), self.hidden
        logit, (states, weigh, pooled, steps_f, steps_b) = self.forward(self.project(vectors)[numbers], mask, True)
        d = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * self.p["out"]
        d_weigh = np.einsum("twh,wh->tw", states, d_pooled)
        d_score = weigh * (d_weigh - (weigh * d_weigh).sum(axis=0))
        g["attend"] = np.einsum("tw,twh->h", d_score, states)
        d_states = weigh[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        d_vectors = np.zeros_like(vectors)
        for side, steps, d_out, order in (("f", steps_f, d_states[:, :, :n], numbers.T),
                                          ("b", steps_b, d_states[::-1, :, n:], numbers.T[::-1])):
            u, d_h = self.p[f"{side}h"], np.zeros((len(labels), n), np.float32)
            d_u, d_gates = np.zeros_like(u), np.empty((len(steps), len(labels), 3 * n), np.float32)
            for t in range(len(steps) - 1, -1, -1):
                h, z, r, new, a, m = steps[t]
                d_h = d_h + d_out[t]
                d_new = d_h * m * (1 - z) * (1 - new * new)
                d_z = -d_h * m * (new - h) * z * (1 - z)
                d_r = d_new * a * r * (1 - r)
                d_gates[t] = np.hstack([d_z, d_r, d_new])
                d_a = np.hstack([d_z, d_r, d_new * r])
                d_u += h.T @ d_a
                d_h = d_h * (1 - m * (1 - z)) + d_a @ u.T
            by_word = _summed(d_gates.reshape(-1, 3 * n), order.ravel(), len(vectors))
            g |= {f"{side}h": d_u, f"{side}x": vectors.T @ by_word, f"{side}c": by_word.sum(axis=0)}
            d_vectors += by_word @ self.p[f"{side}x"].T
        cells, runs, begins = inputs
        sizes = np.diff(np.append(begins, len(runs)))
        g["word"] = _summed(d_vectors, cells, WORD_CELLS)
        g["char"] = _summed(np.repeat(d_vectors / np.sqrt(sizes)[:, None], sizes, axis=0), runs, CHAR_CELLS)
        return g


def _learn(net: Network, words: list[str], numbers: np.ndarray, mask: np.ndarray, labels: np.ndarray,
           steps: int, batch: int, rate: float, rng: np.random.Generator) -> None:
    """Adam on batches that hold both labels in equal parts."""
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    sides = [np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)]
    for step in range(1, steps + 1):
        some = np.concatenate([rng.choice(side, batch // 2) for side in sides])
        used, places = np.unique(numbers[some], return_inverse=True)
        grads = net.gradients(word_inputs([words[i] for i in used]), places.reshape(len(some), -1), mask[some], labels[some])
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)


def _odds(feature: np.ndarray, doc: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Log odds of each feature in toxic against clean documents, from -3 to 3, each document counted once."""
    held = np.unique(feature.astype(np.int64) * len(toxic) + doc)
    feature, is_toxic = held // len(toxic), toxic[held % len(toxic)] == 1
    share = [(np.bincount(feature[is_toxic == side], minlength=size) + 1) / ((toxic == side).sum() + 2) for side in (0, 1)]
    return np.clip(np.log(share[1] / share[0]), -3, 3).astype(np.float32)


class ToxicityModel:
    """Scores whole texts; remembers the gate inputs of up to `limit` words."""

    def __init__(self, net: Network, width: int, stride: int, limit: int = 200_000):
        self.net, self.width, self.stride, self.limit = net, width, stride, limit
        self._forget()

    def _forget(self) -> None:
        self.known, self.gates = {}, np.zeros((0, 6 * self.net.hidden), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "gates")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        if len(self.known) > self.limit:
            self._forget()
        if new := sorted(set().union(*texts).difference(self.known)):
            made = [self.net.project(self.net.embed(word_inputs(new[i:i + 50_000]))) for i in range(0, len(new), 50_000)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.gates = np.concatenate([self.gates, *made])
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]

    def logits(self, texts: list[list[str]]) -> np.ndarray:
        """Largest window logit of each text; minus infinity without words."""
        best = np.full(len(texts), -np.inf)
        starts = [window_starts(len(words), self.width, self.stride) for words in texts]
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        if not len(owner):
            return best
        flat = np.concatenate(self._numbers(texts))
        size = np.array([len(words) for words in texts])
        first, at = (np.cumsum(size) - size)[owner], np.concatenate(starts)
        for i in range(0, len(owner), 4096):
            part = slice(i, i + 4096)
            place = at[part, None] + np.arange(self.width)
            mask = place < size[owner[part], None]
            gates = self.gates[flat[np.minimum(first[part, None] + place, len(flat) - 1)]]
            np.maximum.at(best, owner[part], self.net.forward(gates, mask)[0])
        return best

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; a text without words gets 0."""
        out, part, held = [], [], 0
        for text in texts:
            part.append(words_of(text))
            held += len(part[-1])
            if held > 200_000:
                out.append(self.logits(part))
                part, held = [], 0
        logit = np.concatenate([*out, self.logits(part)])
        return np.where(np.isinf(logit), 0.0, _sigmoid(self.net.slope * np.maximum(logit, -1e6) + self.net.shift))


def fit_toxicity_model(labelled: DataFrame, per_class: int = 1200, per_document: int = 48, width: int = 24,
                       stride: int = 16, witnesses: int = 2, steps: int = 80, seed: int = 11) -> ToxicityModel:
    """Learn from the columns doc_id, text and toxic (0 or 1) of `labelled`.

    Uses at most about `per_class` documents of each label and up to `per_document` windows of
    each, spread over the text. A toxic document teaches by its `witnesses` most suspicious
    windows, those with the words that are most typical of toxic documents; a clean one by all.
    The limit holds for these lessons only: the score from which a text counts as toxic is set on
    all windows of the sampled documents, as texts are scored later.
    Rows without text or label are left out; if a label is missing altogether, every text is
    scored as that of the other label.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, toxic in zip(batch.doc_id, batch.text, batch.toxic):
                words = words_of(text)
                starts = window_starts(len(words), width, stride)
                for at in starts[np.unique(np.linspace(0, len(starts) - 1, per_document).astype(int))] if len(starts) else ():
                    rows.append((key, toxic, " ".join(words[at:at + width])))
            yield pd.DataFrame(rows, columns=["doc", "toxic", "words"])

    sample = sample_texts_per_class(usable, "toxic", "doc_id", per_class)
    found = sample.mapInPandas(
        windows, "doc long, toxic int, words string").toPandas().sort_values(["doc", "words"], ignore_index=True)
    net, rng = Network(seed=seed), np.random.default_rng(seed)
    model = ToxicityModel(net, width, stride)
    doc, label = pd.factorize(found.doc)[0], found.toxic.to_numpy()
    if len(set(label)) < 2:
        net.slope, net.shift = 0.0, 10.0 if len(label) and label[0] else -10.0
        return model
    texts = [x.split(" ") for x in found.words]
    words = sorted(set().union(*texts))
    number = {w: i for i, w in enumerate(words)}
    mask = np.arange(width) < np.array([len(t) for t in texts])[:, None]
    numbers = np.zeros(mask.shape, np.int64)
    numbers[mask] = [number[w] for t in texts for w in t]
    inputs = word_inputs(words)
    held = pd.DataFrame({"word": numbers[mask], "doc": np.repeat(doc, mask.sum(axis=1))}).drop_duplicates()
    toxic_doc = pd.Series(label).groupby(doc).max().to_numpy()
    word_odds = _odds(held.word.to_numpy(), held.doc.to_numpy(), toxic_doc, len(words))
    cells, runs, begins = inputs
    sizes = np.diff(np.append(begins, len(runs)))
    runs_of = sizes[held.word]
    at = np.repeat(begins[held.word] - (np.cumsum(runs_of) - runs_of), runs_of) + np.arange(runs_of.sum())
    run_odds = _odds(runs[at], np.repeat(held.doc.to_numpy(), runs_of), toxic_doc, CHAR_CELLS)
    net.p["word"][cells, 0], net.p["char"][:, 1] = word_odds, run_odds
    typical = np.maximum(word_odds, np.maximum.reduceat(run_odds[runs], begins))
    suspicion = pd.Series(np.where(mask, typical[numbers], -np.inf).max(axis=1))
    chosen = (label == 0) | (suspicion.groupby(doc).rank(ascending=False, method="first") <= witnesses).to_numpy()
    _learn(net, words, numbers[chosen], mask[chosen], label[chosen], steps, 256, 0.02, rng)
    model._forget()
    best, truth = (pd.Series(x).groupby(found.doc).max() for x in (model.logits(texts), label))
    model._forget()

    def whole_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [words_of(text) for text in batch.text]
            long = np.array([len(window_starts(len(t), width, stride)) > per_document for t in texts], bool)
            logits = model.logits([t for t, l in zip(texts, long) if l])
            yield pd.DataFrame({"doc": batch.doc_id[long], "logit": logits})

    long = sample.mapInPandas(whole_texts, "doc long, logit double").toPandas()
    best = pd.concat([best, long.groupby("doc").logit.max()]).groupby(level=0).max().to_numpy()
    truth = truth.to_numpy()
    cuts = np.quantile(best, np.linspace(0, 1, 200))
    errors = [((best >= c) != truth).mean() for c in cuts]
    low = cuts[np.isclose(errors, min(errors))]
    centre = (low.min() + low.max()) / 2
    net.slope = 1.0
    net.shift = -float(centre)
    return model


def toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Score of each whole text, 0 to 1; null and wordless texts get 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score([t if isinstance(t, str) else None for t in texts]))

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels (held_out marks the rest)."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 5) == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    model = fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
