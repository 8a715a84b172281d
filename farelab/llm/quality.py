"""A text quality classifier: a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it. Each byte has a
learned vector; learned filters slide over the bytes, and of each filter only
its strongest response in a chunk counts. A layer of hidden units judges each
chunk, and the mean and the maximum of each unit over the chunks give one
probability, so a bad stretch shows however long the text is.

The network is trained by hand-written gradients in numpy on a bounded sample,
and applied to all texts in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.llm.memory import lean
from farelab.llm.sampling import bounded_sample

#: Bytes of a chunk and from one chunk's start to the next.
CHUNK, STEP = 256, 224
#: Bytes under a filter, bytes that it moves on by, and the sizes of the layers.
WIDTH, STRIDE, BYTE_PARTS, FILTERS, HIDDEN = 8, 2, 4, 48, 16
#: Labelled texts that the network is trained on, at most, and chunks of a text that one training step takes.
SAMPLE, STEP_CHUNKS = 4000, 32
_AT_ONCE = 64


def chunks_of(text: str | None) -> np.ndarray:
    """The chunks of a text's UTF-8 bytes, one per row. The last one ends where the text ends."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None]
    starts = np.append(np.arange(0, len(data) - CHUNK, STEP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


@dataclass
class Network:
    bytes_: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def new(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)

        return cls(
            rng.normal(0, 1, (256, BYTE_PARTS)).astype(np.float32),
            start(WIDTH * BYTE_PARTS, FILTERS),
            np.zeros(FILTERS, np.float32),
            start(FILTERS, HIDDEN),
            np.zeros(HIDDEN, np.float32),
            start(2 * HIDDEN, 1)[:, 0],
            np.zeros(1, np.float32),
        )

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """What lies under the filters: chunk, place, parts of the bytes there."""
        parts = self.bytes_[chunks].reshape(len(chunks), -1)
        sliding = np.lib.stride_tricks.sliding_window_view(parts, WIDTH * BYTE_PARTS, axis=1)
        return np.ascontiguousarray(sliding[:, :: STRIDE * BYTE_PARTS])

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and its place."""
        strongest = np.empty((len(chunks), FILTERS), dtype=np.float32)
        places = np.empty((len(chunks), FILTERS), dtype=np.int64)
        for low in range(0, len(chunks), _AT_ONCE):
            windows = self.windows(chunks[low : low + _AT_ONCE])
            found = (windows.reshape(-1, WIDTH * BYTE_PARTS) @ self.filters).reshape(*windows.shape[:2], FILTERS)
            places[low : low + _AT_ONCE] = at = found.argmax(axis=1)
            strongest[low : low + _AT_ONCE] = np.take_along_axis(found, at[:, None], axis=1)[:, 0]
        return strongest, places

    def strongest(self, chunks: np.ndarray) -> np.ndarray:
        """Like `respond`, without the places."""
        out = np.empty((len(chunks), FILTERS), dtype=np.float32)
        for low in range(0, len(chunks), _AT_ONCE):
            windows = self.windows(chunks[low : low + _AT_ONCE])
            found = windows.reshape(-1, WIDTH * BYTE_PARTS) @ self.filters
            out[low : low + _AT_ONCE] = found.reshape(*windows.shape[:2], FILTERS).max(axis=1)
        return out

    def judge(self, strongest: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Probability of each text, whose chunks begin at `starts`; with what the gradients need."""
        pooled = np.maximum(strongest + self.filter_bias, 0)
        units = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        counts = np.diff(np.append(starts, len(units)))
        mean = np.add.reduceat(units, starts) / counts[:, None]
        most = np.maximum.reduceat(units, starts)
        both = np.concatenate([mean, most], axis=1)
        logit = np.clip(both @ self.output + self.output_bias, -30, 30)
        return 1 / (1 + np.exp(-logit)), pooled, units, counts, both

    def score(self, texts: list[str | None]) -> np.ndarray:
        scores = []
        for low in range(0, len(texts), 500):
            own = [self._features(t) for t in texts[low : low + 500]]
            starts = np.cumsum([0, *map(len, own[:-1])])
            scores.append(self.judge(np.concatenate(own), starts)[0])
        return np.concatenate(scores) if scores else np.zeros(0)

    def _features(self, text: str | None) -> np.ndarray:
        return self.strongest(chunks_of(text))


def _gradients(net: Network, chunks: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    strongest, places = net.respond(chunks)
    score, pooled, units, counts, both = net.judge(strongest, starts)
    d_logit = ((score - labels) / len(labels)).astype(np.float32)
    d_both = d_logit[:, None] * net.output
    text = np.repeat(np.arange(len(starts)), counts)
    d_units = d_both[text, :HIDDEN] / counts[text, None]
    d_units += d_both[text, HIDDEN:] * (units == both[text, HIDDEN:])
    d_units *= units > 0
    d_pooled = (d_units @ net.hidden.T) * (pooled > 0)
    # Only the window of the strongest response gets a filter's gradient.
    at = places[:, :, None] * STRIDE + np.arange(WIDTH)
    seen = chunks[np.arange(len(chunks))[:, None, None], at]
    under = net.bytes_[seen].reshape(len(chunks), FILTERS, -1)
    d_filters = np.einsum("cf,cfw->wf", d_pooled, under, optimize=True)
    d_under = (d_pooled[:, :, None] * net.filters.T).reshape(-1, BYTE_PARTS)
    d_bytes = np.stack([np.bincount(seen.ravel(), d_under[:, k], 256) for k in range(BYTE_PARTS)], axis=1)
    return [d_bytes, d_filters, d_pooled.sum(0), pooled.T @ d_units, d_units.sum(0), d_logit @ both, d_logit.sum()[None]]


def train(texts: list[np.ndarray], labels: np.ndarray, steps: int = 900, batch: int = 32, seed: int = 5) -> Network:
    """Fit the network to chunks of texts (an array for each text) and labels 0 and 1.

    Both labels get the same weight in all: rarer ones are drawn more often.
    A long text is dealt out to parts that each spread over all of it. Each
    time it is drawn, its next part is used, so that none of it is left out.
    """
    net, rng = Network.new(seed), np.random.default_rng(seed)
    if not len(texts):
        return net
    names = list(vars(net))
    first, second = ([np.zeros_like(getattr(net, n)) for n in names] for _ in range(2))
    parts, drawn = [-(-len(t) // STEP_CHUNKS) for t in texts], [0] * len(texts)
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    for step in range(1, steps + 1):
        chosen = rng.choice(len(texts), batch, p=share / share.sum())
        own = []
        for i in chosen:
            own.append(texts[i][drawn[i] % parts[i] :: parts[i]])
            drawn[i] += 1
        starts = np.cumsum([0, *map(len, own[:-1])])
        rate = 0.004 * (1 - step / (steps + 1))
        for i, (name, d) in enumerate(zip(names, _gradients(net, np.concatenate(own), starts, labels[chosen]))):
            first[i] += 0.1 * (d - first[i])
            second[i] += 0.01 * (d * d - second[i])
            change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
            setattr(net, name, (getattr(net, name) - rate * change).astype(np.float32))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on the documents of at most `sample` labels, the same ones in every run.

    `docs` has doc_id and text, `labels` has doc_id and label (0 or 1). Rows
    without a doc_id, text or label are left out. All chunks of a text take part.
    """

    usable = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    chosen = bounded_sample(usable, sample)
    rows = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most `sample` small rows
        .dropDuplicates(["doc_id", "label"])
        .orderBy("doc_id", "label")
        .select("label", "text")
        .toPandas()
    )
    return train([chunks_of(t) for t in rows["text"]], rows["label"].to_numpy())


def score_quality(text: Column, net: Network) -> Column:
    """The probability that a text's label is 1.

    Empty and null texts get the score of a text without bytes. Equal texts
    get equal scores.
    """

    @lean
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(net.score(texts.tolist()), dtype="float64")

    return F.pandas_udf(score, "double")(text)
