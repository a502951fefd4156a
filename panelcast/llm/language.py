"""Language identification with a convolutional network over bytes.

Texts are read as windows of a fixed number of bytes.  Filters of several widths
slide over the embedded bytes, each filter's strongest response in the window
feeds a softmax layer, and a text's windows vote with their log probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.samples import bounded_sample
from panelcast.llm.text import map_text, row_sums, text_bytes

_WINDOW, _EMBED = 128, 8
_WIDTHS = {2: 8, 3: 12, 4: 16}
_WIDEST, _FILTERS = max(_WIDTHS), sum(_WIDTHS.values())


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into windows, the last one filled with zeros, and the bounds of each text's windows."""
    counts = -(-np.diff(offsets) // _WINDOW)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(bounds[-1] * _WINDOW, np.uint8)
    shift = np.repeat(bounds[:-1] * _WINDOW - offsets[:-1], np.diff(offsets))
    out[np.arange(len(data)) + shift] = data
    return out.reshape(-1, _WINDOW), bounds


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def hidden(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches under the widest filter at every place, and all filters' responses to them."""
        n, places = len(windows), _WINDOW - _WIDEST + 1
        embedded = self.embedding[windows]
        stretches = np.concatenate([embedded[:, k : k + places] for k in range(_WIDEST)], axis=2).reshape(n * places, -1)
        return stretches, (stretches @ self.filters + self.bias).reshape(n, places, _FILTERS)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [np.zeros((0, len(self.languages)), np.float32)]
        for at in range(0, len(windows), 64):
            pooled = np.maximum(self.hidden(windows[at : at + 64])[1].max(axis=1), 0)
            parts.append(_log_softmax(pooled @ self.output + self.output_bias))
        return np.concatenate(parts)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 1_500, batch: int = 64, rate: float = 0.003) -> ByteNetwork:
    """Minimise the cross-entropy of single windows with Adam."""
    rng = np.random.default_rng(11)
    reach = np.concatenate([np.repeat(np.arange(_WIDEST) < width, _EMBED)[:, None].repeat(n, 1) for width, n in _WIDTHS.items()], axis=1)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

    net = ByteNetwork(
        languages, rng.normal(0, 0.5, (256, _EMBED)).astype(np.float32), draw(_WIDEST * _EMBED, _FILTERS) * reach,
        np.zeros(_FILTERS, np.float32), draw(_FILTERS, len(languages)), np.zeros(len(languages), np.float32),
    )
    weights = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    places = _WINDOW - _WIDEST + 1
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), batch)
        x, y = windows[chosen], labels[chosen]
        stretches, response = net.hidden(x)
        top = response.argmax(axis=1)
        best = np.take_along_axis(response, top[:, None], axis=1)[:, 0]
        pooled = np.maximum(best, 0)
        error = np.exp(_log_softmax(pooled @ net.output + net.output_bias))
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ net.output.T) * (best > 0)
        under = stretches.reshape(batch, places, -1)[np.arange(batch)[:, None], top]
        d_filters = np.einsum("bf,bfk->kf", back, under) * reach
        d_under = back[:, :, None] * net.filters.T[None]
        d_embedding = np.zeros_like(net.embedding)
        for k in range(_WIDEST):
            np.add.at(d_embedding, x[np.arange(batch)[:, None], top + k], d_under[:, :, k * _EMBED : (k + 1) * _EMBED])
        for w, g, m, v in zip(weights, (d_embedding, d_filters, back.sum(0), pooled.T @ error, error.sum(0)), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language(texts: list[str], languages: list[str], most_windows: int = 60_000) -> ByteNetwork | None:
    """Train on evenly spread windows of labelled texts, at most ``most_windows`` for each language; None without texts."""
    names = sorted(set(languages))
    windows, bounds = _windows(*text_bytes(pa.array(texts, pa.string())))
    labels = np.repeat(np.searchsorted(names, languages), np.diff(bounds)) if names else np.zeros(0, int)
    if not len(windows):
        return None
    rng = np.random.default_rng(5)
    own = [rng.permutation(np.flatnonzero(labels == k))[:most_windows] for k in range(len(names))]
    own = [x for x in own if len(x)]
    size = max(map(len, own))
    chosen = np.concatenate([np.resize(x, size) for x in own])
    return train_network(windows[chosen], labels[chosen], names)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def with_language(df: DataFrame, network: ByteNetwork | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the windows' vote that the language gets.

    A text without a letter, or any text without a trained network, is ``und`` with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(network)

    def compute(texts: pa.Array) -> list:
        net = shared.value
        known = np.array([_has_letter(t) for t in texts.to_pylist()], bool)
        if net is None:
            return [["und"] * len(texts), np.zeros(len(texts))]
        windows, bounds = _windows(*text_bytes(texts))
        votes = net.log_probabilities(windows)
        mean = np.stack([row_sums(v, bounds) for v in votes.T], axis=1) / np.maximum(1, np.diff(bounds))[:, None]
        share = np.exp(_log_softmax(mean))
        best = share.argmax(axis=1)
        names = np.where(known, np.array(net.languages, object)[best], "und")
        return [names.tolist(), np.where(known, share.max(axis=1), 0.0).astype(float)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_text(df, text, fields, compute, keep)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's predicted language.

    A fifth of the documents, by a checksum of the id, is held out; at most about
    1,000 others of each language train the network.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rows = bounded_sample(documents.select("doc_id", "text", "lang").where(~held_out), "doc_id", "lang", 1_000).toPandas()
    rows = rows[rows["text"].notna()]
    network = fit_language(rows["text"].tolist(), rows["lang"].tolist())
    return with_language(documents.select("doc_id", "text"), network, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
