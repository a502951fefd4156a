"""Toxic spans by a linear-chain conditional random field.

Documents are labelled, tokens are not.  Tokens whose spelling occurs far more
often in toxic training documents than in others are tagged first; the field is
then trained on these tagged sequences.  Forward and backward passes give each
token's marginal probability, which name the offending spans and add up to the
document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.samples import bounded_sample
from panelcast.llm.text import BYTE_CODES, SpanHasher, lowered, map_text, row_numbers, row_sums, runs, slices, text_bytes

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_PREFIXES = (4, 5, 6)
_SLOTS = 1 << 20
_BIAS = _SLOTS - 1  # the place of the weight that every token has


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots (one row per kind of feature), starts, ends and bounds of all tokens, and the bytes."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = runs(_LETTER[data], offsets)
    hasher = SpanHasher(BYTE_CODES[lowered(data)])
    spans = [ends, *(np.minimum(starts + n, ends) for n in _PREFIXES)]
    slots = np.stack([(hasher(starts, e) + np.uint64(k << 60)) % np.uint64(_SLOTS - 1 - k) for k, e in enumerate(spans)]).astype(np.int32)
    return slots, starts, ends, bounds, data


@dataclass
class Field:
    """Weights of a two-tag field: what each feature adds to tag 1, and the log odds of the four transitions."""

    emission: np.ndarray
    transition: np.ndarray

    def odds(self, slots: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Own, forward and backward odds of tag 1 at every token.

        All sequences advance together, longest first, so a step is a few array
        operations however many there are.
        """
        own = np.full(slots.shape[1], self.emission[_BIAS])
        for feature in slots:
            own += self.emission[feature]
        own = np.exp(np.clip(own, -30, 30))
        a = np.exp(self.transition)
        forward, backward = np.empty_like(own), np.ones_like(own)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        lengths, first, last = lengths[order], bounds[:-1][order], bounds[1:][order] - 1
        live = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        state = np.ones(len(lengths))
        for step, n in enumerate(live):
            at = first[:n] + step
            r = state[:n]
            state = forward[at] = own[at] * ((r * a[1, 1] + a[0, 1]) / (r * a[1, 0] + a[0, 0]) if step else 1.0)
        state = np.ones(len(lengths))
        for step, n in enumerate(live):
            at = last[:n] - step
            if step:
                r = state[:n] * own[at + 1]
                state = backward[at] = (a[1, 1] * r + a[1, 0]) / (a[0, 1] * r + a[0, 0])
        return own, forward, backward

    def marginals(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        _, forward, backward = self.odds(slots, bounds)
        both = forward * backward
        return both / (1 + both)


def _tag(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tag tokens of toxic documents one of whose features is typical of toxic documents.

    A feature counts once for each different word before it, so that copies of a
    document add nothing.  It must be several times more common in toxic text, and
    so often there that chance would explain less than one such feature of all.
    """
    in_toxic = toxic[row_numbers(bounds)]
    before = np.concatenate([[0], slots[0][:-1]]).astype(np.int64)
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    share = np.clip(in_toxic.mean(), 1e-6, 1 - 1e-6)
    typical = np.zeros(slots.shape[1], bool)
    for feature in slots:
        places = np.unique((feature * np.int64(_SLOTS) + before) * 2 + in_toxic)
        found = (places // (2 * _SLOTS)).astype(np.int64)
        counts = np.bincount(found, minlength=_SLOTS)
        hits = np.bincount(found, weights=places % 2, minlength=_SLOTS)
        rate = (hits + share) / (counts + 1)
        typical |= ((rate > 1 - (1 - share) / 5) & (-hits * np.log(share) > np.log((counts > 0).sum())))[feature]
    return typical & in_toxic


def train_field(slots: np.ndarray, bounds: np.ndarray, tags: np.ndarray, rounds: int = 30, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Maximise the tags' conditional likelihood by gradient steps scaled per weight."""
    field = Field(np.zeros(_SLOTS), np.array([[0.0, -2.0], [0.0, 0.0]]))
    field.emission[_BIAS] = -3.0
    inner = np.ones(slots.shape[1], bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[at - 1].astype(int), tags[at].astype(int)), 1)
    squares, square = np.full(_SLOTS, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        own, forward, backward = field.odds(slots, bounds)
        both = forward * backward
        off = tags - both / (1 + both)
        step = np.zeros(_SLOTS)
        for feature in slots:
            step += np.bincount(feature, weights=off, minlength=_SLOTS)
        step[_BIAS] += off.sum()
        step -= decay * field.emission
        squares += step**2
        field.emission += rate * step / np.sqrt(squares)
        before, after = forward[at - 1], own[at] * backward[at]
        a = np.exp(field.transition)
        total = a[0, 0] + a[0, 1] * after + a[1, 0] * before + a[1, 1] * before * after
        expected = a * [[(1 / total).sum(), (after / total).sum()], [(before / total).sum(), (before * after / total).sum()]]
        change = seen - expected
        square += change**2
        field.transition += 0.1 * change / np.sqrt(square)
    return field


@dataclass
class ToxicityModel:
    field: Field
    slope: float
    intercept: float

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        slots, starts, ends, bounds, data = _tokens(texts)
        return self.field.marginals(slots, bounds), starts, ends, bounds, data

    def score(self, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The chance that some token is toxic, on a scale fitted to the training documents."""
        return 1 / (1 + np.exp(-(self.slope * _strength(marginals, bounds) + self.intercept)))


def _strength(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.log(row_sums(-np.log1p(-np.minimum(marginals, 1 - 1e-9)), bounds) + 1e-4)


def _fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable, held back slightly so that separable data stay finite."""
    w, design = np.zeros(2), np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w = w + np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def fit_toxicity(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Fit the field and the score's scale on labelled texts."""
    toxic = np.asarray(toxic, float)
    if not len(toxic) or toxic.min() == toxic.max():
        level = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(Field(np.full(_SLOTS, -5.0), np.zeros((2, 2))), 0.0, 5.0 if level > 0.5 else -5.0)
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    read = [_tokens(part.column("text")) for part in slices(batch, "text")]
    slots = np.concatenate([r[0] for r in read], axis=1)
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(r[3]) for r in read]))])
    del read
    tags = _tag(slots, bounds, toxic > 0)
    model = ToxicityModel(train_field(slots, bounds, tags.astype(float)), 1.0, 0.0)
    marginals = model.field.marginals(slots, bounds)
    model.slope, model.intercept = _fit_scale(_strength(marginals, bounds), toxic)
    return model


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` and ``toxic_spans``, the character ranges of tokens more likely toxic than not.

    A text without letters has no spans and the score of a text without toxic words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    def compute(texts: pa.Array) -> list:
        marginals, starts, ends, bounds, data = shared.value.tokens(texts)
        _, offsets = text_bytes(texts)
        hits = np.flatnonzero(marginals >= 0.5)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        shift = characters[offsets[row_numbers(bounds)[hits]]]
        items = pa.StructArray.from_arrays(
            [pa.array((characters[x[hits]] - shift).astype(np.int32)) for x in (starts, ends)], names=["start", "end"]
        )
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(hits, bounds).astype(np.int32)), items)
        return [shared.value.score(marginals, bounds), spans]

    return map_text(df, text, [T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(span))], compute, keep, 4 << 20)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity score, verdict and offending spans.

    A quarter of the documents, by a checksum of the id, is held out: the model
    sees at most about 3,000 labelled rows of each class from the others.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    chosen = bounded_sample(labels, "doc_id", "toxic", 3_000)
    rows = documents.join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas()
    model = fit_toxicity(rows["text"].tolist(), rows["toxic"].to_numpy())
    return with_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_spans"
    )
