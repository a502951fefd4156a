"""Byte-pair encoding by forced-boundary splitting, and decoding.

A merge can only join two neighbouring symbols if some vocabulary token holds
them side by side.  Wherever a text has a pair that no token holds, the encoder
may cut: the pieces on both sides encode independently and their ids are simply
concatenated.  Short pieces recur often, so each worker keeps the ids of the
pieces it has met in a bounded table.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text import map_text

_KEPT_PIECES = 500_000

#: White space as the vocabulary files' patterns mean it; Python's own class also has four control characters.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NEVER = 1 << 60
_CHUNKS = regex.compile(f"[^{_BLANK}]+")
_CONTROLS = regex.compile(r"[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else the next letter from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


_BYTE_LETTERS = _byte_letters()


class _Memo(dict):
    """A table that fills itself and starts anew when it holds too many entries."""

    def __init__(self, make):
        super().__init__()
        self._make = make

    def __missing__(self, key):
        if len(self) >= _KEPT_PIECES:
            self.clear()
        value = self._make(key)
        if len(key) < 100:
            self[key] = value
        return value


class WordBpe:
    """An encoder and decoder for a vocabulary file with word-end marks, given as its JSON text."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self._end = model["end_of_word_suffix"]
        self._ids = model["vocab"]
        self._ranks = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): k for k, m in enumerate(model["merges"])}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split["pattern"]["Regex"].replace(r"\s", _BLANK))
        self._joined = {p for token in self._ids for p in self._neighbours(self._symbols(token))}
        names = {**self._ids, **self._special}
        self._tokens = np.empty(max(names.values()) + 1, object)
        for token, k in names.items():
            self._tokens[k] = token
        self._known_words = _Memo(self._word)
        self._chunks = _Memo(self._chunk)

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self._end) and len(token) > len(self._end):
            letters = list(token[: -len(self._end)])
            letters[-1] += self._end
            return letters
        return list(token)

    @staticmethod
    def _neighbours(symbols: list[str]) -> Iterator[tuple[str, str]]:
        return zip(symbols, symbols[1:])

    def _merge(self, parts: list[str]) -> list[int]:
        """Ids of one piece: join the pair that was learned first, leftmost first, until none is left."""
        if len(parts) > 64:
            return self._merge_long(parts)
        rank = self._ranks.get
        ranks = [rank(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != _NEVER:
            i = ranks.index(low)
            joined = parts[i] = parts[i] + parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], joined), _NEVER)
            if i < len(ranks):
                ranks[i] = rank((joined, parts[i + 1]), _NEVER)
        return [self._ids[p] for p in parts if p in self._ids]

    def _merge_long(self, parts: list[str | None]) -> list[int]:
        """The same joins from a queue, so that time stays close to linear in the length."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(self._ranks[p], i, p) for i, p in enumerate(self._neighbours(parts)) if p in self._ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j] = pair[0] + pair[1], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (new := (parts[left], parts[after[left]])) in self._ranks:
                    heapq.heappush(queue, (self._ranks[new], left, new))
        return [self._ids[p] for p in parts if p in self._ids]

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of text without white space inside."""
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        return b"".join(map(self._known_words.__getitem__, self._words.findall(chunk.lower())))

    def _word(self, word: str) -> bytes:
        """Packed ids of one word, cut wherever no token could reach across."""
        symbols = list(word if word.isascii() else map(_BYTE_LETTERS.__getitem__, word.encode()))
        if word.isascii() and not word.isprintable():
            symbols = [_BYTE_LETTERS[b] for b in word.encode()]
        symbols[-1] += self._end
        pairs = list(zip(symbols, symbols[1:]))
        cuts = [] if self._joined.issuperset(pairs) else [k for k, pair in enumerate(pairs, 1) if pair not in self._joined]
        if not cuts:
            return array("I", self._merge(symbols)).tobytes()
        ids: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(symbols)]):
            ids += self._merge(symbols[start:end])
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self._special_split and any(s in text for s in self._special):
            return b"".join(
                np.array([self._special[p]], "<u4").tobytes() if p in self._special else self._plain(p)
                for p in self._special_split.split(text)
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        chunks = _CHUNKS.findall(text) if _CONTROLS.search(text) else text.split()
        return b"".join(map(self._chunks.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The tokens' own spelling, joined by single spaces, special tokens included."""
        return " ".join(self._tokens[np.frombuffer(ids, "<u4")].tolist())


_models: dict[str, WordBpe] = {}


def _model(content: str) -> WordBpe:
    """One encoder for each vocabulary and worker process."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _models:
        _models[key] = WordBpe(content)
    return _models[key]


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file's JSON text; the folder defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, the ids packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  ``vocabulary`` is the JSON text of a
    vocabulary file; it reaches the executors as one broadcast value.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: pa.Array) -> list:
        model = _model(shared.value)
        ids = [model.encode(t) if t else b"" for t in texts.to_pylist()]
        return [[len(x) // 4 for x in ids], ids]

    return map_text(df, text, [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())], compute, keep)


def decode(df: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; no ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != "decoded"]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = _model(shared.value)
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [model.decode(x) if x else "" for x in part.column("__ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + [pa.array(texts, pa.string())], names=schema.names)

    return df.select(*[df[c] for c in kept], df["token_ids"].alias("__ids")).mapInArrow(run, schema)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, vocabulary, keep=["doc_id"])
    return decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
