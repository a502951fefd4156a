"""Quality rules: text statistics and a decision list learned from labelled rows.

Sequential covering grows one conjunction of thresholds at a time until it
covers no wanted row, prunes it on rows held back for that, and removes the rows
it covers before it looks for the next.  The list becomes one Spark conditional
expression, so a learned list reads like rules written by hand and runs inside
the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.samples import bounded_sample
from panelcast.llm.text import BYTE_CODES, SPACE, SpanHasher, map_text, mix, row_numbers, row_sums, runs, text_bytes, word_spans

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?")] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits", "n_lines"]

#: What the rules may test: shares of the counts, so that a threshold means the same for any length.
RATIOS = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_upper", "word_chars"),
    "marks_per_char": ("n_marks", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


def _again(keys: np.ndarray, rows: np.ndarray, first_too: bool) -> np.ndarray:
    """Which keys occur before in the same row (or, with ``first_too``, anywhere else in it)."""
    keys = keys ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if first_too:
        found[order[:-1][same]] = True
    return found


def _counts(texts: pa.Array, window: int) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    points = (data & 0xC0) != 0x80
    hasher = SpanHasher(BYTE_CODES[data])

    lines, line_ends, line_bounds = runs(data != 10, offsets)
    words_before = np.searchsorted(starts, lines), np.searchsorted(starts, line_ends)
    with_word = words_before[1] > words_before[0]
    rows = row_numbers(line_bounds)[with_word]
    dup = np.zeros(len(lines), bool)
    dup[np.flatnonzero(with_word)[_again(hasher(lines[with_word], line_ends[with_word]), rows, False)]] = True

    word_rows = row_numbers(bounds)
    windows = SpanHasher(hasher(starts, ends)).windows(window)
    whole = np.flatnonzero(word_rows[: len(windows)] == word_rows[window - 1 :]) if len(windows) else np.zeros(0, np.int64)
    repeated = whole[_again(windows[whole], word_rows[whole], True)]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.subtract.at(cover, repeated + window, 1)
    in_word = ~SPACE[data] & points
    return [
        np.diff(bounds),
        row_sums(in_word, offsets),
        row_sums(_SYMBOL[data], offsets),
        row_sums(dup, line_bounds),
        row_sums(np.cumsum(cover)[:-1] > 0, bounds),
        row_sums(_UPPER[data], offsets),
        row_sums(_MARK[data], offsets),
        row_sums(_DIGIT[data], offsets),
        row_sums(with_word, line_bounds),
    ]


def text_statistics(df: DataFrame, text: str = "text", keep: list[str] | None = None, window: int = 8) -> DataFrame:
    """Counts per text: words, characters in words, symbols, repeated lines, repeated words and more.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words inside ``window``-word passages found twice
    or more in the text.  A null or empty text has zero everywhere.
    """
    return map_text(df, text, [T.StructField(c, T.LongType()) for c in COUNTS], lambda texts: _counts(texts, window), keep)


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the ratios that the rules test; a ratio with nothing to divide by is 0."""
    return df.withColumns({k: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) for k, (a, b) in RATIOS.items()})


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.threshold if self.above else x[self.feature] <= self.threshold

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, x: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for c in rule:
        out &= c.holds(x)
    return out


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, cuts: int, longest: int) -> Rule:
    """Add the condition with the best information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (~bad & inside).any() and (bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best, gain = None, 1e-9
        for name, values in x.items():
            own = values[inside]
            levels = np.unique(np.quantile(own, np.linspace(0, 1, cuts)))
            middles = (levels[1:] + levels[:-1]) / 2
            for above in (True, False):
                for t in middles:
                    hit = own > t if above else own <= t
                    q, m = (hit & bad[inside]).sum(), (hit & ~bad[inside]).sum()
                    if q and (g := q * (np.log2(q / (q + m)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, float(t)), g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(x)
    return rule


def learn_decision_list(
    x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, cuts: int = 33, longest: int = 4, most_rules: int = 12
) -> list[Rule]:
    """Rules that find bad rows, in the order in which they were learned.

    A rule enters the list only if at least ``precision`` of the held-back rows
    it covers are bad; the first that fails ends the list.  Without bad or good
    rows the list is empty.
    """
    rules: list[Rule] = []
    order = np.random.default_rng(7).permutation(len(bad))
    x, bad = {k: v[order] for k, v in x.items()}, bad[order]
    while len(rules) < most_rules and bad.any() and not bad.all():
        held = np.arange(len(bad)) % 3 == 0
        rule = _grow({k: v[~held] for k, v in x.items()}, bad[~held], cuts, longest)
        back, hidden = {k: v[held] for k, v in x.items()}, bad[held]

        def worth(r: Rule) -> float:
            c = _covered(r, back, len(hidden))
            return (hidden[c].sum() - (~hidden[c]).sum()) / max(1, c.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        found = _covered(rule, x, len(bad))
        if not rule or not (bad & found).any() or bad[found].mean() < precision or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        x, bad = {k: v[~found] for k, v in x.items()}, bad[~found]
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that holds, or 0: one ordered conditional expression."""
    out = None
    for k, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for c in rule:
            holds &= c.column()
        out = F.when(holds, F.lit(k)) if out is None else out.when(holds, F.lit(k))
    return F.lit(0) if out is None else out.otherwise(F.lit(0))


def fit_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> list[Rule]:
    """Learn the list from at most about ``sample_rows`` labelled documents of each quality."""
    chosen = bounded_sample(labels.select("doc_id", "quality"), "doc_id", "quality", sample_rows)
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_ratios(text_statistics(known, keep=["quality"])).select("quality", *RATIOS).toPandas()
    return learn_decision_list({k: rows[k].to_numpy(float) for k in RATIOS}, rows["quality"].to_numpy() == 0)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's statistics, the base checks, and the verdict of the learned decision list.

    A document fails the base checks with fewer than 20 words, or with more than
    30% of its words in repeated eight-word passages.  ``rule`` is the number of
    the learned rule that rejects it, 0 if none does.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = fit_rules(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    stats = with_ratios(text_statistics(documents.select("doc_id", "text"), keep=["doc_id"]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rule = rule_number(rules)
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (rule == 0)).alias("kept"), rule.alias("rule"),
    )
