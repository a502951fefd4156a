"""Periodic runs against plain loops over small made-up sequences."""

import random
import re

import numpy as np

from panelcast.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(s: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    found = set()
    for p in range(1, len(s) // repeats + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            length = j - i + p
            smaller = any(all(s[k] == s[k + q] for k in range(i, i + length - q)) for q in range(1, p))
            if j > i and length >= max(shortest, repeats * p) and not smaller:
                found.add((i, length, p))
            i = max(i + 1, j)
    return sorted(found)


def sequence(rng: random.Random) -> list[int]:
    letters = rng.choice([1, 2, 3])
    s = [rng.randint(1, letters) for _ in range(rng.randint(1, 30))]
    for _ in range(rng.randint(0, 3)):
        root = [rng.randint(1, letters) for _ in range(rng.randint(1, 6))]
        s += (root * rng.randint(1, 7))[: rng.randint(1, 40)]
    return s


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(300):
        s = sequence(rng)
        for shortest, repeats in ((24, 3), (6, 3), (2, 2)):
            assert [tuple(r) for r in find_runs(np.array(s), shortest, repeats).tolist()] == plain_runs(s, shortest, repeats)


def test_collapsed_texts(spark, documents):
    rng = random.Random(2)
    texts = []
    for _ in range(120):
        words = [f"é{rng.randint(1, 900)}" for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            words += [f"w{x}" for x in sequence(rng)]
        texts.append(rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in words) + rng.choice(["", "end"]))
    rows = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)).collect()
    assert len(rows) == len(texts) and sum(bool(r["runs"]) for r in rows) > 20
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])
        found = plain_runs(words, 24, 3)
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        assert r["n_words"] == len(words) and [tuple(x) for x in r["runs"]] == found
        assert r["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)

    odd = collapse_runs(documents, keep=["doc_id", "text"]).collect()
    assert len(odd) == 12
    assert {(r["n_words"], r["collapsed"]) for r in odd if not (r["text"] or "").strip()} == {(0, "")}
    assert [r["collapsed"] for r in odd if (r["text"] or "").startswith("word")] == ["word"]
    assert collapse_runs(documents.limit(0)).count() == 0
