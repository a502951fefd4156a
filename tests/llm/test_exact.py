"""Operators whose results can be stated exactly, against plain loops over small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each_group
from panelcast.llm.bpe import WordBpe, decode, encode, read_vocabulary
from panelcast.llm.components import connected_components
from panelcast.llm.decontamination import _add_projected, build_index, find_leaks
from panelcast.llm.importance import smallest_kept_key
from panelcast.llm.language_model import score_texts
from panelcast.llm.quality_rules import text_statistics
from panelcast.llm.simhash import near_duplicates, near_links
from panelcast.llm.suffixes import repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "mi", "té", "ru"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)


def test_word_bpe_equals_the_library_on_odd_strings():
    mine = WordBpe(read_vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(4)
    alphabet = [*"abcXYZ .,!'\t\n\x1c\x1f\x85\xa0éÉΣςİ中́१7🏽​", "'s", "<|endoftext|>", "<|end", "</w>", "ing", "the "]
    for text in ["", "a" * 500, *("".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(1500))]:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = mine.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert (mine.decode(packed) if packed else "") == library.decode(ids, skip_special_tokens=False)


def test_encode_and_decode_columns(documents):
    vocabulary = read_vocabulary()
    rows = decode(encode(documents, vocabulary), vocabulary).collect()
    assert len(rows) == 12
    assert {r["n_tokens"] for r in rows if not (r["text"] or "").strip()} == {0}
    assert all(r["decoded"] == "one</w> .</w>" for r in rows if r["text"] == "One.")


def test_repeated_passages_equal_a_plain_count(spark, documents):
    shared, long = prose(1, 60), prose(2, 400)
    texts = [prose(3, 50) + shared + prose(4, 50), "x" + shared, long, long, long[:700] + "!" + long[701:], "ab" * 300, "", None, prose(5, 20), shared[:199]]
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    for r in repeated_bytes(frame(spark, texts)).collect():
        b = raw[r["doc_id"]]
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if counts[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert (r["n_bytes"], r["n_removed"]) == (len(b), gone.sum())
        assert bytes(r["kept"]) == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert sum(s["end"] - s["start"] for s in r["removed"]) == gone.sum()
    assert repeated_bytes(documents).count() == 12
    assert repeated_bytes(documents.limit(0)).count() == 0


def test_simhash_components_equal_all_pairs(spark, documents):
    base = prose(7, 300).split()
    texts = [" ".join(base[:k] + ["new"] + base[k:]) for k in range(0, 300, 6)] + [prose(k, 40) for k in range(30)] + [None, "", "one two"]
    got = {r["doc_id"]: r for r in near_duplicates(frame(spark, texts)).collect()}
    prints = []
    for k, t in enumerate(texts):
        w = WORD.findall((t or "").lower())
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert got[k]["fingerprint"] % 2**64 == prints[k]
    part = list(range(len(texts)))
    for _ in texts:
        part = [min(part[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [got[k]["component_id"] for k in range(len(texts))] == part
    assert near_duplicates(documents).count() == 12


def test_vantage_point_tree_finds_every_close_pair(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints}
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(sorted(prints))]
    links = near_links(spark.createDataFrame(rows, "id bigint, fingerprint bigint")).collect()
    linked = {frozenset(x) for x in links}
    close = {frozenset((i, j)) for i, p in rows for j, q in rows if i < j and ((p ^ q) % 2**64).bit_count() <= 2}
    assert close and linked <= close
    joined = {r["a"]: r["b"] for r in connected_components(spark.createDataFrame([tuple(x) for x in links], "a bigint, b bigint")).collect()}
    assert all(joined.get(i, i) == joined.get(j, j) for i, j in map(tuple, close))


def test_language_model_counts_and_gain(spark, documents):
    texts = [prose(k % 15, 60) for k in range(40)] + ["", None, "Unseen words here"]
    rows = score_texts(frame(spark, texts), F.col("doc_id") < 30).collect()
    tokens = [[w.lower() for w in WORD.findall(t or "")] + [None] for t in texts]
    seen = Counter(w for t in tokens[:30] for w in t)
    total = sum(seen.values())
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own), abs_tol=1e-6)
        assert r["score"] <= 0
    held = [r for r in rows if 30 <= r["doc_id"] < 40]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert score_texts(documents, F.lit(False)).count() == 12


def test_text_statistics(spark, documents):
    line = "one two three four five six seven eight"
    text = f"{line}\nA # b\n{line}\n \n \n"
    r = text_statistics(frame(spark, [text])).first()
    assert (r["n_words"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (19, 1, 1, 16)
    assert r["word_chars"] == len("".join(text.split()))
    assert text_statistics(documents).count() == 12


def test_leaks_are_found_and_other_texts_left_alone(spark, documents):
    items = [(k, prose(100 + k, 30) + ". " + prose(200 + k, 8)) for k in range(20)]
    reworded = items[3][1].split()
    reworded[5], reworded[20] = "other", "words"
    texts = [prose(k, 200) for k in range(60)]
    texts[7] += " " + items[2][1].upper()
    texts[9] = prose(50, 90) + " " + " ".join(reworded) + " " + prose(51, 90)
    benchmark = spark.createDataFrame([*items, (77, None), (78, "...")], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(frame(spark, texts), benchmark, items_at_once=15).collect()} == {(7, 2), (9, 3)}
    assert find_leaks(documents, benchmark).count() == 0


def test_leaks_are_found_among_many_items(spark):
    """A full block of items that share few words; copies and copies with every sixth word replaced, all made up."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    items = [" ".join(word() for _ in range(30)) for _ in range(2000)]
    texts = []
    for k in range(0, 2000, 20):
        copy = items[k].split()
        if k % 40:
            copy[3::6] = [word() for _ in copy[3::6]]
        texts.append(" ".join([*(word() for _ in range(70)), *copy, *(word() for _ in range(70))]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(frame(spark, texts), benchmark).collect()}
    assert found == {(k, 20 * k) for k in range(100)}


def test_frequent_and_rare_words_are_projected_alike():
    draw = np.random.default_rng(5)
    rows, words = np.sort(draw.integers(0, 1200, 9000)), draw.integers(0, 40, 9000)
    values, probe = draw.random(9000).astype(np.float32), draw.normal(size=(40, 6)).astype(np.float32)
    matrix = np.zeros((1200, 40))
    np.add.at(matrix, (rows, words), values)
    for often in ([7], [3, 0, 21], range(40)):
        total = np.ones((40, 6))
        _add_projected(total, rows, words, values, probe, np.array(often))
        np.testing.assert_allclose(total, 1 + matrix.T @ (matrix @ probe), rtol=1e-4, atol=1e-2)


def test_the_latent_space_of_the_benchmark_comes_from_all_documents(spark):
    """Under other ids, the same documents (made up for the test) give the same space."""
    texts = [" ".join(f"w{(i * k) % 97}" for k in range(1, 40)) for i in range(6_000)]
    items = [" ".join(f"w{(i + 7 * k) % 97}" for k in range(20)) for i in range(8)]
    one, other = (build_index(frame(spark, texts).withColumn("doc_id", F.col("doc_id") + shift), list(range(8)), items, dimensions=6) for shift in (0, 10_000))
    assert np.allclose(one.groups[0].weights, other.groups[0].weights, atol=1e-5)


def test_a_leak_is_found_behind_a_better_placed_partial_quote(spark):
    """The question alone fills whole passages; the reworded item, further on, is less similar.  All words are made up."""
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)]
    question, answer = words(32), words(8)
    copy = question + answer
    copy[2::5] = words(8)
    text = " ".join(words(64) + question + words(131) + copy + words(60))
    partial = " ".join(words(64) + question + words(100))
    benchmark = spark.createDataFrame([(1, " ".join(question) + ". " + " ".join(answer))], "item_id bigint, text string")
    assert [r["doc_id"] for r in find_leaks(frame(spark, [text, partial, *(" ".join(words(100)) for _ in range(60))]), benchmark).collect()] == [0]


def test_copies_of_items_of_any_length_are_found(spark):
    """Made-up items of 1 to 1,000 words, some of words that the texts use all the time."""
    rng = random.Random(10)
    words = lambda n: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)]
    usual = words(30)
    items = [words(n) for n in (1, 2, 3, 5, 9, 15, 16, 30, 400, 500, 700, 1000)] + [rng.sample(usual, 6), usual[:12]]
    texts = [words(70) + item + words(70) for item in items] + [words(60) + usual[::-1] + words(60) for _ in range(80)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    assert found == {(k, k) for k in range(len(items))}


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    """Made-up rows: one delivered twice, copies with different ids, and copies without any."""
    a, b, c, d = (prose(k, 80) for k in range(300, 304))
    rows = [("1", a), ("1", a), ("3", b), ("2", b), (None, c), (None, c), (None, b), ("4", d)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id string, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([("1", a), ("2", b), (None, c), ("4", d)], key=str)


def test_kth_key(spark):
    rng = random.Random(1)
    values = [rng.gauss(0, 50) for _ in range(500)] + [3.0] * 50
    keys = spark.createDataFrame([(v,) for v in values], "k double")
    for k in (1, 7, 260, 550):
        assert smallest_kept_key(keys, "k", k) == sorted(values, reverse=True)[k - 1]
    assert smallest_kept_key(keys, "k", 0) == math.inf


def test_digest_of_the_packed_ids(spark):
    r = encode(frame(spark, ["One two"]), read_vocabulary()).select(F.sha2("token_ids", 256)).first()
    assert r[0] == hashlib.sha256(WordBpe(read_vocabulary()).encode("One two")).hexdigest()
