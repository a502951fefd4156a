"""Conversation operators against plain loops; all turns are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm.chat import INSTRUCTIONS, ChatTemplate, format_chats, read_chats
from panelcast.llm.conversation_trie import _look_up, prefix_trie
from panelcast.llm.ordered import digests_in_order

TURNS = "conv_id bigint, turn bigint, role string, text string"
FORKS = "conv_id bigint, base_id bigint, head_turns int"


def made_up_turns(seed: int, conversations: int, most: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for t in range(rng.randint(1, most)):
            rows.append((c, t or rng.choice([0, None]), rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "é", "", None])))
    return rows


def plain_trie(rows: list[tuple], forks: list[tuple]) -> set[tuple]:
    own: dict[int, list] = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        own.setdefault(c, []).append((role or "", text or ""))
    built = dict(own)
    for c, base, h in forks:
        built[c] = own.get(base, [])[:h] + own.get(c, [])[h:]
    members: dict[tuple, list] = {}
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            members.setdefault(tuple(built[c][:d]), []).append(c)
    out = set()
    for node, own_members in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in own_members if len(built[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        out.add((min(own_members), len(node), parent, len(own_members), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_a_plain_one(spark):
    rows = made_up_turns(3, 40, 5) + [(50, k, "user", str(k)) for k in range(300)]
    forks = [(c, c - c % 5, c % 7) for c in range(0, 40, 2)] + [(51, 50, 299), (52, 50, 400), (53, 99, 3), (54, 50, 0), (50, 50, 4)]
    frame = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("an extra column")).repartition(5)
    got = [tuple(r) for r in prefix_trie(frame, spark.createDataFrame(forks, FORKS)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows, forks)


def test_trie_of_empty_tables_and_of_rows_without_an_id(spark):
    none = spark.createDataFrame([], FORKS)
    assert prefix_trie(spark.createDataFrame([], TURNS), none).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, 0, "user", "x")], TURNS), none).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "x" * 70_000)] * 2, TURNS)
    assert [r["depth"] for r in prefix_trie(twice, none).orderBy("depth").collect()] == [0, 1, 2]


def test_look_up_joins_common_and_rare_keys(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 2500, F.lit(0)).otherwise(F.col("id")).alias("k"), "id")
    table = rows.groupBy("k").count().withColumn("name", F.col("k") * 2)
    found = _look_up(rows, table, ["k"], F.col("count"))
    assert found.count() == 5000 and found.where("name != 2 * k").count() == 0


def test_chats_are_read_back_as_they_were(spark):
    rng = random.Random(5)
    pieces = [*INSTRUCTIONS.controls, *"<[/]>\\\n é", "INST", " [/INST]\n", "\\\\", "<s"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool\n[/TURN]", "", "\\"]), "".join(rng.choices(pieces, k=rng.randint(0, 9)))) for c in range(40) for t in range(6)]
    formatted = format_chats(spark.createDataFrame(rows, TURNS).repartition(7))
    read = read_chats(formatted).orderBy("conv_id", "position").collect()
    assert [(r["conv_id"], r["position"] - 1, r["role"], r["text"]) for r in read] == rows
    assert all(r["learned"] == (r["text"] if r["role"] == "assistant" else "") for r in read)
    whole = "".join(r["formatted"] for r in read)
    assert INSTRUCTIONS.read(whole) == [r[2:] for r in rows]


def test_turn_order(spark):
    roles = {1: "system user assistant user assistant", 2: "user user assistant", 3: "assistant", 4: "user"}
    rows = [(c, t, role, "x") for c, r in roles.items() for t, role in enumerate(r.split())]
    rows += [(5, t, "assistant" if t % 2 else "user", None) for t in range(3000)] + [(None, 0, "user", "x")]
    found = format_chats(spark.createDataFrame(rows, TURNS).repartition(3)).orderBy("conv_id", "position").collect()
    verdict = {c: ([r["in_place"] for r in found if r["conv_id"] == c], [r["complete"] for r in found if r["conv_id"] == c][-1]) for c in range(1, 6)}
    assert len(found) == len(rows) - 1
    assert verdict == {1: ([True] * 5, True), 2: ([True, False, True], True), 3: ([False], False), 4: ([True], False), 5: ([True] * 3000, True)}
    assert format_chats(spark.createDataFrame([], TURNS)).count() == 0


def test_template_refuses_marks_that_could_arise_by_accident():
    with pytest.raises(ValueError):
        ChatTemplate({"user": ("<<a", "a>")}, ("<b", "b>"), {"start": {}}, frozenset(), frozenset())


def test_digests_in_order(spark):
    rows = [(k % 3, k, f"é{k}") for k in range(50)]
    found = digests_in_order(spark.createDataFrame(rows, "g int, k int, t string"), ["g"], ["k"], ["t"], ",").collect()
    for r in found:
        text = ",".join(t for g, _, t in rows if g == r["g"])
        assert (r["t_chars"], r["t_sha256"]) == (len(text), hashlib.sha256(text.encode()).hexdigest())
