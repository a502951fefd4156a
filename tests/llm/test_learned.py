"""Operators that learn, by their accuracy on held-out rows of small made-up tables."""

import random

import numpy as np

from panelcast.llm.importance import select_documents
from panelcast.llm.language import fit_language, with_language
from panelcast.llm.pages import main_text, with_main_text
from panelcast.llm.quality_rules import learn_decision_list
from panelcast.llm.toxicity import fit_toxicity, with_toxicity

SYLLABLES = {"aa": ["the", "ing", "er", "wh"], "bb": ["sch", "ung", "ü", "ein"], "cc": ["eau", "é", "qu", "ai"]}


def words(rng, kind: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(n)]


def test_toxic_spans(spark, documents):
    """Invented insults are put into half of the texts."""
    rng = random.Random(3)
    texts, toxic = [], []
    for k in range(200):
        own = words(rng, "aa", 60)
        if k % 2:
            for _ in range(3):
                own.insert(rng.randrange(60), "blorg" + rng.choice(["a", "us", "en"]))
        texts.append(" ".join(own))
        toxic.append(k % 2)
    model = fit_toxicity(texts[:150], np.array(toxic[:150]))
    rows = with_toxicity(spark.createDataFrame(list(enumerate(texts[150:])), "doc_id int, text string"), model).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 2 == 1) for r in rows)
    assert all(r["text"][s["start"] : s["end"]].startswith("blorg") for r in rows for s in r["toxic_spans"])
    odd = with_toxicity(documents, model)
    assert odd.columns.count("score") == 1 and all(0 <= r["score"] <= 1 for r in odd.collect())


def test_language(spark, documents):
    rng = random.Random(5)
    rows = [(" ".join(words(rng, kind, 40)), kind) for kind in SYLLABLES for _ in range(60)]
    rng.shuffle(rows)
    network = fit_language([t for t, _ in rows[:120]], [k for _, k in rows[:120]])
    found = with_language(spark.createDataFrame(rows[120:], "text string, lang string"), network).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert {r["lang_pred"] for r in with_language(documents, network).collect() if not (r["text"] or "").strip()} == {"und"}
    assert {r["lang_pred"] for r in with_language(documents, None).collect()} == {"und"}


def test_quality_draw(spark, documents):
    rng = random.Random(6)
    texts = [" ".join(w + ("%%%" if k % 5 == 0 else "") for w in words(rng, "aa", 80)) for k in range(300)]
    docs = spark.createDataFrame([(k, t, 0.1) for k, t in enumerate(texts)], "doc_id bigint, text string, log_weight double")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(200)], "doc_id bigint, quality int")
    kept = select_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k in range(300) if k % 5}
    assert select_documents(documents, labels.limit(0)).count() == 12


def test_decision_list():
    rng = np.random.default_rng(1)
    x = {"a": rng.random(900), "b": rng.random(900)}
    bad = (x["a"] > 0.7) & (x["b"] <= 0.5)
    rules = learn_decision_list(x, bad)
    found = np.zeros(900, bool)
    for rule in rules:
        found |= np.logical_and.reduce([c.holds(x) for c in rule])
    assert (found == bad).mean() > 0.97
    assert learn_decision_list(x, np.zeros(900, bool)) == []


def test_main_text(spark):
    """A made-up page with the usual parts around its article."""
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice"><p>We use cookies, sorry. Please, accept.</p></div>
    <article><h1>A title</h1><p>First &amp; second, a <b>b</b>old
    word.<p>Last one, here.<form>Search</form><div class="comments"><p>Nice, very nice. Yes!</p></div></article>
    <aside><p>Related, things. To read.</p></aside><footer>&copy; someone, 2020.</footer></body></html>"""
    assert main_text(page) == "A title First & second, a bold word. Last one, here."
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "plain, text"), (4, "<p>a < b"), (5, "<!-- open"), (6, "<div>" * 3000 + "deep")], "page_id int, html string")
    assert [r["text"] for r in with_main_text(odd).orderBy("page_id").collect()] == ["", "", "plain, text", "a < b", "", "deep"]


PARAGRAPHS = [f"<p>Part {k} of a made-up text, with a few words, commas, and a full stop.</p>" for k in range(10)]


def test_article_inside_a_wrapper_named_after_another_part():
    """Made-up pages whose layout elements are named after the sidebar beside the article."""
    text = " ".join(p[3:-4] for p in PARAGRAPHS)
    side = '<div class="sidebar"><p>Other things, to read. Now.</p></div>'
    for body in (f"<article>{''.join(PARAGRAPHS)}</article>", f"<div>{''.join(PARAGRAPHS)}</div>"):
        assert main_text(f'<div class="site has-sidebar"><div class="content-sidebar-wrap">{body}{side}</div></div>') == text


def test_text_in_sibling_elements_is_kept_whole():
    """A made-up page without an article element, its text in two sections of unequal length."""
    page = f"<body><nav>Menu</nav><div><section>{''.join(PARAGRAPHS[:7])}</section><section>{''.join(PARAGRAPHS[7:])}</section></div></body>"
    assert main_text(page) == " ".join(p[3:-4] for p in PARAGRAPHS)
