import pytest

ODD = [None, "", " ", "One.", "Tie, tie.", "Tie, tie.", "\n\n", "x" * 70_000, "word " * 9_000, "ß 中文 ́ 🏽"]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up rows: nulls, empty and very long texts, repeated rows, and a column named like a result."""
    rows = [(i, t, "en", "s", 1, 0.5) for i, t in enumerate(ODD)] + [(None, None, None, None, None, None), (3, "One.", "en", "s", 1, 0.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score double")
