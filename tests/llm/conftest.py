from __future__ import annotations

import pytest


@pytest.fixture()
def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like the operators' own. Made up for the tests."""
    rows = [
        (1, "Alpha beta gamma delta", "en", "a", 0), (1, "Alpha beta gamma delta", "en", "a", 0), (2, None, None, None, None),
        (None, "", "en", "a", 1), (3, "   \n\t ", "de", None, 2), (4, "x" * 50_000, "en", "b", 3), (5, "word " * 3000, "en", "b", 4),
        (6, "Grüße, 42 ΣΑΣ é ｘ <|endoftext|> it's", "de", "b", 5),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long")
