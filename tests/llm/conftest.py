import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, keep string, part string"

# Made-up documents with odd cases: null and empty texts, white space only, copies, a
# repeated row, a row without a doc_id, and columns whose names operators might use.
LONG = " ".join(f"word{i}" for i in range(4000))
PASSAGE = " ".join(f"shared{i}" for i in range(40))
ROWS = [
    (1, "A first line here\nsecond line of text", "en", "a", "x", "p"),
    (2, "  a FIRST line here \nanother line of text", "en", "a", None, "p"),
    (3, None, "en", None, "x", None),
    (4, "", None, "b", "x", "p"),
    (5, " \t\n\x0b ", "fr", "b", "x", "p"),
    (6, LONG, "en", "c", "x", "p"),
    (7, LONG + " more", "en", "c", "x", "p"),
    (8, LONG, "en", "a", "x", "p"),
    (9, f"before {PASSAGE} after", "en", "a", "x", "p"),
    (10, f"{PASSAGE}é {PASSAGE}", "de", "b", "x", "p"),
    (11, "same same " * 50, "en", "b", "x", "p"),
    (12, "Été, où? l'œuvre\nsecond line of text\nsecond line of text", "fr", "a", "x", "p"),
    (12, "Été, où? l'œuvre\nsecond line of text\nsecond line of text", "fr", "a", "x", "p"),
    (None, "second line of text", "en", "a", "x", "p"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
