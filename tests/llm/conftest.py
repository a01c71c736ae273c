import pytest
from pyspark.sql import functions as F

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "The  cat\n sat, on\tthe mat. ", "naïve café — ok", "<|endoftext|> x", "▁mark ▁",
    "a b c d e f g h i j\n" * 6, "word " * 3000, "x" * 5000, "same text twice over here", "same text twice over here",
    "\n".join(["one", "two,"] * 50_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty and long texts, repeated rows, ids and names that clash."""
    rows = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None)[i % 3], i) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5], (None, "a text without an id", "en", "a", None), (3, "another text with id three", "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")
    return docs.withColumns({"kept": F.lit(7), "slot": F.lit(8), "fp": F.lit(9), "score": F.lit(1), "words": F.lit("w")}).repartition(3)
