"""Quality rules: how far a document's writing is from its language's.

Two histograms describe a text: its characters by class and its words by a list of
common words. Each is compared with the same histogram of all documents of the
language by the Jensen-Shannon distance; a document beyond the limit in either is
rejected. Short texts have ragged histograms: the character test needs a least length,
and the limit of the word test falls with the number of words.
Plain base rules reject very short texts and texts that repeat themselves.

Everything is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.words import words
from shoal.session import materialize

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is",
    "de", "la", "le", "et", "les", "des",
    "der", "die", "und", "den", "das", "zu",
    "el", "que", "y", "los", "en", "a",
)
LEAST_WORDS, MOST_REPEATED, WINDOW = 20, 0.30, 8
#: Largest Jensen-Shannon distance (0 to 1) to the language, and the least length for the test.
CHARACTER_LIMIT, LEAST_CHARACTERS = 0.30, 200
#: The same for common words: a margin, and the distance by chance alone times the root of the number of words.
WORD_MARGIN, WORD_NOISE = 0.08, 1.4
#: Words from which a text helps to describe the common words of its language.
LEAST_DESCRIBING_WORDS = 200


def word_limit(n_words: Column) -> Column:
    """Largest distance of the common words of a text of ``n_words`` words."""
    return WORD_MARGIN + WORD_NOISE / F.sqrt(n_words)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(found: Column) -> Column:
    """Words of the array that lie in a window of 8 words found twice or more in it."""
    size = F.size(found)

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            def twice(x: Column, j: Column) -> Column:
                return x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"])

            return F.array_sort(F.transform(F.filter(s, twice), lambda x: x["i"]))

        def union(p: Column) -> Column:
            steps = F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

        repeats = _let(ordered, lambda s: _let(starts(s), union))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(repeats)

    def hashed(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), size - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    windows = _let(F.transform(found, lambda w: F.xxhash64(w)), hashed)
    return F.when(size < WINDOW, 0).otherwise(_let(windows, covered))


def text_facts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` and the
    histograms ``_characters`` and ``_common``. Input columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    common = F.filter("_words", lambda w: w.isin(*COMMON_WORDS))

    def counts(hits: Column) -> Column:
        return F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda c: F.size(F.filter(hits, lambda w: w == c)))

    def matches(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def characters(c: Column) -> Column:
        """Capitals, digits, marks, symbols and white space; the others; bytes beyond one a character."""
        some = [c["capitals"], c["digits"], c["marks"], c["symbols"], c["all"] - c["in_words"]]
        return F.array(*some, c["all"] - reduce(Column.__add__, some), c["bytes"] - c["all"])

    parts = F.struct(
        matches("[A-Z]").alias("capitals"), matches("[0-9]").alias("digits"),
        matches("[.,;:!?'\"()-]").alias("marks"), matches(f"[{SYMBOLS}]").alias("symbols"),
        F.length(F.array_join("_words", "")).alias("in_words"), F.length(text).alias("all"),
        F.octet_length(text).alias("bytes"),
    )
    facts = docs.withColumn("_words", words("text")).withColumns(
        {
            "_parts": parts,
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
            "_common": _let(common, counts),
        }
    )
    return facts.withColumns(
        {
            "word_chars": F.col("_parts.in_words").cast("long"),
            "n_symbols": F.col("_parts.symbols").cast("long"),
            "_characters": characters(F.col("_parts")),
            "_common": F.concat("_common", F.array(F.size("_words") - F.aggregate("_common", F.lit(0), lambda a, x: a + x))),
        }
    ).drop("_words", "_parts")


def _shares(histogram: str) -> Column:
    total = F.aggregate(histogram, F.lit(0), lambda a, x: a + x)
    return F.transform(histogram, lambda x: x / F.greatest(total, F.lit(1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares: 0 for equal ones, 1 for disjoint ones."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge(facts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Facts with ``character_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    ``corpus`` has the facts of all documents, which describe the languages; it is read
    twice, so it should be a written table. A language is
    described by all its documents that are long enough, each with equal
    weight; documents without a language, or of one without such documents, are
    compared with all documents together. A distance is null where the text is too
    short for it, and then rejects nothing.
    """
    long_enough = F.aggregate("_characters", F.lit(0), lambda a, x: a + x) >= LEAST_CHARACTERS
    # for each histogram: texts that are compared, texts that describe their language, length
    tests = {
        "_characters": (long_enough, long_enough, 7),
        "_common": (F.col("n_words") >= LEAST_WORDS, F.col("n_words") >= LEAST_DESCRIBING_WORDS, len(COMMON_WORDS) + 1),
    }
    shares = corpus.select("lang", *[F.when(ok, _shares(h)).alias(h) for h, (_, ok, _) in tests.items()])
    means = [F.array(*[F.avg(F.col(h)[i]) for i in range(n)]).alias(f"{h}_mean") for h, (_, _, n) in tests.items()]
    # one row for each language
    by_language = shares.where("lang is not null").groupBy(F.col("lang").alias("_lang")).agg(*means)
    found = facts.join(F.broadcast(by_language), F.col("lang") == F.col("_lang"), "left")
    overall = dict(zip(tests, shares.agg(*means).first()))

    def distance(h: str) -> Column:
        everyone = F.array(*[F.lit(x).cast("double") for x in overall[h]])
        mean = F.when(F.col(f"{h}_mean")[0].isNotNull(), F.col(f"{h}_mean")).otherwise(everyone)
        return F.when(tests[h][0], jensen_shannon(_shares(h), mean))

    repeated = 100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words")
    near = (F.coalesce("character_distance", F.lit(0.0)) <= CHARACTER_LIMIT) & (
        F.coalesce(F.col("word_distance") <= word_limit(F.col("n_words")), F.lit(True))
    )
    return (
        found.withColumns({"character_distance": distance("_characters"), "word_distance": distance("_common")})
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
        .withColumn("kept", ~F.col("base_failed") & near)
        .drop("_lang", *[f"{h}{e}" for h in tests for e in ("", "_mean")])
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and write like their language."""
    plain = docs.select(*[F.col(f"`{c}`").alias(f"_in_{c}") for c in docs.columns], "text", "lang")
    # the histograms alone are written; the text is read a second time instead of copied
    corpus = text_facts(docs.select("text", "lang")).select("lang", "n_words", "_characters", "_common")
    judged = judge(text_facts(plain), materialize(corpus, "text-histograms")).where("kept")
    return judged.select(*[F.col(f"`_in_{c}`").alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality facts and verdicts of all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    facts = materialize(text_facts(docs).drop("text"), "text-facts")
    return judge(facts, facts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )
