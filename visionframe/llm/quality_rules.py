"""Quality rules for text: repetition counts and divergence from the language's usual histogram.

Two histograms describe a document: the share of each character class and the
share of each of the language's most common words.  A document whose
Jensen-Shannon distance to the references of its language is too large is not
ordinary prose of that language.  All of it is one projection of Spark
expressions over the documents: no shuffle, no join, no Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.vectors import let
from visionframe.llm.rows import boxed, table

WINDOW = 5  # words in a repeated passage
SYMBOLS = "[#*$%&|<>]"

#: Per language: about how many of 1,000 running words are each of its ten most common words, and how
#: many of 1,000 characters are capitals, symbols, non-ASCII letters and white space.
LANGUAGE_REFERENCES = {
    "en": (
        {"the": 60, "of": 30, "and": 28, "to": 26, "a": 22, "in": 20, "is": 11, "that": 11, "for": 9, "it": 9},
        (25, 1, 0, 165),
    ),
    "de": (
        {"der": 30, "die": 30, "und": 28, "in": 18, "den": 12, "von": 11, "zu": 11, "das": 11, "mit": 9, "ist": 9},
        (55, 1, 20, 145),
    ),
    "fr": (
        {"de": 50, "la": 28, "le": 24, "et": 22, "les": 20, "des": 17, "en": 14, "un": 12, "du": 12, "une": 10},
        (25, 1, 40, 165),
    ),
    "es": (
        {"de": 60, "la": 37, "que": 30, "el": 28, "en": 26, "y": 25, "a": 20, "los": 16, "se": 13, "del": 11},
        (25, 1, 25, 170),
    ),
}


def words_of(text: Column) -> Column:
    """The runs of characters other than space and the control characters 9 to 13."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.transform(lines, lambda x: F.xxhash64(x)), lambda h: F.size(h) - F.size(F.array_distinct(h))).cast("long")


def repeated_words(hashes: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur at least twice, from the words' hashes.

    Equal windows become neighbours by sorting, so the cost is n log n even
    for a text that only repeats itself; texts without repeats skip the sort.
    """
    windows = F.when(
        F.size(hashes) >= WINDOW,
        F.transform(
            F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)),
            lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
        ),
    )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("window"), i.alias("place"))))
        again = let(
            ordered,
            lambda o: F.transform(
                F.filter(
                    o,
                    lambda x, i: x["window"].eqNullSafe(F.get(o, i - 1)["window"])
                    | x["window"].eqNullSafe(F.get(o, i + 1)["window"]),
                ),
                lambda x: x["place"],
            ),
        )
        return let(
            F.sort_array(again),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    return F.coalesce(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0))), F.lit(0)
    ).cast("long")


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as arrays of counts."""

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def shares(values):
        return let(values, lambda v: let(total(v), lambda n: F.transform(v, lambda x: x / n)))

    def part(p, q):
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    divergence = total(F.zip_with(shares(counts), shares(reference), lambda p, q: (part(p, q) + part(q, p)) / 2))
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _reference(language: Column, references: Mapping, part) -> Column:
    """The array ``part`` gives for the row's language; null for a language without a reference."""
    found = F.lit(None)
    for name, reference in references.items():
        found = F.when(language == name, F.array(*part(*reference))).otherwise(found)
    return found


def _with_rest(values) -> list[Column]:
    return [F.lit(float(x)) for x in [*values, 1000 - sum(values)]]


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    references: Mapping = LANGUAGE_REFERENCES,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    compared_from: int = 25,
    max_class_distance: float = 0.2,
    max_word_distance: float = 0.45,
) -> DataFrame:
    """Judge every document; returns ``row`` (the input columns), the counts and the verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of the words in repeated passages.  ``kept``: not
    ``base_failed``, and neither histogram further from the language's than
    allowed.  Texts of fewer than ``compared_from`` words are too short for a
    fair histogram and are held to the base rules alone, as are texts whose
    language is null or has no reference (their distances are null).  A null
    or empty text has no words and fails the base rules; repeated rows are
    judged alike; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    language = F.col(lang_col)
    told = boxed(
        docs,
        body=text,
        words=words_of(text),
        common=_reference(language, references, lambda words, _: [F.xxhash64(F.lit(w)) for w in words]),
        usual_words=_reference(language, references, lambda words, _: _with_rest(words.values())),
        usual_classes=_reference(language, references, lambda _, classes: _with_rest(classes)),
    ).withColumn("hashes", F.transform("words", lambda x: F.xxhash64(x)))
    counted = told.select(
        "row",
        "common",
        "usual_words",
        "usual_classes",
        F.size("hashes").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("body")).alias("n_dup_lines"),
        # The partition number makes this projection a barrier: a filter on the verdict stays above it, so
        # Spark does not count everything a second time inside the filter.
        F.when(F.spark_partition_id() >= 0, repeated_words(F.col("hashes"))).alias("n_repeat_words"),
        F.length("body").alias("n_chars"),
        F.octet_length("body").alias("n_bytes"),
        F.regexp_count("body", F.lit("[A-Z]")).alias("n_capitals"),
        F.when(F.col("common").isNotNull(), F.filter("hashes", lambda x: F.array_contains("common", x))).alias("found"),
    )
    classes = F.array(
        F.col("n_capitals"),
        F.col("n_symbols"),
        F.least(F.col("n_bytes") - F.col("n_chars"), F.col("word_chars") - F.col("n_capitals") - F.col("n_symbols")),
        F.col("n_chars") - F.col("word_chars"),
    ).cast("array<double>")
    rest = F.greatest(F.lit(0.0), F.col("n_chars") - F.aggregate(classes, F.lit(0.0), lambda a, x: a + x))
    words = F.concat(
        F.transform("common", lambda w: F.size(F.filter("found", lambda x: x == w)).cast("double")),
        F.array((F.col("n_words") - F.size("found")).cast("double")),
    )
    compared = (F.col("n_words") >= compared_from) & F.col("common").isNotNull()
    judged = counted.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
        ).alias("base_failed"),
        F.when(compared, distance(F.concat(classes, F.array(rest)), F.col("usual_classes"))).alias("class_distance"),
        F.when(compared, distance(words, F.col("usual_words"))).alias("word_distance"),
    )
    usual = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality counts and whether a training corpus should keep it."""
    judged = judge_quality(table(spark, data_dir, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance",
    )
