"""Quality rules: plain counts, then how far a text strays from its language.

A document first has to pass two count rules.  What passes is compared with
its language: the mix of character classes and the mix of common words, each
by the Jensen-Shannon distance to the mix over all documents of the language.
Short texts say little about either mix, so each comparison needs a minimum
amount of text and passes below it.

Everything is native Spark.  The texts are read once and reduced to a few
counts per document, from which the language references are summed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.operators.materialize import write_shared

WHITE_SPACE = r"[\t-\r ]+"
NOT_WHITE_SPACE = r"[^\t-\r ]"
SYMBOLS = "[#*$%&|<>]"
# Patterns of rarer character classes; all other characters of words are one more class.
CLASSES = (r"\p{Lu}", r"[0-9]", SYMBOLS, r"[\p{P}&&[^#*%&]]")
# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for was on are as with be at by this from or an not have but which you "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat "
    "el los y del las con una su para al lo como o pero sus le ha me si sin sobre").split()

# Stands for all other words in the mix of common words.
OTHER_WORDS = ""

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Farthest distances (square root of the divergence in bits, 0 to 1) that a document may keep from its language.
MAX_CLASS_DISTANCE = 0.22
MAX_WORD_DISTANCE = 0.28
# Characters and words that a text needs before the mixes are judged.
MIN_CHARS = 200
MIN_MIXED_WORDS = 60
# A table of languages below this many rows is broadcast.
BROADCAST_LANGUAGES = 10_000


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: word, symbol and repeat counts, character classes and common words.

    A word is a run of characters other than the six ASCII white-space ones; a
    null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("bigint")
    rows = docs.select("doc_id", "lang", text.alias("text"),
                       F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"))
    triple = lambda words: F.transform(
        F.arrays_zip(*(F.slice(words, i, F.size(words) - 2) for i in (1, 2, 3))), lambda window: F.xxhash64(window))
    rows = rows.select(
        "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.array(*map(count, CLASSES)).alias("rare"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_WHITE_SPACE)).alias("lines"),
        F.when(F.size("words") >= 3, triple(F.col("words"))).otherwise(F.array().cast("array<bigint>")).alias("triples"),
        F.sort_array(F.filter(F.split(F.lower("text"), WHITE_SPACE), lambda word: word.isin(COMMON_WORDS))).alias("common"))
    # Only texts in which a triple comes back need its places.
    placed = F.sort_array(F.transform("triples", lambda triple, i: F.struct(triple.alias("triple"), i.alias("place"))))
    rows = rows.select(
        "*", F.array_distinct("common").alias("distinct"),
        F.when(F.size(F.array_distinct("triples")) < F.size("triples"), placed)
        .otherwise(F.array().cast("array<struct<triple: bigint, place: int>>")).alias("placed"))
    same = lambda entry, i: entry["triple"] == F.get(F.col("placed"), i)["triple"]
    again = F.filter("placed", lambda entry, i: F.coalesce(same(entry, i - 1), F.lit(False))
                     | F.coalesce(same(entry, i + 1), F.lit(False)))
    rows = rows.select("*", F.sort_array(F.transform(again, lambda entry: entry["place"])).alias("places"))
    # Each repeated window adds the words up to the next one, three at most.
    covered = F.aggregate(F.transform("places", lambda place, i: F.least(
        F.coalesce(F.get(F.col("places"), i + 1) - place, F.lit(3)), F.lit(3))), F.lit(0), lambda a, b: a + b)
    stop = lambda i: F.coalesce(F.array_position("common", F.get(F.col("distinct"), i + 1)), F.size("common") + 1)
    classes = F.concat("rare", F.array(F.greatest(
        F.col("word_chars") - reduce(Column.__add__, [F.get("rare", F.lit(i)) for i in range(len(CLASSES))]), F.lit(0))))
    return rows.select(
        "doc_id", "lang", "n_words", "word_chars", F.get("rare", F.lit(CLASSES.index(SYMBOLS))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        covered.cast("bigint").alias("n_repeat_words"), classes.alias("classes"),
        F.array_append(F.transform("distinct", lambda word, i: F.struct(
            word.alias("word"), (stop(i) - F.array_position("common", word)).cast("bigint").alias("times"))),
            F.struct(F.lit(OTHER_WORDS).alias("word"), (F.col("n_words") - F.size("common")).alias("times"))).alias("common"))


def language_references(counts: DataFrame) -> DataFrame:
    """Per language: the share of each character class, and how often each common word occurs."""
    sums = counts.groupBy("lang").agg(F.array(*(F.sum(F.get("classes", F.lit(i))) for i in range(len(CLASSES) + 1)))
                                      .alias("sums"))
    words = (counts.select("lang", F.explode("common").alias("entry")).groupBy("lang", "entry.word")
             .agg(F.sum("entry.times").alias("times"))
             .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", "times"))).alias("word_sums")))
    return (sums.alias("s").join(words.alias("w"), F.col("s.lang").eqNullSafe(F.col("w.lang")), "left")
            .select(F.col("s.lang").alias("reference"), _shares(F.col("sums")).alias("class_shares"),
                    "word_sums", _total(F.map_values("word_sums")).alias("word_total")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _shares(values: Column) -> Column:
    return F.transform(values, lambda value: value / F.greatest(_total(values), F.lit(1.0)))


def _half_divergence(one: Column, other: Column) -> Column:
    """Terms of the Jensen-Shannon divergence, in bits, of one value with these two shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    return (part(one, other) + part(other, one)) / 2


def judge(counts: DataFrame, references: DataFrame) -> DataFrame:
    """Add the distances, ``base_failed`` and ``kept`` to :func:`text_counts`."""
    if references.count() <= BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    own = lambda entry: entry["times"] / F.greatest("n_words", F.lit(1))
    reference = lambda entry: F.coalesce(F.try_element_at("word_sums", entry["word"]), F.lit(0)) / F.col("word_total")
    root = lambda divergence: F.sqrt(F.least(F.greatest(divergence, F.lit(0.0)), F.lit(1.0)))
    summed = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    # Words that the text lacks add half their share.
    word_divergence = summed(F.transform("common", lambda e: _half_divergence(own(e), reference(e)) - reference(e) / 2)) + 0.5
    rows = (counts.join(references, F.col("lang").eqNullSafe(F.col("reference")), "left")
            .withColumn("class_distance", F.when(F.col("word_chars") >= MIN_CHARS, root(summed(
                F.zip_with(_shares(F.col("classes")), "class_shares", _half_divergence)))))
            .withColumn("word_distance", F.when(F.col("n_words") >= MIN_MIXED_WORDS, root(word_divergence)))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))
    near = (F.coalesce(F.col("class_distance") <= MAX_CLASS_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
    return rows.withColumn("kept", ~F.col("base_failed") & near)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, distances and whether to keep it.

    A null language is a language of its own.  Rows are never merged, so
    repeated rows and null ids each get their verdict.
    """
    counts = write_shared(text_counts(docs))
    return judge(counts, language_references(counts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
