"""How the sources of a language differ in their words.

Every source of a language gives each of the language's terms a smoothed
probability.  Where two probabilities ``p`` and ``q`` meet, ``(p - q)² / q`` says how
far the first departs from the second.  Summed over all terms this compares whole
sources; term by term it names the words a source overuses most.

Ranking all terms of all sources would sort nearly the whole vocabulary once for
each source.  A term can only rank high if few terms beat it in every respect: at
least as frequent in the source, at most as frequent in the language, and earlier
in UTF-8.  So tasks first keep only the skyband of their terms, those beaten in
this way by fewer than ``k`` others.  The skyband of several skybands is that of all
their terms, and it holds the first ``k`` ranks, which are then worked out exactly.

Probabilities are whole numbers of billionths and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value
from orderscope.operators.materialize import write_shared

ship_by_value(__name__)

TOP_TERMS = 200
LEAST_DOCUMENTS = 3
UNIT = 1_000_000_000
# Terms whose counts over all sources are compared at once.
CHUNK_TERMS = 4096
# Different terms a task counts before it hands them on.
HELD_TERMS = 500_000
# Bytes of a text taken apart at once.
SLICE_BYTES = 1 << 20
# Tasks that merge the skybands of one source.
MERGES = 16

# Bytes by what they count as: letters A to Z in lower case, other letters and all bytes beyond ASCII as they are, the rest as space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in lists of bounded size, none cut in two."""
    start = 0
    while start < len(text):
        end = start + SLICE_BYTES
        while end < len(text) and TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: occurrences and documents of each term by language and source.

    Each language and source also comes with a null term, so that those without terms are known.
    """
    counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = [None, *found]
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(terms), "source": [source] * len(terms),
                "term": pa.array(terms, pa.binary()).cast(pa.string()), "n": pa.array([0, *found.values()], pa.int64()),
                "documents": pa.array([0, *map(documents[lang, source].__getitem__, found)], pa.int64())})

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            found, seen = counts[lang, source], set()
            before = len(found)
            for words in words_of(text):
                found.update(words)
                seen.update(words)
            documents[lang, source].update(seen)
            held += len(found) - before
            if held > HELD_TERMS:
                yield from hand_on()
                counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from hand_on()


def probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability in billionths, from 1 up."""
    scaled = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return (F.call_function("div", scaled, (total + terms).cast("decimal(20,0)")) + 1).cast("bigint")


def skyband(count: np.ndarray, language_count: np.ndarray, k: int) -> np.ndarray:
    """Places of the points beaten by fewer than ``k`` others; of two points the earlier one is earlier in UTF-8.

    One point beats another if its count is no lower, its language count no
    higher and its place earlier.
    """
    order = np.lexsort((np.arange(len(count)), language_count, -count))
    # Among points that are alike in both counts only the first k can stay.
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(count[order]) != 0) | (np.diff(language_count[order]) != 0)
    starts = np.flatnonzero(new)
    order = order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < k]
    kept = order[:0]
    # Whatever beats a point comes before it in this order, and k of those that beat it are in the skyband if any k do.
    for start in range(0, len(order), 256):
        these = order[start:start + 256]
        beaten = ((language_count[kept] <= language_count[these][:, None]) & (kept < these[:, None])).sum(axis=1)
        these = these[beaten < k]
        both = (language_count[these] <= language_count[these][:, None]) & (these < these[:, None])
        earlier = np.tri(len(these), k=-1, dtype=bool)
        beaten = beaten[beaten < k] + (both & earlier).sum(axis=1)
        kept = np.concatenate([kept, these[beaten < k]])
    return np.sort(kept)


def skybands(k: int):
    """For ``mapInArrow``: the skyband of each group's terms, rows coming sorted by group and term."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        for batch in batches:
            if not len(batch):
                continue
            lang, source = (batch[name].to_numpy(zero_copy_only=False) for name in ("lang", "source"))
            cuts = [0, *(np.flatnonzero((lang[1:] != lang[:-1]) | (source[1:] != source[:-1])) + 1), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                piece = pa.Table.from_batches([batch.slice(start, end - start)])
                if open_ is not None and open_[0] == (lang[start], source[start]):
                    piece = pa.concat_tables([open_[1], piece])
                elif open_ is not None:
                    yield from open_[1].to_batches()
                keep = skyband(piece["n"].to_numpy(), piece["language_n"].to_numpy(), k)
                open_ = (lang[start], source[start]), piece.take(keep).combine_chunks()
        if open_ is not None:
            yield from open_[1].to_batches()

    return of_partition


def compare_sources(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: what a chunk of terms adds to the divergence of each source of a language from each other one."""
    for batch in batches:
        for lang, sources, terms in zip(*batch.columns):
            names, unseen = sources.values.field("source"), sources.values.field("unseen").to_numpy()
            by_source = terms.values if terms.is_valid else pa.array([], batch.schema.field("terms").type.value_type)
            p, seen = np.tile(unseen, (len(by_source), 1)), by_source.flatten()
            term = np.repeat(np.arange(len(by_source)), by_source.value_lengths().to_numpy())
            p[term, pc.index_in(seen.field("source"), value_set=names).to_numpy()] = seen.field("p").to_numpy()
            for q, other in zip(p.T, names):
                far = ((p - q[:, None]) ** 2 // q[:, None]).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(names)), names, pa.repeat(other, len(names)), pa.array(far)],
                                                 names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Divergence of every source from the others of its language, and the terms it overuses most.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, repeated
    rows count each, other columns are ignored.  Terms are runs of ASCII letters
    and of characters beyond ASCII, with A to Z in lower case.  A language keeps
    the terms found in ``least_documents`` of its documents.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 by
    falling value and then by item.  In part ``pair`` the items are all other
    sources of the language; in part ``term`` they are the ``top_terms`` first terms
    that the source uses more than its language does.
    """
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    counted = (docs.select(blank("lang"), blank("source"), blank("text").cast("binary"))
               .mapInArrow(count_terms, "lang string, source string, term string, n long, documents long"))
    by_source = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    terms = write_shared(by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("language_n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("by_source"))
        .where(F.col("term").isNull() | (F.col("documents") >= least_documents)))

    languages = terms.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("language_n").alias("language_total"))
    each = terms.select("lang", "term", "language_n", F.inline("by_source"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(languages, "lang")
    known = write_shared(each.where("term is not null").join(totals, ["lang", "source"]).select(
        "lang", "source", "term", "n", "language_n", probability(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        probability(F.col("language_n"), F.col("language_total"), F.col("terms")).alias("q")))
    return _pairs(totals, known).unionByName(_terms(known, top_terms))


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def _pairs(totals: DataFrame, known: DataFrame) -> DataFrame:
    """Part ``pair``: each task compares all sources of a language on some of its terms."""
    chunks = F.lit(max(1, -(-known.select("lang", "term").distinct().count() // CHUNK_TERMS))).cast("bigint")
    unseen = F.when(F.col("terms") > 0, probability(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    languages = (totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", unseen.alias("unseen")))).alias("sources"))
                 .select("lang", "sources", F.explode(F.sequence(F.lit(0).cast("bigint"), chunks - 1)).alias("chunk")))
    terms = (known.groupBy("lang", "term", F.pmod(F.xxhash64("term"), chunks).alias("chunk"))
             .agg(F.collect_list(F.struct("source", "p")).alias("by_source"))
             .groupBy("lang", "chunk").agg(F.collect_list("by_source").alias("terms")))
    added = (languages.join(terms, ["lang", "chunk"], "left").select("lang", "sources", "terms")
             .mapInArrow(compare_sources, "lang string, source string, item string, value long"))
    summed = added.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(summed).select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")


def _terms(known: DataFrame, top_terms: int) -> DataFrame:
    """Part ``term``: skybands of parts of the terms, merged, then ranked."""
    more = known.where("p > q")
    for salted in (False, True):
        if salted:
            more = more.repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGES)))
        more = more.sortWithinPartitions("lang", "source", "term").mapInArrow(skybands(top_terms), known.schema)
    # At most a billion billionths squared: fits 64 bits.
    value = F.expr("(p - q) * (p - q) div q")
    return (_ranked(more.select("lang", "source", F.col("term").alias("item"), value.alias("value"))).where(F.col("rank") <= top_terms)
            .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
