"""How far the sources of each language differ in their words.

Words are counted where the documents are read, and stored once with their text.
What is shuffled after that is a digest of fixed width for each word. The least
and the greatest text behind a digest show whether two words share it; such words
are counted again by their text. Only the words that a report names get their
text back.

Two sources differ by the sum of ``(p - q)^2 / (p + q)`` over the words of their
language. All words that a source lacks have one and the same share there, so
only words that both sources hold are joined; the rest is summed per share.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.llm.tables import read
from audience_engine.llm.workers import share
from audience_engine.operators.lineage import checked_broadcast
from audience_engine.session import work_path

LEAST_DOCUMENTS, TOP_TERMS = 10, 10
# Words that a task counts before it hands them on, and digests or sources that may be sent to every executor.
COUNTED_AT_ONCE, MOST_BROADCAST = 300_000, 1_000_000
# Keeps letters and all bytes of characters beyond ASCII, turns A-Z to lower case and everything else to spaces.
TO_WORDS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("count", pa.int64()), ("documents", pa.int64())])
TERM = ["lang", "digest", "exact"]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per source, in parts of bounded size; a row without a word stands for the source."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def counted():
        for (lang, source), found in counts.items():
            terms = list(found)
            yield pa.record_batch([
                pa.array([lang] * (len(terms) + 1)), pa.array([source] * (len(terms) + 1)),
                pa.array([None, *terms], pa.binary()).cast(pa.string()), pa.array([0, *found.values()], pa.int64()),
                pa.array([0, *map(documents[lang, source].__getitem__, terms)], pa.int64())], schema=COUNTED)
        counts.clear()
        documents.clear()

    for batch in batches:
        for text, *group in zip(*(column.to_pylist() for column in batch.columns)):
            words, group = text.translate(TO_WORDS).split(), tuple(group)
            counts[group].update(words)
            documents[group].update(set(words))
        if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
            yield from counted()
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a word, in whole billionths and never 0."""
    return F.lit(1).cast("bigint") + F.call_function(
        "div", F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2), total + 2 * terms)


def _apart(p: Column | str, q: Column | str) -> Column:
    """What a word with the shares ``p`` and ``q`` adds to the difference of two sources."""
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def _kept_terms(counted: DataFrame, path: str, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """The counts of all words with enough documents in their language, and the text of each digest."""
    spark = counted.sparkSession

    def enough(rows: DataFrame, *term: str) -> DataFrame:
        sources = rows.groupBy("lang", "source", *term).agg(F.sum("count").alias("count"),
                                                            F.sum("documents").alias("documents"))
        spread = F.sum("documents").over(Window.partitionBy("lang", *term))
        return sources.where("count > 0").withColumn("spread", spread).where(F.col("spread") >= least_documents)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    words = counted.where("term is not null")
    by_digest = stored(enough(words.select("lang", "source", "digest", "count", "documents")
                              .repartition("lang", "digest"), "digest")
                       .select("lang", "source", "digest", F.lit("").alias("exact"), "count"), "kept")
    texts = stored(words.select("digest", "term")
                   .join(checked_broadcast(by_digest.select("digest").distinct(), MOST_BROADCAST), "digest", "left_semi")
                   .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "texts")
    clashing = texts.where("term != last").select("digest")
    if clashing.isEmpty():
        return by_digest, texts
    split = (enough(words.join(clashing, "digest", "left_semi").withColumnRenamed("term", "exact"), "digest", "exact")
             .select(*by_digest.columns))
    return stored(by_digest.join(clashing, "digest", "left_anti").unionByName(split), "split"), texts


def _differences(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each two sources of a language, in both directions."""
    other = sources.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    second = shares.select(*TERM, F.col("source").alias("item"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    neither = sources.join(other, "lang").where("source < item").select(
        "lang", "source", "item", (F.coalesce(F.col("terms") * _apart("p0", "q0"), F.lit(0))).alias("value"))
    one = (shares.groupBy("lang", "source", "p", "p0").count().join(other, "lang").where("source != item")
           .select("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"),
                   (F.col("count") * (_apart("p", "q0") - _apart("p0", "q0"))).alias("value")))
    both = shares.join(second, TERM).where("source < item").select(
        "lang", "source", "item",
        (_apart("p", "q") - _apart("p", "q0") - _apart("p0", "q") + _apart("p0", "q0")).alias("value"))
    pairs = neither.unionByName(one).unionByName(both).groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    return pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by their words.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored
    and NULL is read as the empty text. Words are runs of letters and of
    characters beyond ASCII; those in fewer than ``least_documents`` documents
    of a language are left out. Returns ``lang, source, part, item, value,
    rank``: part ``pair`` ranks all other sources of the language by how much
    they differ, part ``term`` the words that mark the source most. A source
    without words is compared too; an empty table gives no rows. Repeated rows
    count as often as they come.
    """
    spark = docs.sparkSession
    share(spark, None)
    path = work_path(spark, "source-terms")
    text, lang, source = (F.coalesce(c, F.lit("")) for c in ("text", "lang", "source"))
    (docs.select(text.cast("binary").alias("text"), lang.alias("lang"), source.alias("source"))
     .mapInArrow(_count_words, "lang string, source string, term string, count bigint, documents bigint")
     .withColumn("digest", F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits))
     .write.parquet(f"{path}/counted"))
    counted = spark.read.parquet(f"{path}/counted")
    kept, texts = _kept_terms(counted, path, least_documents)

    whole = kept.groupBy(*TERM).agg(F.sum("count").alias("count"))
    langs = whole.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count("*").alias("terms"))
    (counted.where("term is null").select("lang", "source").distinct()
     .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
     .join(langs, "lang", "left").fillna(0, ["total", "lang_total", "terms"])
     .withColumn("p0", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))))
     .write.parquet(f"{path}/sources"))
    sources = spark.read.parquet(f"{path}/sources")
    shares = (kept.join(checked_broadcast(sources, MOST_BROADCAST), ["lang", "source"])
              .withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms"))))

    pairs = _differences(shares, checked_broadcast(sources, MOST_BROADCAST))
    marked = (shares.join(whole.withColumnRenamed("count", "lang_count"), TERM)
              .withColumn("q", _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))).where("p > q")
              .select("lang", "source", "digest", "exact", _apart("p", "q").alias("value")))
    by_source = Window.partitionBy("lang", "source")
    # Ties stay until the words' texts can settle them.
    first = (marked.withColumn("rank", F.rank().over(by_source.orderBy(F.desc("value")))).where(F.col("rank") <= top_terms)
             .join(texts, "digest").withColumn("item", F.when(F.col("exact") == "", F.col("term"))
                                               .otherwise(F.col("exact"))))
    rank = F.row_number().over(by_source.orderBy(F.desc("value"), "item"))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
            .unionByName(first.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank"))
                         .where(F.col("rank") <= top_terms)))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The difference of all sources of the stored documents, and the words that mark each source."""
    return source_divergence(read(spark, root, "documents", "text", "lang", "source"))


# The same report as a DuckDB statement over the table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words FROM documents
), w AS (SELECT id, lang, source, unnest(words) AS term FROM d),
k AS (SELECT lang, term, count(*) AS lang_count FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 10),
l AS (SELECT lang, sum(lang_count) AS n, count(*) AS v FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL),
a AS (SELECT g.lang, g.source, k.term, k.lang_count, coalesce(c.n, 0) AS n FROM g JOIN k USING (lang)
      LEFT JOIN c USING (lang, source, term)),
p AS (SELECT a.lang, a.source, term, a.n, 1 + 1000000000::HUGEINT * (a.n + 2)
        // (sum(a.n) OVER (PARTITION BY a.lang, a.source) + 2 * l.v) AS p,
        1 + 1000000000::HUGEINT * (lang_count + 2) // (l.n + 2 * l.v) AS q FROM a JOIN l USING (lang)),
pairs AS (SELECT x.lang, x.source, y.source AS item, 'pair' AS part, coalesce(sum((px.p - py.p) * (px.p - py.p) // (px.p + py.p)), 0) AS value
  FROM g x JOIN g y ON x.lang = y.lang AND x.source != y.source
  LEFT JOIN p px ON px.lang = x.lang AND px.source = x.source
  LEFT JOIN p py ON py.lang = y.lang AND py.source = y.source AND py.term = px.term GROUP BY ALL),
terms AS (SELECT lang, source, term AS item, 'term' AS part, (p - q) * (p - q) // (p + q) AS value FROM p WHERE n > 0 AND p > q),
r AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
      FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INT) AS rank FROM r
WHERE part = 'pair' OR rank <= 10
"""
