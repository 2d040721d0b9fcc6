"""Passages of benchmark items inside documents.

Texts are compared by their runs of five words, in lower case and without
punctuation. A part of a document can only resemble an item if it shares such a
run with it, so those runs show where to look: at the window that has as many
words as the item and begins where the item would. Each window and each item
gets a 64-bit SimHash of its runs. A fingerprint is cut into one block more
than the number of bits that may differ, so that similar ones agree in at least
one block, where they meet. Items are dealt to shelves, and a window only visits
those of the items that it shares a run with. For these pairs the similarity of the runs, each
weighted by how often it occurs, is then computed exactly.

Everything runs as Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.llm.tables import read

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# Two texts of this similarity differ in about 10 bits, and in over 20 once in several thousand cases.
RADIUS = 20
BITS = 64
# Parts of the items that windows are compared with one by one.
SHELVES = 1 << 16
# Shingles of all items that may be sent to every executor, at 16 bytes each.
MOST_BROADCAST = 2_000_000


def _shingles(text: str) -> Column:
    """Hashes of all runs of five words, in order; the words are split once and bound to ``w``."""
    words = ", ".join(f"w[i + {k}]" for k in range(SHINGLE_WORDS))
    return F.expr(f"""flatten(transform(array(filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+'), x -> x != '')),
        w -> if(size(w) < {SHINGLE_WORDS}, array(), transform(sequence(0, size(w) - {SHINGLE_WORDS}),
                                                              i -> xxhash64({words})))))""")


def _fingerprints(shingles: DataFrame, *keys: str) -> DataFrame:
    """SimHash and weighted shingles of each group of ``(keys, shingle)`` rows.

    A shingle that occurs n times is n members of ``members``: its first
    occurrence, its second, and so on.
    """
    numbered = shingles.withColumn("n", F.row_number().over(Window.partitionBy(*keys, "shingle").orderBy("shingle")))
    votes = [F.sum(F.expr(f"if(shiftright(shingle, {b}) & 1 = 1, 1, -1)")).alias(f"_{b}") for b in range(BITS)]
    bits = " | ".join(f"if(_{b} > 0, shiftleft(1L, {b}), 0L)" for b in range(BITS))
    return (numbered.groupBy(*keys).agg(F.collect_list(F.xxhash64("shingle", "n")).alias("members"), *votes)
            .select(*keys, "members", F.expr(bits).alias("simhash")))


def _blocks(fingerprints: DataFrame) -> DataFrame:
    """One row for each block of a fingerprint, with its number and bits."""
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    cut = [F.struct(F.lit(k).alias("block"), F.expr(f"shiftrightunsigned(simhash, {a}) & {(1 << (b - a)) - 1}L")
                    .alias("bits")) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    return fingerprints.select("*", F.inline(F.array(*cut)))


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where ``docs`` (``doc_id``, ``text``) hold passages of ``items`` (``item_id``, ``text``).

    Returns ``doc_id, item_id, first_word, n_words, similarity`` of the most
    similar place for each pair of a document and an item, the first one among
    equals. Other columns are ignored; so are NULL texts, and items of fewer
    than five words, which are too short to tell a copy by. Rows that repeat an
    id and its text count once; different texts of one id are compared each.
    """
    known = (items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct()
             .select("item_id", F.xxhash64("text").alias("item_key"), _shingles("text").alias("s"))
             .where("size(s) > 0")
             .select("item_id", "item_key", F.pmod("item_key", F.lit(SHELVES)).cast("int").alias("shelf"),
                     F.size("s").alias("size"), F.posexplode("s").alias("at", "shingle")))
    wanted = known.select("shingle", "at", "size", "shelf").distinct()
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    texts = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
             .withColumn("key", F.xxhash64("text")))
    found = texts.select("doc_id", "key", F.posexplode(_shingles("text")).alias("pos", "shingle")).join(wanted, "shingle")
    starts = (found.groupBy("doc_id", "key", "size", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"))
              .agg(F.sort_array(F.collect_set("shelf")).alias("shelves")))

    places = starts.groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "size", "shelves")).alias("places"))
    # Repeated rows give the same windows, of which one is kept; that moves less than distinct texts would.
    windows = (texts.join(places, ["doc_id", "key"]).select("doc_id", "key", "places", _shingles("text").alias("s"))
               .select("doc_id", "key", F.expr("inline(transform(places, p -> struct(p.start, p.size, p.shelves, "
                                               "slice(s, p.start + 1, p.size) as part)))"))
               .dropDuplicates(["doc_id", "key", "start", "size"])
               .select("doc_id", "key", "start", "size", "shelves", F.explode("part").alias("shingle")))
    ours = (_blocks(_fingerprints(windows, "doc_id", "key", "start", "size", "shelves"))
            .select("*", F.explode("shelves").alias("shelf")))
    theirs = _blocks(_fingerprints(known.drop("at"), "item_id", "item_key", "shelf", "size")
                     .withColumnsRenamed({"members": "item_members"})).withColumnRenamed("simhash", "item_simhash")
    # Similar pairs agree in several blocks; the first of them speaks for the pair.
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    first = "case " + " ".join(f"when shiftrightunsigned(x, {a}) & {(1 << (b - a)) - 1}L = 0 then {k}"
                               for k, (a, b) in enumerate(zip(edges, edges[1:]))) + " end"
    pairs = (ours.join(theirs, ["shelf", "size", "block", "bits"]).withColumn("x", F.expr("simhash ^ item_simhash"))
             .where(F.bit_count("x") <= RADIUS).where(F.expr(first) == F.col("block")))
    shared = F.size(F.array_intersect("members", "item_members"))
    similar = pairs.withColumn("similarity", shared / (F.size("members") + F.size("item_members") - shared))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "size")).alias("best")
    return (similar.where(F.col("similarity") >= LEAST_SIMILARITY).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.start")).alias("first_word"),
                    (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words"), "best.similarity"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a stored benchmark item in the stored documents."""
    return find_benchmark_passages(read(spark, root, "documents", "doc_id", "text"),
                                   read(spark, root, "benchmark", "item_id", "text"))
