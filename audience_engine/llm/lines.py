"""Removal of passages that repeat, by winnowing over line hashes.

Each line that holds words is hashed. A fingerprint is the hash of the lines
that follow from one line until they hold ``UNIT_WORDS`` words. Of all that
begin within the next ``WINDOW_WORDS`` words, the smallest is selected. A run
of whole lines with ``RUN_WORDS`` words or more therefore holds a selected
fingerprint, and the same one wherever the run occurs.

Fingerprints that occur more than once give the places where runs may repeat.
From these each match is extended both ways, as far as whole lines agree: every
run that covers such a place is compared with the first one of the same content,
in the order of documents and lines, and the later ones are deleted. A run goes
from a line forward, or from a line back, until it holds ``RUN_WORDS`` words.
Each line of a longer match lies in a forward run that ends within the match or
in the one that goes back from its last line, so together they cover all of it.

Everything runs as Spark SQL, and only hashes are grouped, never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.llm.tables import free_name, read
from audience_engine.session import work_path

UNIT_WORDS = 25
WINDOW_WORDS = 25
RUN_WORDS = UNIT_WORDS + WINDOW_WORDS


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, pos, runs, place, fingerprint`` of each line.

    ``runs`` has ``pos, last, run`` (first line, last line and hash) of the run
    forward from this line and of the one back from it, unless that is also a
    run forward. ``place`` is the line of the ``fingerprint`` selected there.
    """
    line = F.trim(F.translate("line", "\t\r", "  "))
    lines = (docs.where("text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc_id", "pos", F.when(line != "", F.xxhash64(line)).alias("hash"),
                     F.when(line != "", F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
                     .otherwise(0).alias("words"))
             .repartition("doc_id"))
    # A row that repeats a document adds no lines of its own.
    lines = (lines.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "pos").orderBy("hash")))
             .where("copy = 1"))
    doc = Window.partitionBy("doc_id").orderBy("pos")
    lines = lines.withColumn("upto", F.sum("words").over(doc)).withColumn("before", F.col("upto") - F.col("words"))
    back = Window.partitionBy("doc_id").orderBy("upto").rangeBetween(1 - RUN_WORDS, 0)
    # Without its last line, a run back that is also one forward is too short.
    longer = F.col("hash").isNotNull() & (F.sum("words").over(back) - F.col("words") >= RUN_WORDS)

    def ahead(words: int):
        return Window.partitionBy("doc_id").orderBy("before").rangeBetween(0, words - 1)

    def content(words: int):
        full = F.col("hash").isNotNull() & (F.sum("words").over(ahead(words)) >= words)
        return F.when(full, F.xxhash64(F.collect_list("hash").over(ahead(words))))

    filled = F.when(F.col("hash").isNotNull(), F.col("pos"))
    forward = F.struct("pos", "last", "run")
    backward = F.struct(F.col("start").alias("pos"), F.col("pos").alias("last"), F.col("run_back").alias("run"))
    return (lines.withColumn("run_back", F.when(longer, F.xxhash64(F.collect_list("hash").over(back))))
            .withColumn("start", F.min(filled).over(back))
            .withColumn("unit", content(UNIT_WORDS)).withColumn("run", content(RUN_WORDS))
            .withColumn("last", F.max(filled).over(ahead(RUN_WORDS)))
            .withColumn("least", F.min(F.when(F.col("unit").isNotNull(), F.struct("unit", "pos")))
                        .over(ahead(WINDOW_WORDS)))
            .select("doc_id", "pos", F.filter(F.array(forward, backward), lambda r: r["run"].isNotNull()).alias("runs"),
                    F.col("least.pos").alias("place"),
                    F.col("least.unit").alias("fingerprint")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``lines_removed``.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay as they are. The
    first occurrence of a passage stays: that of the smallest ``doc_id``, then
    the first in the text. A document made of nothing but repeated passages
    keeps its row with an empty text. NULL and empty texts stay as they are.
    Rows that repeat a ``doc_id`` count as one document and are cut alike. If
    ``docs`` has a column ``lines_removed``, the new last column's name ends with
    an underscore.
    """
    doc_name, gone_name, removed_name = (free_name(docs, n) for n in ("_doc", "_gone", "lines_removed"))
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "lines")
    _hashed_lines(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))).write.parquet(folder)
    lines = spark.read.parquet(folder)

    selected = lines.where("fingerprint is not null").select("doc_id", "place", "fingerprint").distinct()
    repeated = selected.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    places = selected.join(repeated, "fingerprint", "left_semi").groupBy("doc_id").agg(
        F.sort_array(F.collect_list("place")).alias("places"))
    runs = (lines.where("size(runs) > 0").join(places, "doc_id")
            .select("doc_id", F.inline(F.expr("filter(runs, r -> exists(places, p -> p between r.pos and r.last))"))))
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"))
    later = (runs.join(first.where("n > 1"), "run").where(F.struct("doc_id", "pos") > F.col("first"))
             .select("doc_id", "pos", "last"))

    # A line is gone if one of the later runs that begin up to it reaches it.
    reach = F.max("last").over(Window.partitionBy("doc_id").orderBy("pos"))
    gone = (lines.join(later.select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", "pos", F.lit(None).cast("int").alias("last")).unionByName(later)
            .select("doc_id", "pos", F.col("last").isNull().alias("line"), (reach >= F.col("pos")).alias("gone"))
            .where("line").groupBy(F.col("doc_id").alias(doc_name))
            .agg(F.sort_array(F.collect_list(F.struct("pos", F.coalesce("gone", F.lit(False)).alias("gone"))))
                 .alias(gone_name)))
    kept = F.expr(f"array_join(zip_with(split(text, '\\n'), {gone_name}, (l, g) -> if(g.gone, null, l)), '\\n')")
    return (docs.join(gone, docs["doc_id"] == gone[doc_name], "left")
            .select(*[F.coalesce(F.when(F.col(gone_name).isNotNull(), kept), F.col("text")).alias(c) if c == "text"
                      else docs[c] for c in docs.columns],
                    F.coalesce(F.size(F.filter(gone_name, lambda g: g["gone"])), F.lit(0)).alias(removed_name)))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without the passages that an earlier one holds already."""
    return remove_repeated_lines(read(spark, root, "documents", "doc_id", "text"))
