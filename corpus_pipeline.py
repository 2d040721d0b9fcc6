"""From raw documents to training sequences, in five stored stages.

``STAGES`` lists each stage's name and function of ``(spark, docs, root)``.
``run`` applies them to the stored documents; each stage is written as Parquet
and read again by the next one, so a lost executor costs no more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.contamination import find_benchmark_passages
from audience_engine.llm.language import UNDETERMINED, predict, train
from audience_engine.llm.lines import remove_repeated_lines
from audience_engine.llm.packing import pack
from audience_engine.llm.similar_sets import similar_documents
from audience_engine.llm.tables import read
from audience_engine.llm.vocabulary import vocabulary_file
from audience_engine.session import work_path

# Ids of documents to leave out that may be sent to every executor, at 16 bytes each.
MOST_BROADCAST = 2_000_000
SHINGLE_WORDS, LEAST_SIMILARITY_PERCENT = 5, 80
END_OF_TEXT = 49407
# Least probability of a document's likeliest language. Documents of one language score far above it.
LEAST_SCORE = 0.5


def _stored_ids(ids: DataFrame) -> DataFrame:
    """The distinct ``doc_id`` of ``ids``, computed once; a join with them shuffles texts only if they are too many."""
    path = work_path(ids.sparkSession, "ids")
    ids.select("doc_id").distinct().write.parquet(path)
    ids = ids.sparkSession.read.parquet(path)
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids


def _leave_out(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``ids``."""
    return docs.join(_stored_ids(ids), "doc_id", "left_anti")


def _one_row_each(docs: DataFrame) -> DataFrame:
    """One row of each ``doc_id`` and text: the first in the order of the other columns."""
    repeated = _stored_ids(docs.groupBy("doc_id").count().where("count > 1"))
    if repeated.isEmpty():
        return docs
    first = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id", "text")
             .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(first)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents without a letter, and those that no known language is likelier than not to have written.

    If no document is labelled, no language is known and only the letters count.
    """
    model = train(docs)
    if not model.languages:
        return _leave_out(docs, docs.where("text is null or not text rlike '\\\\p{L}'"))
    found = predict(docs, model)
    return _leave_out(docs, found.where((found["lang_pred"] == UNDETERMINED) | (found["score"] < LEAST_SCORE)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds, and documents of which nothing is left."""
    cut = remove_repeated_lines(docs)
    return cut.where((F.col(cut.columns[-1]) == 0) | (F.trim("text") != "")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of it if rows repeat."""
    groups = similar_documents(docs, SHINGLE_WORDS, LEAST_SIMILARITY_PERCENT)
    return _one_row_each(_leave_out(docs, groups.where("doc_id != component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return _leave_out(docs, find_benchmark_passages(docs, read(spark, root, "benchmark", "item_id", "text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of all documents, as pieces of training sequences."""
    return pack(docs, vocabulary_file("word_bpe_49k.json"), END_OF_TEXT)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmarks", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
