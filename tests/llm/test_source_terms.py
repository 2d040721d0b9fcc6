"""The comparison of sources against the same report in SQL, on a few documents made up for the tests."""

import duckdb
import pandas as pd
import pytest

from audience_engine.llm.source_terms import SOURCE_DIVERGENCE_SQL, source_divergence

DOCS = [(i, text, lang, source, 1, "x") for i, (text, lang, source) in enumerate(
    [("Apple pear, pear-APPLE été Été kiwi'kiwi", "en", "a"), ("apple 12 pear plum", "en", "b"), (None, "en", "c"),
     ("pear " * 50, None, "a"), ("", None, None), ("ÉTÉ é apple", "en", None), ("só um", "pt", "a")] * 12)]


@pytest.mark.parametrize("digest_bits", [64, 2])  # with two bits, nearly all words share a digest
def test_sources_compare_as_in_sql(spark, digest_bits):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string, lang string, source string, terms int, digest string")
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(DOCS, columns=docs.columns))
    got = source_divergence(docs, digest_bits=digest_bits).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert {r["item"] for r in got if r["part"] == "term"} >= {"kiwi", "pear"}


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(1, "1 2", "en", "a"), (2, None, "en", "b")],
                                 "doc_id int, text string, lang string, source string")
    assert {(r["source"], r["item"], r["value"]) for r in source_divergence(docs).collect()} == {
        ("a", "b", 0), ("b", "a", 0)}
    assert source_divergence(docs.where("doc_id = 3")).collect() == []
