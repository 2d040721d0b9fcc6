"""All stages of the corpus pipeline on a few documents made up for the test."""

import random

import numpy as np

from tokenizers import Tokenizer

import corpus_pipeline
from audience_engine.llm.language import held_out, predict, train
from audience_engine.llm.vocabulary import vocabulary_file

RANDOM = random.Random(8)


def prose(letters, n):
    return " ".join("".join(RANDOM.choice(letters) for _ in range(RANDOM.randint(2, 8))) for _ in range(n))


def test_documents_of_one_language_pass_the_least_score(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    scores = predict(docs.where(held_out()).where("length(text) > 200"), train(docs.where(~held_out())))
    assert scores.count() > 100 and scores.where(scores["score"] < corpus_pipeline.LEAST_SCORE).isEmpty()


def test_stages_keep_what_they_should(spark, scratch):
    clean = [prose("aeioulmnrst", 90) for _ in range(40)] + [prose("zxkwyöüßdgh", 90) for _ in range(40)]
    item, passage = prose("aeioulmnrst", 60), prose("zxkwyöüßdgh", 55)
    texts = clean + [clean[3], clean[5].rsplit(" ", 2)[0], f"{clean[7][:200]} {item} end", "12 34 !", "", None,
                     f"{prose('aeioulmnrst', 70)}\n{passage}", f"{prose('aeioulmnrst', 70)}\n{passage}"]
    rows = [(i, t, "ab"[40 <= i < 80], "s", 1, "x", [i]) for i, t in enumerate(texts)]
    # The last columns bear names that the stages use themselves.
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, lines_removed int, _gone string, "
                          "size array<int>").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, stages = docs.columns, dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("language", "repeated lines", "near copies", "benchmarks"):
        docs = stages[name](spark, docs, scratch).cache()
        assert docs.columns == columns
        kept[name] = {r["doc_id"] for r in docs.collect()}
    assert kept["language"] == set(range(88)) - {83, 84, 85}
    assert kept["repeated lines"] == kept["language"] - {80}
    assert kept["near copies"] == kept["repeated lines"] - {81}
    assert kept["benchmarks"] == kept["near copies"] - {82}
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert passage in left[86] and passage not in left[87] and all(left[i] == texts[i] for i in range(80))
    known = Tokenizer.from_str(vocabulary_file("word_bpe_49k.json"))
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p["doc_id"] for p in pieces} == set(left)
    own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == 4)
    assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist()[:-1] == known.encode(
        texts[4], add_special_tokens=False).ids
