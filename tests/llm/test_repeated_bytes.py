"""Removal of repeated passages and sorted suffixes against brute force, on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from audience_engine.llm import suffix_order
from audience_engine.llm.repeated_bytes import remove_repeated_bytes
from audience_engine.llm.suffix_order import sort_suffixes

RANDOM = random.Random(11)


def sorted_plainly(text):
    order = sorted(range(len(text) - 1), key=lambda i: text[i:])

    def common(a, b):
        return next(n for n in range(len(text)) if text[a + n] != text[b + n])

    return order, [0][:len(order)] + [common(a, b) for a, b in zip(order, order[1:])]


@pytest.mark.parametrize("in_memory", [1 << 22, 4])
def test_suffixes_are_sorted(in_memory, monkeypatch):
    monkeypatch.setattr(suffix_order, "IN_MEMORY", in_memory)
    for _ in range(300):
        text = [RANDOM.randint(1, RANDOM.choice([1, 2, 3, 40])) for _ in range(RANDOM.randint(0, 60))]
        text = text * RANDOM.randint(1, 3) + [0]
        order, common = sort_suffixes(np.array(text))
        assert (order.tolist(), common.tolist()) == sorted_plainly(text)


def removed_plainly(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for n, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        spans = sum(g and not before for g, before in zip(gone, [False] + gone))
        out.append((n, len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("most_of_name", [20_000, 1])
def test_removal_equals_brute_force(spark, most_of_name):
    def prose(n):
        return "".join(RANDOM.choice("abcdefgh é") for _ in range(n))

    passages = [prose(n) for n in (19, 20, 21, 45, 150)]
    texts = [None, "", "a", "x" * 300, "ab" * 70, "é" * 9 + "\0" * 3, prose(400), prose(200) + "x" * 20]
    texts += [prose(RANDOM.randint(0, 60)) + RANDOM.choice(passages) + prose(RANDOM.randint(0, 60)) for _ in range(60)]
    texts += [texts[6][:170] + "-" + texts[6][171:]] + [texts[7]] * 3
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, "
                                 "name string, start int")  # the last two clash with columns in use
    got = remove_repeated_bytes(docs, window=20, anchor=7, most_of_name=most_of_name).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == removed_plainly(texts, 20)


def test_rows_with_one_id(spark):
    a, b = "first text of thirty characters", "another text of some characters"
    docs = spark.createDataFrame([(1, a), (1, a), (1, b)], "doc_id bigint, text string")
    got = sorted((r["n_removed"], bytes(r["kept"]).decode()) for r in remove_repeated_bytes(docs, 20, 7).collect())
    assert got == [(0, b), (len(a), ""), (len(a), "")]
    assert remove_repeated_bytes(docs.where("doc_id = 2")).collect() == []
