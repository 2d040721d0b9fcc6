"""Numbers of tokens, by byte-pair merging without token ids.

A word begins as a linked list of symbols. A heap holds the adjacent pairs that
the vocabulary merges, by rank; the lowest is merged again and again, and its
new neighbours join the heap. The word has as many tokens as it had symbols,
less the merges made.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.tables import read
from audience_engine.llm.vocabulary import KEPT_LENGTH, Noting, vocabulary_file
from audience_engine.llm.workers import share

TOKEN_LIMIT = 2048
KEPT_COUNTS = 800_000


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when all merges of ``ranks`` are made, lowest rank first, then leftmost."""
    n, merges = len(symbols), 0
    after, before, rank = list(range(1, n + 1)), list(range(-1, n - 1)), ranks.get
    heap = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, (left, right) = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j == n or symbols[j] != right:
            continue  # one of the two has been merged meanwhile
        both = symbols[i] = left + right
        symbols[j] = ""
        merges += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := rank((both, symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, (both, symbols[k])))
        h = before[i]
        if h >= 0 and (r := rank((symbols[h], both))) is not None:
            heapq.heappush(heap, (r, h, (symbols[h], both)))
    return n - merges


class TokenCounter:
    """Counts the tokens of texts for a vocabulary that drops white space.

    Normalising and splitting into words are the tokenizer file's own steps;
    counts of the text's pieces between spaces are kept.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        known, model = Tokenizer.from_str(vocabulary), json.loads(vocabulary)["model"]
        self.normalize, self.split = known.normalizer.normalize_str, known.pre_tokenizer.pre_tokenize_str
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"] or ""
        special = [t.content for t in known.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.mark = self.split("\0")[0][0]
        self.kept = Noting()
        self.word_length = functools.lru_cache(maxsize=200_000)(self._word_length)

    def _word_length(self, word: str) -> int:
        return merged_length([*word[:-1], word[-1] + self.end], self.ranks)

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self.split(self.normalize(text))]

    def _learn(self, pieces: list[str]) -> dict[str, int]:
        plain = [p for p in pieces if "\0" not in p and not self.special.search(p)]
        fresh = {p: len(self.special.findall(p)) + sum(self.word_length(w) for part in self.special.split(p)
                                                       for w in self._words(part)) for p in set(pieces) - set(plain)}
        counts = [0]
        for word in self._words(" \0 ".join(plain)):
            if word == self.mark:
                counts.append(0)
            else:
                counts[-1] += self.word_length(word)
        fresh.update(zip(plain, counts))
        if len(self.kept) > KEPT_COUNTS:
            self.kept.clear()
        self.kept.update((p, n) for p, n in fresh.items() if len(p) <= KEPT_LENGTH)
        return fresh

    def count(self, text: str | None) -> int:
        pieces = (text or "").replace("\n", " ").split(" ")
        found = list(map(self.kept.__getitem__, pieces))
        if self.kept.lacking:
            fresh = self._learn(list(dict.fromkeys(self.kept.lacking)))
            self.kept.lacking.clear()
            found = [fresh[p] if n is None else n for p, n in zip(pieces, found, strict=True)]
        return sum(found)


@functools.lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    A NULL text counts as empty: no bytes, no tokens. Repeated rows stay repeated.
    """
    shared = share(docs.sparkSession, vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value).count
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array([count(t.as_py()) for t in batch["text"]], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                       F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("bigint")
                       .alias("n_bytes"))
    return rows.mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of each stored document in bytes and tokens, and whether it exceeds the context of 2048 tokens."""
    counts = count_tokens(read(spark, root, "documents", "doc_id", "text"),
                          vocabulary_file("word_bpe_49k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
