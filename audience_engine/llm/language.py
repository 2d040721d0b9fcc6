"""Language identification from character n-grams.

A text is a bag of hashed n-grams of one to three characters, weighted by their
share of the text times their inverse document frequency over all training
documents. A sparse multinomial logistic regression on these weights is trained
with the follow-the-regularised-leader rule and elastic-net penalties. Its
temperature is then set on labelled texts that it was not trained on.

Document frequencies come from every training document. The regression is
fitted on a sample of labelled documents, at most about ``SAMPLE_PER_LANGUAGE``
of each language. Prediction reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.tables import read
from audience_engine.llm.workers import share

UNDETERMINED = "und"
BUCKETS = 1 << 16
LONGEST = 3
SAMPLE_PER_LANGUAGE = 1000
CHARS_AT_ONCE = 1 << 18

_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Languages, and for each n-gram bucket its weight per language (idf and temperature included)."""

    languages: list[str]
    weights: np.ndarray


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """N-gram buckets of the texts in parts of bounded length.

    Yields ``(rows, starts, buckets)``: the text of each part, where each part
    begins, and for each length of n-grams the bucket of the one that begins at
    each character. Places where none begins hold ``BUCKETS``.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for k in range(0, len(text), CHARS_AT_ONCE):
            # A part ends with the first characters of the next one, for n-grams across the cut.
            parts.append((text[k:k + CHARS_AT_ONCE + LONGEST - 1], min(CHARS_AT_ONCE, len(text) - k)))
            rows.append(row)
            size += len(parts[-1][0])
            if size >= CHARS_AT_ONCE:
                yield _buckets(rows, parts)
                rows, parts, size = [], [], 0
    if parts:
        yield _buckets(rows, parts)


def _buckets(rows: list[int], parts: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(p for p, _ in parts).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(p) for p, _ in parts])
    ends, own = np.cumsum(lengths), np.array([n for _, n in parts])
    starts = ends - lengths
    out = np.full((LONGEST, len(codes)), BUCKETS, np.int32)
    hashed = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        m = len(codes) - n + 1
        if m <= 0:
            break
        hashed = hashed[:m] * np.uint32(0x9E3779B1) + codes[n - 1:] + np.uint32(n)
        out[n - 1, :m] = (hashed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        last = np.minimum(own, lengths - n + 1)  # of the n-grams that begin in a part, the first that isn't its own
        for back in range(1, 2 * LONGEST):
            place = ends - back
            out[n - 1, place[(place >= starts + last) & (place >= starts)]] = BUCKETS
    return np.array(rows), starts, out


def _counts(text: str | None) -> np.ndarray:
    total = np.zeros(BUCKETS + 1, np.int64)
    for _, _, buckets in _blocks([text]):
        total += np.bincount(buckets.ravel(), minlength=BUCKETS + 1)
    return total[:BUCKETS]


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs, over all rows; the last number counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, bool)
        for batch in batches:
            open_row = -1
            for rows, starts, buckets in _blocks(batch["text"].to_pylist()):
                for row, start, end in zip(rows, starts, [*starts[1:], buckets.shape[1]]):
                    if row != open_row:
                        total += seen
                        total[BUCKETS] += open_row >= 0
                        seen[:], open_row = False, row
                    seen[buckets[:, start:end]] = True
                    seen[BUCKETS] = False
            total += seen
            total[BUCKETS] += open_row >= 0
            seen[:] = False
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    share(docs.sparkSession, None)
    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS + 1, np.int64)  # one number per bucket, however many documents there are
    for bucket, n in found.collect():
        total[bucket] = n
    return total


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_regression(samples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, *, passes: int = 3,
                   rate: float = 1.0, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Follow the regularised leader over ``(features, values, class)``; returns weights per feature and class.

    A weight stays exactly zero until its summed gradients exceed ``l1``.
    """
    z, squares = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((smoothing + np.sqrt(squares[i])) / rate + l2)

    for _ in range(passes):
        for features, values, label in samples:
            w = weights(features)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(squares[features] + gradient ** 2) - np.sqrt(squares[features])) / rate
            z[features] += gradient - step * w
            squares[features] += gradient ** 2
    return weights(slice(None))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, key: str = "doc_id") -> LanguageModel:
    """Learn from ``labelled`` (``text``, ``lang`` and a ``key`` for the draw); rows with a NULL in either are left out.

    Without any labelled row the model knows no language and answers ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null").select(F.col(key).alias("k"), "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 1), np.float32))
    frequencies = document_frequencies(labelled)
    idf = np.log((1 + frequencies[BUCKETS]) / (1 + frequencies[:BUCKETS])) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang, draw in zip(batch["text"], batch["lang"], batch["draw"]):
                counts = _counts(text.as_py())
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang.as_py()], "draw": [draw.as_py()], "used": [used.astype("<i4").tobytes()],
                    "share": [(counts[used] / max(1, counts.sum())).astype("<f4").tobytes()]})

    draw = F.pmod(F.xxhash64(F.lit("language sample"), "k"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    drawn = (labelled.withColumn("draw", draw / rates[F.col("lang")]).where("draw < 1").select("text", "lang", "draw")
             .mapInArrow(features, "lang string, draw double, used binary, share binary").collect())
    samples = []
    for r in sorted(drawn, key=lambda r: (r["draw"], r["lang"])):
        used = np.frombuffer(r["used"], "<i4")
        samples.append((used, np.frombuffer(r["share"], "<f4") * idf[used], languages.index(r["lang"])))
    # A constant for the whole corpus brings the average length of a text's vector to one.
    scale = 1 / max(1e-9, float(np.mean([np.linalg.norm(v) for _, v, _ in samples]))) if samples else 1.0
    samples = [(used, v * scale, label) for used, v, label in samples]
    held = samples[::5]
    fitted = fit_regression([s for i, s in enumerate(samples) if i % 5] or samples, len(languages))
    scores, labels = np.array([v @ fitted[used] for used, v, _ in held]), [label for _, _, label in held]
    loss = {t: -np.log(_softmax(scores / t)[range(len(held)), labels] + 1e-12).mean()
            for t in np.geomspace(0.02, 5, 60)}
    weights = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    weights[:BUCKETS] = fitted * (idf * scale / min(loss, key=loss.get))[:, None]
    return LanguageModel(languages, weights)


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row: the most likely language and its probability.

    NULL texts and texts without a letter are ``und`` with score 0.
    """
    shared = share(docs.sparkSession, model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value.languages, shared.value.weights
        for batch in batches:
            texts = batch["text"].to_pylist()
            scores, sizes = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
            for rows, starts, buckets in _blocks(texts):
                for of_length in buckets:
                    np.add.at(scores, rows, np.add.reduceat(weights[of_length], starts, axis=0, dtype=np.float64))
                    np.add.at(sizes, rows, np.add.reduceat(of_length < BUCKETS, starts, dtype=np.int64))
            likely = _softmax(scores / np.maximum(sizes, 1)[:, None])
            known = np.array([bool(languages and t and _LETTER.search(t)) for t in texts], bool)
            best = likely.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["k"], pa.array([languages[b] if k else UNDETERMINED for b, k in zip(best, known)]),
                 pa.array(np.where(known, likely.max(axis=1), 0.0))], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col("text").cast("string"))
    return rows.mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")


def held_out(key: Column | str = "doc_id") -> Column:
    """A third of the documents, by the checksum of their id, from which nothing is learned."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every stored document, after training on those that aren't held out."""
    docs = read(spark, root, "documents", "doc_id", "text", "lang")
    found = predict(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
