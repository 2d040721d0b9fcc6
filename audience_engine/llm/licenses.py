"""Licence statements inside documents.

Every text is covered by overlapping windows, as long as a template. MinHash
bands of a window retrieve the templates it resembles; then the share of the
template's five-word shingles that the text holds there is computed exactly.
Where places of several templates overlap, the one that covers most counts.
Texts without any shingle of a template are passed over.

Each band is one hash. A window that holds 80 % of a template's shingles has a
Jaccard similarity of at least 0.8 / 1.2 with it, so that all 12 bands miss it
with a probability of 0.33 ** 12, or one in 500,000. Windows start at every
word for short templates and at every eighth part of a long one, which leaves a
similarity above 0.58 and a miss of one in 30,000.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.license_templates import TEMPLATES
from audience_engine.llm.shingles import WordHashes, mix, shingle_hashes
from audience_engine.llm.tables import read
from audience_engine.llm.workers import share

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
BANDS = 12
WORDS_AT_ONCE = 1 << 18

# Letters and digits in lower case; any other ASCII character is a space.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def _sliding_minimum(values: np.ndarray, n: int) -> np.ndarray:
    done = 1
    while done < n:
        step = min(done, n - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _bands(shingles: np.ndarray, n: int) -> Iterator[np.ndarray]:
    for band in range(BANDS):
        yield _sliding_minimum(mix(shingles ^ mix(np.array([band + 1], np.uint64))), n)


def _best(places: list[tuple]) -> Iterator[tuple]:
    """Of places ``(text, first, last, shingles found, containment, ...)`` that overlap, the one that covers most."""
    taken: dict[int, list[tuple[int, int]]] = {}
    for place in sorted(places, key=lambda p: (-p[3], -p[4])):
        text, first, last = place[:3]
        if all(last < a or first > b for a, b in taken.setdefault(text, [])):
            taken[text].append((first, last))
            yield place


class _Templates:
    def __init__(self, templates: Mapping[str, str | Sequence[str]]):
        self.words = WordHashes()
        texts = [(name, t) for name, some in templates.items() for t in ([some] if isinstance(some, str) else some)]
        self.names, self.shingles = [name for name, _ in texts], [
            shingle_hashes(self.words.of(words), SHINGLE_WORDS) if len(words := _words(t)) >= SHINGLE_WORDS
            else np.array([], np.uint64) for _, t in texts]
        self.by_length: dict[int, list[int]] = {}
        for k, s in enumerate(self.shingles):
            if len(s):
                self.by_length.setdefault(len(s), []).append(k)
        self.minima = {n: np.array([[b[0] for b in _bands(self.shingles[k], n)] for k in names])
                       for n, names in self.by_length.items()}
        self.known = np.unique(np.concatenate([np.array([], np.uint64), *self.shingles]))
        self.ends = np.zeros(1 << 16, bool)
        self.ends[self.known & np.uint64(0xFFFF)] = True

    def _near(self, hashes: list[np.ndarray]) -> list[int]:
        """Which of the texts hold a shingle of any template."""
        ends = np.cumsum([len(h) for h in hashes])
        if not len(self.known) or not len(ends) or ends[-1] < SHINGLE_WORDS:
            return []
        shingles = shingle_hashes(np.concatenate(hashes), SHINGLE_WORDS)
        maybe = np.flatnonzero(self.ends[shingles & np.uint64(0xFFFF)])
        return np.unique(np.searchsorted(ends, maybe[np.isin(shingles[maybe], self.known)], "right")).tolist()

    def find(self, texts: list[tuple[int, list[bytes]]]) -> Iterator[tuple[int, str, int, int, float]]:
        """``(row, template, first word, words, containment)`` in texts given as ``(row, words)``."""
        hashes = [self.words.of(words) for _, words in texts]
        near = self._near(hashes)
        if not near:
            return
        texts, hashes = [texts[k] for k in near], [hashes[k] for k in near]
        ends, places = np.cumsum([len(h) for h in hashes]), []
        shingles = shingle_hashes(np.concatenate(hashes), SHINGLE_WORDS)
        mixed = [mix(shingles ^ mix(np.array([band + 1], np.uint64))) for band in range(BANDS)]
        for n, names in self.by_length.items():
            if len(shingles) < n:
                continue
            step, found = max(1, n // 8), {k: [] for k in names}
            for band, own in enumerate(self.minima[n].T):
                minima = _sliding_minimum(mixed[band], n)[::step]
                at = np.flatnonzero(np.isin(minima, own))
                for k, least in zip(names, own):
                    found[k].append(at[minima[at] == least] * step)
            for k in names:
                starts, last = np.unique(np.concatenate(found[k])), {}
                for start in starts.tolist():
                    text = int(np.searchsorted(ends, start, "right"))
                    begin = int(ends[text]) - len(hashes[text])
                    # The statement may begin up to a step before the window, and never leaves the text.
                    low, high = max(begin, start - step + 1), min(start + n + step - 1, int(ends[text]) - SHINGLE_WORDS + 1)
                    part = shingles[low:max(low, high)]
                    share_ = np.isin(self.shingles[k], part).mean()
                    before = last.get(text)
                    if share_ < LEAST_CONTAINMENT or before and start < before[0] + n and share_ <= before[1][4]:
                        continue
                    if before and start >= before[0] + n:
                        places.append(before[1])
                    held = low + np.flatnonzero(np.isin(part, self.shingles[k]))
                    last[text] = start, (text, int(held[0]), int(held[-1]), round(share_ * n), float(share_), k,
                                         start - begin)
                places += [place for _, place in last.values()]
        for text, _, _, _, share_, k, at in _best(places):
            yield texts[text][0], self.names[k], at, len(self.shingles[k]) + SHINGLE_WORDS - 1, share_


def find_licenses(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] = TEMPLATES) -> DataFrame:
    """Licence statements in the texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id, license, first_word, n_words, containment`` for each
    place. Where places overlap, the template that covers most of the text is
    returned. NULL and empty texts hold none. A name may have several templates;
    each needs five words.
    """
    shared = share(docs.sparkSession, dict(templates))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Templates(shared.value)

        def rows(names: list[int], texts: list[tuple[int, list[bytes]]]) -> Iterator[pa.RecordBatch]:
            if places := [(names[row], *rest) for row, *rest in known.find(texts)]:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places)],
                                                 ["doc_id", "license", "first_word", "n_words", "containment"])

        for batch in batches:
            names, texts, size = batch["doc_id"].to_pylist(), [], 0
            for row, text in enumerate(batch["text"]):
                texts.append((row, _words(text.as_py())))
                size += len(texts[-1][1])
                if size >= WORDS_AT_ONCE:
                    yield from rows(names, texts)
                    texts, size = [], 0
            yield from rows(names, texts)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        found, "doc_id bigint, license string, first_word bigint, n_words bigint, containment double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence statement in the stored documents."""
    return find_licenses(read(spark, root, "documents", "doc_id", "text"))
