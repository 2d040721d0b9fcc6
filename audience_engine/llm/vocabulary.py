"""Token ids of whole texts from a tokenizer file.

Running a tokenizer over running text spends nearly all its time on words it
has met before. ``PieceEncoder`` cuts texts where a token always ends, keeps
the ids of the pieces it has seen, and sends only new pieces to the tokenizers
library, many in one call. The ids equal those of one library call on the text.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

# Distinct pieces that one Python worker keeps: about 200 bytes each.
KEPT_PIECES = 1_200_000
# Longer pieces are rarely met again and are not kept.
KEPT_LENGTH = 64

# White space of more than one character, or at an end, where a cut needs care.
_SPACE_RUN = re.compile(r"[ \n](?:\s|\Z)|\A\s")
_BEFORE_WORD = re.compile(r"(?= \S)")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``), read on Spark's driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Noting(dict):
    """A dictionary that answers None for a key it lacks, and notes the key."""

    def __init__(self):
        super().__init__()
        self.lacking: list[str] = []

    def __missing__(self, key):
        self.lacking.append(key)


class PieceEncoder:
    """Ids of texts, as bytes of little-endian unsigned 32-bit integers.

    Made for vocabularies that begin a new token at every single space (byte
    level) or that drop white space altogether (word level). Special strings
    inside a text are handled as the library does by default.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.spaced = self._ids(" a") != self._ids("a")
        # A token of its own, which stands between new pieces in one call.
        self.mark = "\n" if self.spaced else "\0"
        self.mark_id = self._ids(self.mark)[0]
        self.kept = Noting()

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _direct(self, text: str) -> bytes:
        return np.array(self._ids(text), "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of new pieces. At byte level a piece that doesn't begin a line stands for itself after a space."""
        if self.spaced:
            plain = [p for p in pieces if p.split() == [p.removeprefix("\n")]]
            joined = "".join([p if p[0] == "\n" else "\n " + p for p in plain])
            other = {p: self._direct(p if p[:1] == "\n" else " " + p) for p in set(pieces).difference(plain)}
        else:
            plain = [p for p in pieces if "\0" not in p]
            joined = "".join([" \0 " + p for p in plain])
            other = {p: self._direct(p) for p in set(pieces).difference(plain)}
        ids = np.array(self._ids(joined), "<u4")
        starts = np.flatnonzero(ids == self.mark_id) * 4
        data, fresh = ids.tobytes(), other
        for piece, start, end in zip(plain, starts.tolist(), [*starts[1:].tolist(), len(data)]):
            fresh[piece] = data[start + 4 * (piece[:1] != "\n"):end]
        if len(self.kept) > KEPT_PIECES:
            self.kept.clear()
        self.kept.update((p, v) for p, v in fresh.items() if len(p) <= KEPT_LENGTH)
        return fresh

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, skip = b"", 0
        if not self.spaced:
            pieces = text.replace("\n", " ").split(" ")
        elif any(s in text for s in self.special):
            return self._direct(text)
        elif _SPACE_RUN.search(text):
            head, *pieces = _BEFORE_WORD.split(text)
            first, pieces = self._direct(head), [p[1:] for p in pieces]
        else:  # as if a line began before the text, whose token is left out again
            pieces, skip = ("\n" + text.replace("\n", " \n")).split(" "), 4
        found = list(map(self.kept.__getitem__, pieces))
        if self.kept.lacking:
            fresh = self._learn(list(dict.fromkeys(self.kept.lacking)))
            self.kept.lacking.clear()
            found = [fresh[p] if ids is None else ids for p, ids in zip(pieces, found, strict=True)]
        return first + b"".join(found)[skip:]


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> PieceEncoder:
    """The encoder that the tasks of one Python worker share."""
    return PieceEncoder(vocabulary)
