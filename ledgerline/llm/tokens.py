"""Token ids of whole texts.

Byte-level vocabularies split a text into words, each with the space before it,
and then merge inside a word only. Natural text repeats its words, so a column
of texts is cut at spaces, every distinct word is encoded once per process by
the ``tokenizers`` library, and a text's ids are the joined ids of its words.
The result equals encoding the whole text. Texts with runs of white space that
such a cut would divide wrongly are encoded whole.
"""

from __future__ import annotations

import os
import string
import sys
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space between other white space, or at the end after some: the vocabulary keeps such runs together.
_SPACES = r"[\s\x{b}\x{85}\p{Z}] (?:[\s\x{b}\x{85}\p{Z}]|$)"
SLICE_BYTES = 4_000_000
# Memory that one process may spend on remembered words, and what a dictionary adds to the word and its ids.
REMEMBERED_BYTES = 180_000_000
_ENTRY_BYTES = 100


# Marks that follow a word; an apostrophe may belong to it.
_MARKS = string.punctuation.replace("'", "")
# How vocabularies cut text at marks and line feeds if they keep each run of one kind together.
_CUTS = {"ab$%.": [2, 5], "a.\nb": [1, 2, 3, 4], "1\n1": [1, 2, 3]}


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


class KnownWords(dict[str, bytes]):
    """Ids of words as unsigned 32-bit integers, little-endian; encodes a word when it is first asked for.

    Words are kept in two halves of ``limit`` bytes together. When the newer half is full it becomes the older one, and
    what that held is forgotten; a word asked for again moves to the newer half, so common words stay.
    """

    def __init__(self, vocabulary: str, limit: int = REMEMBERED_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        cut = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._runs_apart = all([end for _, (_, end) in cut(text)] == ends for text, ends in _CUTS.items())
        self._limit = limit // 2
        self._used = 0
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) < 100 and "\n" not in word[1:]:  # words with a line feed in them rarely come again
            self._used += sys.getsizeof(word) + sys.getsizeof(ids) + _ENTRY_BYTES
            if self._used > self._limit:
                self._older = dict(self)
                self.clear()
                self._used = 0
            self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        bare = word[1:] if word[:1] == " " else word
        if bare.isalpha():  # one piece for the vocabulary, so merging is all there is to do
            written = word.encode().decode("latin-1").translate(self._letters)
            return array("I", [token.id for token in self._merge(written)]).tobytes()
        if self._runs_apart:
            line, feed, rest = word.partition("\n")
            if feed and line and rest and not line[-1].isspace() and not rest[0].isspace():
                return self[line] + self[feed] + self[rest]
            stem = bare.rstrip(_MARKS)
            if stem.isalpha():
                marks = len(bare) - len(stem)
                return self[word[:-marks]] + self[word[-marks:]]
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Encodes columns of texts with one vocabulary file."""

    def __init__(self, vocabulary: str, remembered_bytes: int = REMEMBERED_BYTES):
        self._known = KnownWords(vocabulary, remembered_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text; none for NULL."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _SPACES)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        place = coded.indices.to_numpy().astype(np.int64)
        ids = [self._known[" " + word] for word in coded.dictionary.to_pylist()]
        # A text's first word has no space before it; a text to encode whole is its own first word.
        place[first] = np.arange(len(ids), len(ids) + len(texts))
        opening = pc.if_else(whole, texts, pc.list_element(words, 0)).to_pylist()
        ids += [self._known[word] for word in opening]
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        starts = np.cumsum(sizes) - sizes
        length = sizes[place]
        ends = np.cumsum(length)
        # Spark limits a text to 2 GB, so 32 bits number all ids of a slice.
        source = np.repeat((starts[place] - (ends - length)).astype(np.int32), length)
        source += np.arange(len(source), dtype=np.int32)
        per_text = np.diff(np.concatenate([[0], ends])[np.append(first, len(place))])
        return np.frombuffer(b"".join(ids), "<u4")[source], per_text


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str, remembered_bytes: int = REMEMBERED_BYTES) -> TextEncoder:
    """The process's encoder for a vocabulary file; Python workers keep it between tasks."""
    return TextEncoder(vocabulary, remembered_bytes)


def slices(batch: pa.RecordBatch, column: int) -> list[pa.RecordBatch]:
    """A batch in parts of about ``SLICE_BYTES`` of text, so that a part's ids fit in memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
