"""Token ids of whole texts, with each distinct word encoded once per worker.

The tokenizer lower-cases, and its normaliser and splitter never join characters
across a blank or a line feed, or a letter and the full stop after it. The ids of
a text are therefore the ids of such pieces in order. Corpora repeat their words,
so looking pieces up is several times faster than encoding every text.

Pieces are kept in two generations of at most ``MOST_PIECES`` each: when the young
one is full it becomes the old one, and pieces still in use move back. That bounds
the memory and changes no result.
"""

from __future__ import annotations

import os
import struct
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leakaudit.llm.words import text_bytes

MOST_PIECES = 100_000
_CLOSING = b".,;:!?"
_ENDS_WORD = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


_CHARACTERS = _byte_characters()
_encoders: dict[str, "TextEncoder"] = {}


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoder(path: str) -> "TextEncoder":
    """One encoder per worker process and file."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = TextEncoder(Tokenizer.from_file(path))
    return _encoders[path]


class TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = tokenizer.model
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def _piece(self, piece: bytes) -> bytes:
        """The ids of a lower-cased piece without blanks; kept for the next time."""
        ids = self.young.get(piece)
        if ids is None:
            ids = self.old.get(piece)
            if ids is None:
                core = piece.rstrip(_CLOSING)
                if core and len(core) < len(piece) and core[-1] in _ENDS_WORD:
                    ids = self._piece(core) + self._piece(piece[len(core) :])
                else:
                    ids = self._new(piece.decode())
            self.young[piece] = ids
        return ids

    def _new(self, piece: str) -> bytes:
        if piece.isascii():
            plain, letters = piece, piece.isalpha()
        else:
            plain = unicodedata.normalize("NFC", piece).lower()
            letters = plain.isalpha() and max(plain) < "\u0250"
        if not piece:
            return b""
        if letters:  # one word, which the model alone can encode
            if not plain.isascii():
                plain = "".join([_CHARACTERS[b] for b in plain.encode()])
            ids = [token.id for token in self.words.tokenize(plain)]
        else:
            return self._new_text(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_column(self, column: pa.Array) -> list[bytes]:
        """For each whole text, its ids as little-endian unsigned 32-bit integers. NULL has none."""
        data, offsets = text_bytes(column)  # from 0, which Arrow's text functions need
        column = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data))
        lowered = pc.replace_substring(pc.ascii_lower(column), "\n", " ")
        pieces = pc.split_pattern(lowered, " ")
        found = pc.list_flatten(pieces).dictionary_encode()
        words = found.dictionary.cast(pa.large_binary()).to_pylist()
        ids = list(map(self.young.get, words))
        if None in ids:
            ids = [self._piece(word) if known is None else known for word, known in zip(words, ids)]
            if len(self.young) > MOST_PIECES:
                self.old, self.young = self.young, {}
        by_word = pa.array(ids, pa.large_binary()).take(found.indices)
        ends = np.frombuffer(by_word.buffers()[1], dtype=np.int64)[pieces.offsets.to_numpy()].tolist()
        data = memoryview(by_word.buffers()[2] or b"")
        out = [bytes(data[begin:end]) for begin, end in zip(ends, ends[1:])]
        # names of special tokens count as written, not lower-cased
        for i in np.flatnonzero(pc.match_substring(column, "<|").to_numpy(zero_copy_only=False)).tolist():
            out[i] = self._new_text(column[i].as_py())
        return out

    def _new_text(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)
