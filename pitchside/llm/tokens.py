"""Whole-text tokenisation with the ``tokenizers`` library at corpus speed.

The supported vocabularies (byte-level, and lower-cased with word ends) split a
text before they merge, and no piece crosses from a visible character to white
space or from a letter to a sign or digit.  So a text can be cut there,
each distinct chunk encoded once, and the ids joined: the result equals
encoding the whole text in one call.  Chunks that are a plain word are one
piece, so they go straight to the vocabulary's merge model.

The texts of a batch are cut and joined together by Arrow and numpy, so Python
only handles the distinct chunks of a batch.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from pitchside.llm.batches import utf8

# white space as Unicode defines it; Python's \s also holds four control characters
SPACE, VISIBLE = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
CHUNK = re.compile(rf"{SPACE}*(?:[{LETTERS}]+(?=[.,])|{VISIBLE}+)|{SPACE}+")
WORD = re.compile(rf" ?[{LETTERS}]+")
KNOWN_CHUNKS = 800_000        # about 160 MB a worker
LONG_CHUNK = 200
WORD_END = "!"
SPACE_BYTES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTER_BYTES = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
SIGN_BYTES = np.isin(np.arange(256), range(33, 127)) & ~LETTER_BYTES
# an apostrophe and the letters after it can be one piece, and digits stay with what follows
OPENING_BYTES = SIGN_BYTES & ~np.isin(np.arange(256), list(b"'0123456789"))
# second bytes of the letters from À to ÿ, which all start with 0xC3
LATIN_BYTES = np.array([0x80 <= b < 0xC0 and b not in (0x97, 0xB7) for b in range(256)])
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunk_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where to cut the UTF-8 texts in ``raw``: at each text, around white space, and between letters and signs."""
    if not len(raw):
        return np.empty(0, np.int64)
    space, letter = SPACE_BYTES[raw], LETTER_BYTES[raw]
    letter[1:] |= (raw[:-1] == 0xC3) & LATIN_BYTES[raw[1:]]
    cut = np.zeros(len(raw), bool)
    cut[1:] = (space[1:] & ~space[:-1] | SIGN_BYTES[raw[1:]] & letter[:-1]
               | LETTER_BYTES[raw[1:]] & OPENING_BYTES[raw[:-1]])
    # a run of white space stays whole if it starts with characters of several bytes
    wide = np.flatnonzero(cut[1:] & (raw[:-1] >= 0x80)) + 1
    last = raw[wide - 1] + (raw[wide - 2].astype(np.int64) << 8)
    cut[wide[np.isin(last, WIDE_SPACES) | np.isin(last + (raw[wide - 3].astype(np.int64) << 16), WIDE_SPACES)]] = False
    # a single line break or tab never joins the word after it
    cut[2:] |= cut[1:-1] & (raw[1:-1] != 32) & space[1:-1] & ~space[2:] & ((raw[2:] < 0x80) | (raw[2:] == 0xC3))
    cut[bounds[:-1][bounds[:-1] < len(raw)]] = True
    return np.flatnonzero(cut)


class Remembered(dict):
    """Results of ``compute`` by text, of which about ``most`` are kept.

    When the newer half is full, the older one goes.  A text that comes up again
    moves to the newer half, so common ones stay however many rare ones pass.
    """

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.half, self.older = compute, most // 2, {}

    def __missing__(self, text: str):
        found = self.older.get(text)
        if found is None:
            found = self.compute(text)
        if len(text) <= LONG_CHUNK:
            self.keep(text, found)
        return found

    def keep(self, text: str, found) -> None:
        if len(self) >= self.half:
            self.older = self.copy()
            self.clear()
        self[text] = found


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering about ``most_known`` short chunks.

    A special string inside a text, such as an end-of-text mark, gets its own
    id, as the library reads it by default.
    """

    def __init__(self, path: str, most_known: int = KNOWN_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {text: struct.pack("<I", i) for text, i in special.items()}
        self.special_text = re.compile(f"({'|'.join(map(re.escape, special))})")
        self.model = self.tokenizer.model
        self.known = Remembered(self._encode, most_known)
        # takes many words in one call, each followed by a mark that no word holds
        self.words = Tokenizer(self.model)
        self.words.pre_tokenizer = Split(WORD_END, "isolated")
        self.word_end = self.model.tokenize(WORD_END)[0].id
        self.spelling = {ord(c): self._spelled(c) for c in map(chr, range(32, 256)) if WORD.fullmatch(c) or c == " "}

    def _spelled(self, c: str) -> str:
        """A character as the merge model spells it."""
        normal = self.tokenizer.normalizer
        return "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
            normal.normalize_str(c) if normal else c))

    def _encode(self, chunk: str) -> bytes:
        if WORD.fullmatch(chunk) and len(chunk) <= LONG_CHUNK:
            ids = [t.id for t in self.model.tokenize(chunk.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of all plain words among ``chunks``."""
        words = [c for c in chunks if len(c) <= LONG_CHUNK and WORD.fullmatch(c)]
        if words:
            spelled = "".join([w + WORD_END for w in words]).translate(self.spelling)
            ids = np.array(self.words.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, "<u4")
            ends, joined, start = (4 * np.flatnonzero(ids == self.word_end)).tolist(), ids.tobytes(), 0
            for word, end in zip(words, ends, strict=True):
                self.known.keep(word, joined[start:end])
                start = end + 4

    def __call__(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a column; null texts have none."""
        raw, bounds = utf8(texts)
        whole = raw.tobytes()
        if any(mark.encode() in whole for mark in self.special):
            return [b"".join(self.special.get(part) or self._plain(*utf8(pa.array([part])))[0]
                             for part in self.special_text.split(text or "")) for text in texts.to_pylist()]
        return self._plain(raw, bounds)

    def _plain(self, raw: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        starts = chunk_starts(raw, bounds)
        ends = np.append(starts, len(raw))
        chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(raw)).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([c for c in distinct if c not in self.known and c not in self.known.older])
        known = pa.array(map(self.known.__getitem__, distinct), pa.large_binary())
        _, places, ids = known.take(chunks.indices).buffers()
        at = np.frombuffer(places, np.int64)[np.searchsorted(starts, bounds)].tolist() if len(starts) else [0] * len(bounds)
        joined = ids.to_pybytes() if ids else b""
        return [joined[a:b] for a, b in zip(at, at[1:])]


@functools.lru_cache(maxsize=1)
def encoder(path: str, most_known: int = KNOWN_CHUNKS) -> Encoder:
    """The encoder of this worker process, which keeps its chunks from task to task."""
    return Encoder(path, most_known)
