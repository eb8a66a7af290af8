"""Token counts of whole texts, exactly as one call of the library gives them.

Short texts are cut between words and the count of each distinct piece is
remembered.  A huge text would need a hundred times its size in one call, so
it is encoded in overlapping windows.  Their encodings differ near the cuts and
meet again further on.  The split of a text into words looks ahead a few
characters but never back.  So where a word starts at the same place in both
encodings, far enough from the end of the first, the second is right from there
on, and the two are spliced.  Without such a place the overlap is doubled.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from pitchside.llm.tokens import CHUNK, KNOWN_CHUNKS, Encoder, Remembered

WINDOW = 32_768                 # characters
OVERLAP = 256
LOOK_AHEAD = 8                  # more than any contraction or run the word pattern tests


class Counter(Encoder):
    """Counts tokens; special strings inside a text count as the library reads them by default."""

    def __init__(self, path: str, window: int = WINDOW, overlap: int = OVERLAP):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = False
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.window, self.overlap = window, overlap
        self.counts = Remembered(lambda piece: len(self._encode(piece)) // 4, KNOWN_CHUNKS)
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.margin = LOOK_AHEAD + max((len(t.content) for t in special), default=0)

    def __call__(self, text: str) -> int:
        if len(text) > self.window:
            return self._spliced(text)
        return sum(map(self.counts.__getitem__, CHUNK.findall(text)))

    def _words(self, text: str, begin: int, end: int) -> tuple[dict[int, int], int]:
        """The tokens before each word of ``text[begin:end]``, by the word's place in ``text``, and their number."""
        found = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        word, offsets = np.array(found.word_ids), found.offsets
        first = np.flatnonzero(np.diff(word, prepend=-1))
        return {begin + offsets[t][0]: t for t in first.tolist()}, len(word)

    def _spliced(self, text: str) -> int:
        total, done, end, overlap = 0, 0, self.window, self.overlap
        words, n = self._words(text, 0, end)
        while end < len(text):
            begin = max(done, end - overlap)
            until = min(len(text), end + max(self.window, overlap))
            after, n_after = self._words(text, begin, until)
            common = [p for p in after if p in words and done < p <= end - self.margin]
            if not common and begin > done:
                overlap *= 2
                continue
            at = max(common, default=done)
            total += words[at] - words[done]
            words, n, done, end, overlap = after, n_after, at, until, self.overlap
        return total + n - words[done]


@functools.lru_cache(maxsize=1)
def counter(path: str) -> Counter:
    """The counter of this worker process, which keeps its counts from task to task."""
    return Counter(path)


def n_tokens(text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of each text for the tokenizer file at ``tokenizer``; null and empty texts have none."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        of = counter(tokenizer)
        return pd.Series([of(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
