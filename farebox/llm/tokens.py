"""Token ids of whole columns of text, with each distinct word encoded once."""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from farebox.llm.words import HASHED_BYTES, stretches_hashed, text_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
MOST_KNOWN = 500_000
KNOWN_BITS = 20          # there are so many bits' worth of places for known words
SLICE_BYTES = 4_000_000
LONGEST = 64             # bytes of a word up to which its quick hash tells it from all others
JOINED = 1_000           # new words encoded as one text
WORD_END = "</w>"        # closes the last token of every word in the vocabulary

# The vocabulary lower-cases text, drops white space, and splits words from digits and signs. Texts of these
# characters can be split the same way beforehand; a text with any other, or with a marker like <|...|>, can't.
OTHER = "[^\t\n\r -~À-ÖØ-öø-ÿ]|<\\|"
# Among them every byte tells its kind.
SPACE, LETTER, DIGIT, SIGN = range(4)
KINDS = np.array([SPACE if b in b"\t\n\r " else DIGIT if 48 <= b <= 57 else LETTER if b >= 128 or chr(b).isalpha() else SIGN
                  for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 or 128 <= b <= 158 else b for b in range(256)], np.uint8)
# The vocabulary spells each byte as a character: most as the one with that number, the others as those from 256 on.
BYTE_LETTERS = np.arange(256, dtype="<u4")
_UNSEEN = np.array([*range(33), *range(127, 161), 173])
BYTE_LETTERS[_UNSEEN] = 256 + np.arange(len(_UNSEEN))
SHORT_FORMS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")  # words of their own, even before further letters


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class WordEncoder:
    """Encodes each distinct word once; equal to encoding texts whole, as no token spans two words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.path = path
        self.split = Tokenizer.from_file(path)  # for words that are split already and spelt in BYTE_LETTERS
        self.split.normalizer = None
        self.split.pre_tokenizer = pre_tokenizers.Split(" ", "removed")
        vocabulary = self.split.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """For whole texts. Many corpora need none, and it takes much memory."""
        return Tokenizer.from_file(self.path)

    def _forget(self) -> None:
        self.known, self.number = np.zeros(1 << KNOWN_BITS, np.uint64), np.zeros(1 << KNOWN_BITS, np.int32)
        self.pool, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    @staticmethod
    def _whole(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        coded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, np.uint32) for c in coded]

    def _each(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has. Words are joined, since every text has a cost of its own."""
        ends = np.cumsum(sizes + 1)
        joined = BYTE_LETTERS[data[np.arange(ends[-1]) + np.repeat(starts - ends + sizes + 1, sizes + 1)]]
        joined[ends - 1] = ord(" ")
        cuts = [0, *ends[JOINED - 1:-1:JOINED].tolist(), len(joined)]
        ids = np.concatenate(self._whole(self.split, [
            joined[a:b - 1].tobytes().decode("utf-32-le") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
        return ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        other = pc.match_substring_regex(texts, OTHER)
        plain, coded = pc.if_else(other, "", texts), []
        for part in small_slices(iter([pa.record_batch([plain], ["text"])]), "text", HASHED_BYTES):
            ids, ends = self._by_words(part.column("text"))
            coded += np.split(ids, ends[:-1])
        odd = np.flatnonzero(other.to_numpy(zero_copy_only=False))
        if len(odd):
            for i, found in zip(odd, self._whole(self.tokenizer, texts.take(pa.array(odd)).to_pylist()), strict=True):
                coded[i] = found
        return coded

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text end."""
        data, ends = text_bytes(texts)
        data = LOWER[data]
        starts, sizes = split_words(data)
        hashes = stretches_hashed(data, starts, sizes)
        for i in np.flatnonzero(sizes > LONGEST):
            digest = hashlib.blake2b(data[starts[i]:starts[i] + sizes[i]].tobytes(), digest_size=8)
            hashes[i] = int.from_bytes(digest.digest(), "little")
        if len(self.starts) > MOST_KNOWN:
            self._forget()
        # A word may stand at two places among the known ones. It takes the first if that is free, else the second from another.
        one, two = (hashes >> np.uint64(64 - KNOWN_BITS)).view(np.int64), (hashes & np.uint64((1 << KNOWN_BITS) - 1)).view(np.int64)
        place = np.where(self.known[one] == hashes, one, two)
        number = self.number[place]
        new = np.flatnonzero(self.known[place] != hashes)
        if len(new):
            found, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            number[new] = len(self.starts) - 1 + which
            place = np.where(self.known[one[first]] == 0, one[first], two[first])
            self.known[place], self.number[place] = found, len(self.starts) - 1 + np.arange(len(found))
            ids, counts = self._each(data, starts[first], sizes[first])
            self.pool = np.concatenate([self.pool, ids])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts))
        first, counts = self.starts[number], np.diff(self.starts)[number]
        upto = np.append(0, np.cumsum(counts))
        ids = self.pool[np.repeat(first - upto[:-1], counts) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, ends[1:])]


def split_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of lower-case texts start, and how many bytes each has.

    A word is a run of letters, a digit, a run of signs or a short form like ``'s``. A space ends the last text.
    """
    kind = KINDS[data]
    begins = np.append(True, kind[1:] != kind[:-1]) | (kind == DIGIT)
    mark = np.flatnonzero((data == ord("'")) & begins)
    mark = mark[kind[mark + 1] == LETTER]
    for form in SHORT_FORMS:
        letters = np.frombuffer(form, np.uint8)[1:]
        here = mark[mark + len(form) < len(data)]
        for k, letter in enumerate(letters, 1):
            here = here[data[here + k] == letter]
        begins[here + 1] = False
        begins[here + len(form)] = True
    edges = np.flatnonzero(begins)
    words = kind[edges[:-1]] != SPACE
    return edges[:-1][words], np.diff(edges)[words]


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; its known words last from task to task."""
    return WordEncoder(path)


def small_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds ``size`` bytes each; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, before + size)))
            yield batch.slice(start, end - start)
            start = end
