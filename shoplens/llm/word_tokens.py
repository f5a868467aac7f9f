"""Token ids of whole texts, with the ids of frequent words remembered."""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

#: Letters that tokenizers keep together and cut off from the ASCII signs around them.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(192, 215), *range(216, 247), *range(248, 256)]))
PLAIN = re.compile(f" ?[{LETTERS}]+")


def byte_set(*values: int) -> np.ndarray:
    return np.isin(np.arange(256), values)


SPACE = byte_set(*range(9, 14), 32)
SIGN = byte_set(*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127))
ASCII_LETTER = byte_set(*range(65, 91), *range(97, 123))
#: Second bytes of the letters beyond ASCII; their first byte is 0xC3.
LATIN_LETTER = byte_set(*(c.encode()[1] for c in LETTERS if ord(c) > 127))
#: The last two bytes of white space beyond ASCII. Some other characters end like that; no cut after them does no harm.
WIDE_SPACE = [int.from_bytes(chr(c).encode()[-2:]) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut into chunks where no token of the supported tokenizers spans the cut.

    Returns the chunks of all texts and the number of chunks before each text
    and after the last. Cuts are before white space, between letters and ASCII
    signs (but not after an apostrophe, as in 's) and after a single line feed
    before a letter.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if offsets[0] == offsets[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(offsets), np.int64)
    data = data.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    offsets = offsets - offsets[0]
    chars = np.frombuffer(data, np.uint8)
    space, sign = SPACE[chars], SIGN[chars]
    opens = ASCII_LETTER[chars]
    closes = opens.copy()
    latin = (chars[:-1] == 0xC3) & LATIN_LETTER[chars[1:]]
    opens[:-1] |= latin
    closes[1:] |= latin

    cut = np.zeros(len(chars) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(cut[2:-1] & (chars[1:-1] > 127)) + 2
    cut[wide] = ~np.isin(chars[wide - 2].astype(np.int64) << 8 | chars[wide - 1], WIDE_SPACE)
    cut[offsets] = True
    cut[1:-1] |= cut[:-2] & (chars[:-1] == ord("\n")) & opens[1:]
    cut[1:-1] |= closes[:-1] & sign[1:]
    cut[1:-1] |= sign[:-1] & (chars[:-1] != ord("'")) & opens[1:]
    starts = np.flatnonzero(cut)
    chunks = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return chunks, np.searchsorted(starts, offsets)


class TextEncoder:
    """Encodes texts with a tokenizer file, each distinct word once.

    Texts are cut into chunks, each distinct chunk is encoded by the
    tokenizer, and the ids are joined; the result equals encoding the whole
    text. At most ``max_words`` chunks are remembered from one call to the
    next, none over 64 characters. Strings that look like special tokens are
    ordinary text.

    Splitting and normalising cost the tokenizer several times what its merges
    do. Plain words need neither: in the form that the tokenizer's model
    knows, many of them at once go to a tokenizer that only merges.
    """

    def __init__(self, file: str, max_words: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.forms = {ord(c): "".join(self.model_words(c)) for c in LETTERS}
        self.forms[ord(" ")] = "".join(self.model_words(" a")).removesuffix(self.forms[ord("a")])
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = CharDelimiterSplit("\n")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = [len(token.removesuffix(suffix)) for token in vocabulary]
        word = f" {LETTERS}".translate(self.forms)
        merged = self.merger.encode(word, add_special_tokens=False).ids
        self.keeps_words = self.model_words(f" {LETTERS}") == [word] and self.widths[merged].sum() == len(word)

    def model_words(self, text: str) -> list[str]:
        """The words that the model gets for a text, in the form that it knows."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks, as the tokenizer gives them for each as a text."""
        plain = [c for c in chunks if PLAIN.fullmatch(c)] if self.keeps_words else []
        for start in range(0, len(plain), 256):
            part = plain[start : start + 256]
            words = "\n".join(part).translate(self.forms)
            ids = np.array(self.merger.encode_batch_fast([words], add_special_tokens=False)[0].ids, "<u4")
            # A word ends with the token that brings the characters so far to its end.
            ends = np.cumsum([0, *map(len, words.split("\n"))])
            at = (4 * np.searchsorted(np.cumsum([0, *self.widths[ids]]), ends)).tolist()
            joined = ids.tobytes()
            self.known.update(zip(part, [joined[a:b] for a, b in zip(at, at[1:])]))
        others = [c for c in chunks if c not in self.known] if len(plain) < len(chunks) else []
        for start in range(0, len(others), 4096):
            part = others[start : start + 4096]
            for chunk, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[chunk] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """For each text (null: empty) its ids as little-endian unsigned 32-bit integers."""
        chunks, first = cut_texts(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()))
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.known
        new = [c for c in distinct if c not in known]
        self.learn(new)
        ids = pa.array([known[c] for c in distinct], pa.large_binary()).take(coded.indices)
        for chunk in new:
            if len(chunk) > 64:
                del known[chunk]
        if len(known) > self.max_words:
            known.clear()
        if not len(ids):
            return [b""] * len(texts)
        _, offsets, data = ids.buffers()
        joined = data.to_pybytes() if data else b""
        at = np.frombuffer(offsets, np.int64)[first].tolist()
        return [joined[a:b] for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def text_encoder(name: str, folder: str | None = None) -> TextEncoder:
    """One encoder for each Python worker; ``folder`` defaults to $TOKENIZER_DIR."""
    return TextEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def ids_crc32(ids: bytes) -> int:
    """Unsigned crc32 of ids held as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids) & 0xFFFFFFFF
