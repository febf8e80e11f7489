"""Token ids of whole texts, with each distinct word encoded once per slice at most."""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Words kept with their ids between slices; beyond that the memory starts afresh.
KEPT_WORDS = 250_000
# Lower-case Latin letters, then ASCII punctuation without the apostrophe: two
# pieces to a tokenizer that splits letters from symbols, with nothing to normalise.
_PLAIN = re.compile(r"([a-zà-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# A-Z as a-z, and every ASCII white space as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_PROBE = ["The End, of a Día-long <b>word</b>\n\tdon't 12 times...  Ça è un  test? [x]", "ﬁn été  ok"]


class TextEncoder:
    """Encodes texts with a tokenizer file, without special tokens.

    A tokenizer that drops white space treats every word alike wherever it stands,
    so a text's ids are its words' ids in a row.  Whether that holds for the given
    file is tried on a few strings; where it doesn't, texts are encoded whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        # Strings that stand for a token of their own where they are spelled exactly so.
        self._marks = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        whole = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {ord(c): whole.pre_tokenize_str(c)[0][0] for c in map(chr, range(33, 256)) if not c.isspace()}
        data = [x.encode() for x in _PROBE]
        probe = np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)])
        by_word, whole_texts = self._by_word(*probe), self._whole(*probe)
        self._words_stand_alone = all(np.array_equal(a, b) for a, b in zip(by_word, whole_texts))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text.

        Text i is the UTF-8 in ``data[offsets[i]:offsets[i + 1]]``.
        """
        by_word = self._words_stand_alone
        if by_word and self._marks:
            folded = _FOLD[data].tobytes()
            by_word = not any(mark in folded for mark in self._marks)
        return (self._by_word if by_word else self._whole)(data, offsets)

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(x) for x in ids], dtype=np.int64)
        return np.array([i for x in ids for i in x], dtype=np.uint32), counts

    def _piece(self, piece: str) -> bytes:
        """Ids of a run of letters or of symbols, remembered like a word of its own."""
        ids = self._known.get(piece)
        if ids is None:
            tokens = self._tokenizer.model.tokenize(piece if piece.isascii() else piece.translate(self._bytes))
            ids = self._known[piece] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def _learn(self, words: list[str]) -> None:
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        other = []
        for word in words:
            plain = _PLAIN.fullmatch(word)
            if plain:
                letters, symbols = plain.groups()
                ids = self._piece(letters)
                if symbols:
                    self._known[word] = ids + self._piece(symbols)
            else:
                other.append(word)
        for i in range(0, len(other), 4096):
            part = other[i:i + 4096]
            for word, e in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._known[word] = array("I", e.ids).tobytes()

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                                 pa.py_buffer(_FOLD[data]))
        split = pc.split_pattern(texts, " ")
        flat = pc.list_flatten(split).dictionary_encode()
        words, at = flat.dictionary.to_numpy(zero_copy_only=False).tolist(), flat.indices.to_numpy()
        known = self._known
        missing = [w for w in words if w not in known]
        if missing:
            kept = {w: known[w] for w in words if w in known} if len(known) > KEPT_WORDS else {}
            self._learn(missing)
            known.update(kept)
        encoded = [known[w] for w in words]
        ids = np.frombuffer(b"".join(encoded), dtype=np.uint32)
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        starts = np.cumsum(lengths) - lengths
        taken = lengths[at]
        ends = np.cumsum(taken)
        out = ids[np.arange(int(taken.sum())) + np.repeat(starts[at] - (ends - taken), taken)]
        upto = np.concatenate([[0], ends])
        counts = np.diff(upto[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])])
        return out, counts
