"""Token ids of whole texts under a tokenizer that drops white space."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import Model

#: Words whose ids a worker remembers: this many used lately, and as many older ones.
CACHED_WORDS = 600_000

#: Letters that stand alone in Unicode's normal form, then ASCII punctuation: always these two pieces.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SIMPLE_WORD = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]*)").fullmatch


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Pieces(dict):
    """Ids of the pieces that the tokenizer's model sees, found when first asked for."""

    def __init__(self, model: Model):
        self._tokenize = model.tokenize

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = b"".join([t.id.to_bytes(4, "little") for t in self._tokenize(piece)])
        return ids


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space, word by word.

    No token spans white space, so a text's ids are those of its words, and known words are looked
    up. New words go through the tokenizer's own steps, its model once for each distinct piece. A
    full memory keeps the words used since it was last full, so frequent ones stay. Ids are kept as
    little-endian unsigned 32-bit numbers.
    """

    _made: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._pieces = _Pieces(self._tokenizer.model)
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        letters = (c for c in map(chr, range(128, 256)) if re.match(f"[{_LETTERS}]", c))
        self._written = str.maketrans({c: self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """One encoder per worker process, so that its memory of words lasts over tasks, until ``forget``."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def forget(self) -> None:
        """Give back the memory of words. An idle worker would hold it while other stages run."""
        self._ids, self._older = {}, {}
        self._pieces.clear()

    def _learn(self, words: Iterable[bytes]) -> None:
        rest, pieces, older = [], self._pieces, self._older
        for w in words:
            if w in older:
                self._ids[w] = older[w]
            elif simple := _SIMPLE_WORD(w.decode()):
                letters, marks = simple.groups()
                letters = letters.lower()
                ids = pieces[letters if letters.isascii() else letters.translate(self._written)]
                self._ids[w] = ids + pieces[marks] if marks else ids
            else:
                rest.append(w)
        for at in range(0, len(rest), 2000):
            self._learn_any(rest[at : at + 2000])

    def _learn_any(self, words: list[bytes]) -> None:
        text = b" ".join(words)
        plain = self._tokenizer.normalizer.normalize_str(text.decode())
        ends = np.cumsum([len(w) + 1 for w in plain.split(" ")])
        if len(ends) != len(words) or any(s in text for s in self._special):
            # White space beyond ASCII inside a word, or special tokens: rare, so one by one.
            for w in words:
                ids = self._tokenizer.encode(w.decode(), add_special_tokens=False).ids
                self._ids[w] = np.array(ids, "<u4").tobytes()
            return
        found = self._tokenizer.pre_tokenizer.pre_tokenize_str(plain)
        ids = [self._pieces[piece] for piece, _ in found]
        cuts = np.searchsorted([start for _, (start, _) in found], ends).tolist()
        for w, begin, end in zip(words, [0, *cuts], cuts):
            self._ids[w] = b"".join(ids[begin:end])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, four bytes each."""
        if len(self._ids) > CACHED_WORDS:
            self._ids, self._older = {}, self._ids
        if len(self._pieces) > CACHED_WORDS:
            self._pieces.clear()
        split = [t.split() for t in texts]
        found = [list(map(self._ids.get, words)) for words in split]
        self._learn({w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None})
        return [b"".join([self._ids[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids)
                for words, ids in zip(split, found)]
