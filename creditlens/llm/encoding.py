"""Fast batch encoding with public tokenizer files.

Vocabulary files are read on the driver and sent to the executors, which need no
copy of their own.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np

#: Words whose ids a Python worker remembers at most.
_REMEMBERED = 1_000_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes with a tokenizer that drops white space and never joins what it separates.

    Each stretch between white space is then encoded alone, so its ids are looked
    up when it comes again.  The ids equal those of the tokenizer itself.
    """

    def __init__(self, specification: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(specification)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2") if max(vocabulary.values()) < 1 << 16 else np.dtype("<u4")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha()]
        for i in range(0, len(plain), 256):
            part = plain[i : i + 256]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, self.kind)
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(part):  # one run of letters is one word, ended by its last id
                data, size = ids.tobytes(), self.kind.itemsize
                self.known |= {w: data[a * size : b * size] for w, a, b in zip(part, [0, *ends.tolist()], ends.tolist())}
        rest = [w for w in words if w not in self.known]
        for w, e in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            self.known[w] = np.array(e.ids, self.kind).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as little-endian numbers of type ``kind``."""
        # str.split() also splits at four control characters that are no white space elsewhere.
        parts = [t.split() if t.isprintable() or not any(c in t for c in "\x1c\x1d\x1e\x1f") else None for t in texts]
        ids = [self._whole(t) if p is None else self._joined(p) for t, p in zip(texts, parts)]
        late = [i for i, x in enumerate(ids) if x is None]
        if late:
            new = set().union(*(parts[i] for i in late))
            if len(self.known) + len(new) > _REMEMBERED:
                self.known.clear()
            self._learn(list(new.difference(self.known)))
            for i in late:
                ids[i] = self._joined(parts[i])
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _joined(self, words: list[str]) -> bytes | None:
        """The ids of all words in a row, or None if one of them is new."""
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            return None


@cache
def word_encoder(specification: str) -> WordEncoder:
    """The worker's encoder for a tokenizer specification, kept between tasks."""
    return WordEncoder(specification)
