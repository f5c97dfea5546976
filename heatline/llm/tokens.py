"""Token ids of whole texts, with a memory of words seen before.

Byte-level BPE never merges across a single space between two other characters,
so the ids of a text are those of its space-separated pieces in a row. Each
distinct piece is encoded once by the tokenizers library and then looked up.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Pieces remembered per worker process before the memory is emptied.
REMEMBERED = 1_000_000
NEWLINE = "Ċ"  # how byte-level BPE writes a line feed; no word has it


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE's letter for each byte: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class Known(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes texts with one tokenizer file; special tokens in a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        self.words = Tokenizer(self.whole.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(c, "isolated") for c in (NEWLINE, ",", ".")])
        self.newline = self.whole.token_to_id(NEWLINE)
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.known, self.n_learnt = Known(), 0
        self.start, self.size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)  # by number, in ids
        self.ids, self.n_ids = np.zeros(1 << 18, np.uint32), 0

    def _add(self, numbers: list[int], ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.start[numbers], self.size[numbers] = starts + self.n_ids, sizes
        self.ids[self.n_ids : self.n_ids + len(ids)] = ids
        self.n_ids += len(ids)

    def _learn(self) -> None:
        """Encode the pieces numbered since the last call, each as it stands after a space.

        Words, also with a comma or full stop, go to the model at once. Pieces with
        white space at an end get the size -1: their ids depend on their neighbours.
        """
        while len(self.known) > len(self.start):
            self.start, self.size = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.size))
        plain, others = {}, {}
        for piece, k in islice(reversed(self.known.items()), len(self.known) - self.n_learnt):
            if piece.isalpha() or piece[-1:] in (",", ".") and piece[:-1].isalpha():
                plain[piece] = k
            elif not piece or piece[0].isspace() or piece[-1].isspace():
                self.size[k] = -1
            else:
                others[piece] = k
        self.n_learnt = len(self.known)
        if plain:
            space = self.letters[32]
            text = space + " ".join(plain).encode().decode("latin-1").translate(self.letters).replace(space, NEWLINE + space)
            ids = np.array(self.words.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.r_[np.flatnonzero(ids == self.newline), len(ids)]
            starts = np.r_[0, ends[:-1] + 1]
            self._add(list(plain.values()), ids, starts, ends - starts)
        if others:
            each = [e.ids for e in self.whole.encode_batch_fast([" " + p for p in others], add_special_tokens=False)]
            sizes = np.fromiter(map(len, each), np.int64, len(each))
            self._add(list(others.values()), np.fromiter(chain.from_iterable(each), np.uint32, int(sizes.sum())), np.cumsum(sizes) - sizes, sizes)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as uint32; none for None."""
        if len(self.known) > REMEMBERED:
            self._forget()
        firsts, numbers = [], []
        for text in texts:
            first, *rest = (text or "").split(" ")
            firsts.append(first)
            numbers.append(np.fromiter(map(self.known.__getitem__, rest), np.int64, len(rest)))
        self._learn()
        heads = self.whole.encode_batch_fast(firsts, add_special_tokens=False)
        out = []
        for text, first, head, own in zip(texts, firsts, heads, numbers, strict=True):
            sizes = self.size[own]
            if len(own) and (not first or first[-1].isspace() or sizes.min() < 0):
                # Two spaces in a row, or white space beside one, join with their neighbours.
                out.append(np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32))
                continue
            before = np.cumsum(sizes) - sizes
            rest = self.ids[np.repeat(self.start[own] - before, sizes) + np.arange(int(sizes.sum()))]
            out.append(np.concatenate([np.array(head.ids, np.uint32), rest]))
        return out


@cache
def encoder(definition: str) -> Encoder:
    """One encoder per worker process and tokenizer definition."""
    return Encoder(definition)
