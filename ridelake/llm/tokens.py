"""Token ids of whole texts with public tokenizer files, a distinct word at a time.

White space always separates the tokenizers' words, so a text's ids are those of
its pieces in order.  Each process remembers the ids of pieces it has met; only
new ones go through the tokenizer, many to a call.  A text with unusual white
space, where pieces would not be independent, is encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Remembered pieces of a process: about 200 bytes each.
MAX_PIECES = 700_000
# Bytes of text that are encoded together: common pieces are looked up once for each such run.
ENCODED_BYTES = 1 << 23
# Words joined into one text for the tokenizer, whose time a word grows with longer ones.
JOINED_WORDS = 32
_TAIL = ".,;:!?"
# How byte-level vocabularies write a space.
_BYTE_SPACE = "\u0120"


def _listed(pieces: pa.Array) -> list[str]:
    """Texts without spaces as Python strings; one joined text is much faster to convert than each."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), pa.scalar(" ", pieces.type))[0].as_py()
    return joined.split(" ") if len(pieces) else []


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, the same as the tokenizer's own."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens' strings in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        # Either a line break is a token of its own, or white space leaves no trace.
        line = self._ids("a\nb")
        self.keeps_space = len(line) > 2
        self.mark = "\n" if self.keeps_space else "\x01"
        self.mark_id = self._ids(self.mark)[0]
        self.line = np.array([self.mark_id], "<u4").tobytes()
        # Ids whose text begins with a space; where spaces are kept, each word after one has exactly one of them.
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(1 + max(vocabulary.values()), bool)
        self.after_space[[i for t, i in vocabulary.items() if t[0] == _BYTE_SPACE]] = True
        self.pieces: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _many(self, words: list[str], lead: str) -> dict[str, bytes]:
        """Ids of words, each after ``lead``, by joining them into longer texts.

        Words after a space begin with a token that shows it; others are parted by a mark that none contains.
        """
        out, marked = {}, not (self.keeps_space and lead)
        gap = "" if not marked else self.mark if self.keeps_space else f" {self.mark} "
        parts = [words[at : at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
        for at in range(0, len(parts), 64):
            group = parts[at : at + 64]
            texts = [gap.join([lead + w for w in part]) for part in group]
            for part, joined in zip(group, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                ids = np.array(joined.ids, "<u4")
                data, found = ids.tobytes(), np.flatnonzero(ids == self.mark_id if marked else self.after_space[ids])
                cuts = [-4, *(4 * found).tolist(), 4 * len(ids)] if marked else [*(4 * found).tolist(), 4 * len(ids)]
                out.update((w, data[a + 4 * marked : b]) for w, a, b in zip(part, cuts[:-1], cuts[1:], strict=True))
        return out

    def _learn(self, new: set[str], lead: str) -> dict[str, bytes]:
        """Ids of new words; closing punctuation is a token run of its own after a letter."""
        ended = {w: c for w in new if w[-1] in _TAIL and (c := w.rstrip(_TAIL)) and c[-1].isalpha()}
        known = self.pieces if lead or not self.keeps_space else {}
        ids = self._many([*(new - ended.keys()), *(set(ended.values()) - new - known.keys())], lead)
        tails = {t: np.array(self._ids(t), "<u4").tobytes() for t in {w[len(c) :] for w, c in ended.items()}}
        ids.update([(w, (ids.get(c) or known[c]) + tails[w[len(c) :]]) for w, c in ended.items()])
        return ids

    def _remember(self, new: set[str]) -> None:
        """Learn the ids of new pieces; None marks those that aren't independent of their neighbours."""
        if self.keeps_space:
            # A piece is a word after a space, or after a line break (or the start of the text).
            plain = {p for p in new if p and p[0] != "\n" and p.strip() == p}
            first = {p[1:] for p in new if p[:1] == "\n" and p[1:] and p[1:].strip() == p[1:]}
            after = {f"\n{w}": self.line + x for w, x in self._learn(first, "").items()}
            self.pieces |= dict.fromkeys(new) | self._learn(plain, " ") | after
        else:
            odd = {p: np.array(self._ids(p), "<u4").tobytes() for p in new if self.mark in p or not p.strip()}
            self.pieces |= odd | self._learn(new - odd.keys(), "")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null is empty.

        Arrow cuts the texts into pieces and finds the distinct ones, so Python
        handles each of those once however often it occurs.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.keeps_space:
            none, line = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
            cut = pc.binary_join_element_wise(line, pc.replace_substring(texts, "\n", " \n"), none)
        else:
            cut = pc.replace_substring(texts, "\n", " ")
        rows = pc.split_pattern(cut, " ")
        coded = rows.flatten().dictionary_encode()
        distinct = _listed(coded.dictionary)
        if len(self.pieces) > MAX_PIECES:
            # What this run has too is worth keeping.
            self.pieces = {p: self.pieces[p] for p in distinct if p in self.pieces}
        self._remember(set(distinct) - self.pieces.keys())
        ids = pa.array(map(self.pieces.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(coded.indices)
        _, offsets, data = ids.buffers()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).to_numpy())])
        at = np.frombuffer(offsets, np.int64)[bounds].tolist()
        gaps = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])[bounds]
        odd, skip = np.diff(gaps) > 0, 4 * self.keeps_space
        out = [data[a + skip : b].to_pybytes() if b > a else b"" for a, b in zip(at[:-1], at[1:], strict=True)]
        for i in np.flatnonzero(odd):
            out[i] = np.array(self._ids(texts[int(i)].as_py()), "<u4").tobytes()
        return out


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this process for a tokenizer file."""
    return PieceEncoder(path)


def returning_memory(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``task``, after which Arrow gives the memory that it no longer uses back to the system.

    Cutting texts into pieces takes some hundred MB.  The process waits for later
    tasks and would keep them while other work on the machine needs memory.
    """

    @wraps(task)
    def run(*args, **options) -> Iterator[pa.RecordBatch]:
        yield from task(*args, **options)
        pa.default_memory_pool().release_unused()

    return run
