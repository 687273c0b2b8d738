"""SentencePiece tokens of whole texts, for vocabularies built from merges.

A text begins as single characters. An agenda holds every adjacent pair that
is a piece of the vocabulary, best score first and leftmost first among equals;
the pair taken becomes one symbol and offers new pairs with its neighbours.
Characters that are no piece become the pieces of their bytes. The agendas of all
short words of a batch are arrays, from which each word takes its best pair at
the same time; a long word has a heap.

Where no piece continues over the start of a word, words never influence each
other, and the tokens of those met before are remembered. The model's own
library normalises the texts. It also encodes all words that are new in a batch,
and decodes every text that is not restored exactly, to check the results before
the batch is passed on.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces
REMEMBERED_WORDS = 500_000
SHORT_WORD = 40  # in characters; longer words are rarely met again
BATCH_ROWS = 4000  # tokens of so many documents are held at a time
TOKENS_TYPE = "struct<ids:array<int>,text:string>"

# Each byte that is no part of a character is shown as a sign of its own.
codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceCoder(dict):
    """Encodes and decodes with one model. As a dictionary it maps words to
    their tokens, as the bytes of 32-bit numbers."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        names = [library.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][1:-1], 16): i for i in ids if library.is_byte(i)}
        usual = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        if len(self.bytes) < 256 or any(map(library.is_unused, usual)):
            raise ValueError("the vocabulary must have a piece for every byte and no unused pieces")
        self.pieces = {names[i]: (-library.get_score(i), i) for i in usual}
        shown = [b""] * len(names)
        for byte, i in self.bytes.items():
            shown[i] = bytes([byte])
        for i in usual:
            shown[i] = names[i].replace(SPACE, " ").encode()
        shown[library.unk_id()] = " \u2047 ".encode()
        self.prefix = len(library.normalize("a")) - 1  # whether a space is put before texts
        # What each piece means, and once more for pieces at the begin of a text.
        first = [name[self.prefix :] if names[i].startswith(SPACE) else name for i, name in enumerate(shown)]
        self.shown, self.size = pa.array(shown + first, pa.binary()), len(names)
        self.unchecked: list[str] = []
        # The same for arrays: symbols are pieces, or characters beyond them.
        costs, self.cost = np.unique([self.pieces[names[i]][0] for i in usual], return_inverse=True)
        self.cost, rank = np.full(len(names), len(costs)), self.cost
        self.cost[usual] = rank
        self.symbol = np.arange(len(names), len(names) + 0x110000)
        for i in usual:
            if len(names[i]) == 1:
                self.symbol[ord(names[i])] = i
        splits = [(names[i][:k], names[i][k:], i) for i in usual for k in range(1, len(names[i]))]
        known = [(self.pieces[a][1] << 32 | self.pieces[b][1], i) for a, b, i in splits if a in self.pieces and b in self.pieces]
        self.pairs, self.joined = np.array(sorted(known) or [(-1, 0)]).T
        # Whether words can be encoded one by one.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.by_word = not joined

    def learn(self, words: list[str]) -> None:
        """Work out the tokens of all words that are not known yet."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > max(REMEMBERED_WORDS, len(words)):
            self.clear()
            new = words
        short = [word for word in new if len(word) <= SHORT_WORD]
        self.update(zip(short, self._merged_together(short)))
        self.update((word, array("i", self._merged(word)).tobytes()) for word in new if len(word) > SHORT_WORD)
        self.unchecked += new

    def _next_joined(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The piece that each of some symbols makes with the one after it, or 0."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (owner[at] == owner[after]) & (after > at), self.joined[found], 0)

    def _merged_together(self, words: list[str]) -> Iterator[bytes]:
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        joined = self._next_joined(symbols, owner, np.arange(len(symbols)))
        done = [(owner[:0], symbols[:0])]
        while len(symbols):
            cost = self.cost[joined]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(cost, starts), np.diff(np.append(starts, len(owner))))
            left = best < self.cost[0]
            done.append((owner[~left], symbols[~left]))
            taken = np.flatnonzero(left & (cost == best))
            taken = taken[np.diff(owner[taken], prepend=-1) > 0]  # the leftmost of each word
            symbols[taken] = joined[taken]
            left[taken + 1] = False
            at = np.cumsum(left)[taken] - 1
            symbols, owner, joined = symbols[left], owner[left], joined[left]
            at = np.concatenate([at, at[at > 0] - 1])
            joined[at] = self._next_joined(symbols, owner, at)
        owner, symbols = map(np.concatenate, zip(*done))
        symbols = symbols[np.argsort(owner, kind="stable")]
        # Characters that are no piece give way to their bytes.
        other = symbols >= self.size
        raw = (symbols[other] - self.size).astype(np.uint32).tobytes().decode("utf-32-le")
        size = np.ones(len(symbols), dtype=np.int64)
        size[other] = [len(character.encode()) for character in raw]
        tokens = np.repeat(symbols, size).astype(np.int32)
        tokens[np.repeat(other, size)] = [self.bytes[byte] for byte in raw.encode()]
        ends = np.cumsum(np.bincount(np.sort(owner), size, len(words))).astype(np.int64) * 4
        data = tokens.tobytes()
        return (data[a:b] for a, b in pairwise([0, *ends.tolist()]))

    def _merged(self, word: str) -> Iterator[int]:
        pieces, symbols, n = self.pieces, list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = enumerate(map(str.__add__, word, word[1:]))
        agenda = [(pieces[pair][0], i, pair) for i, pair in pairs if pair in pieces]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right == n or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            if end < n:
                before[end] = left
                if (wider := pair + symbols[end]) in pieces:
                    heappush(agenda, (pieces[wider][0], left, wider))
            if (start := before[left]) >= 0 and (wider := symbols[start] + pair) in pieces:
                heappush(agenda, (pieces[wider][0], start, wider))
        for symbol in filter(None, symbols):
            if symbol in pieces:
                yield pieces[symbol][1]
            else:
                yield from map(self.bytes.__getitem__, symbol.encode())

    def check(self, texts: pa.Array, ids: pa.ListArray, decoded: pa.Array) -> None:
        """Compare the words encoded since the last check, and the texts that
        came back changed, with the library's results."""
        words = [word for word in self.unchecked if word != SPACE]
        self.unchecked.clear()
        for word, expected in zip(words, self.library.encode([w.replace(SPACE, " ")[self.prefix :] for w in words])):
            if array("i", expected).tobytes() != self[word]:
                raise ValueError(f"{word!r} does not have the tokens {expected}")
        changed = pc.not_equal(texts, decoded)
        for own, expected in zip(decoded.filter(changed).to_pylist(), self.library.decode(ids.filter(changed).to_pylist())):
            if own != expected:
                raise ValueError(f"tokens mean {expected[:200]!r}, not {own[:200]!r}")

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Token ids of texts, without marks for their begins and ends. Each
        word is looked up once."""
        raw = [self.library.normalize(text).encode() for text in texts]
        ends = np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        begins = np.zeros(len(data), dtype=bool)
        if self.by_word:
            space = len(SPACE.encode())
            signs = np.lib.stride_tricks.sliding_window_view(data, space) if len(data) else data.reshape(0, 1)
            begins[: len(signs)] = (signs == np.frombuffer(SPACE.encode(), np.uint8)).all(axis=1)
            begins[space:] &= ~begins[:-space]
        begins[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.flatnonzero(begins)
        offsets = pa.py_buffer(np.append(starts, len(data)))
        words = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn(distinct)
        tokens = [self[word] for word in distinct]
        bounds = np.cumsum([0, *map(len, tokens)]) // 4
        ids = pa.ListArray.from_arrays(bounds.astype(np.int32), np.frombuffer(b"".join(tokens), np.int32))
        before = np.cumsum(np.append(0, np.diff(bounds)[words.indices.to_numpy()]))  # tokens before each word
        of_texts = before[np.searchsorted(starts, ends)].astype(np.int32)
        return pa.ListArray.from_arrays(of_texts, ids.take(words.indices).flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of tokens. The space put before a text is taken off again."""
        ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().copy()
        flat[ends[:-1][np.diff(ends) > 0]] += self.size
        shown = self.shown.take(pa.array(flat))
        ends = np.frombuffer(shown.buffers()[1], np.int32)[ends]
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), shown.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # tokens of bytes that are no characters
            return pa.array([text.decode("utf-8", "each_byte") for text in texts.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def coder(model: bytes) -> PieceCoder:
    """The coder of a model, kept for all batches that a Python worker gets."""
    return PieceCoder(model)


def with_tokens(docs: DataFrame, model_file: str, text: str = "text", column: str = "tokens") -> DataFrame:
    """Add to each document a struct of ``ids``, the tokens of its whole text,
    and ``text``, what they decode to.

    Null and empty texts have no tokens and decode to an empty text. A column of
    the same name is replaced, all others are kept. ``model_file`` is read where
    the job is started, and its content sent to the executors.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(TOKENS_TYPE)
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = coder(model.value)
        for batch in batches:
            for lo in range(0, len(batch), BATCH_ROWS):
                texts = batch.slice(lo, BATCH_ROWS).fill_null("")
                ids = own.encode(texts.to_pylist())
                decoded = own.decode(ids)
                own.check(texts, ids, decoded)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

    return docs.withColumn(column, tokens(F.col(text)))
