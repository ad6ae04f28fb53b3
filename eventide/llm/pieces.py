"""SentencePiece BPE: texts to piece ids and back, in vectorised merge rounds.

Words are taken apart into characters that lie in one flat array.  Each round
finds the best pair of neighbours in every word at once, merges it, and closes
the gaps, until no word has a pair left.  Words that were met before come from
a cache.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters encoded at a time, so that memory doesn't follow a text's length.
SLICE = 500_000
#: Rows of a batch that are converted at a time.
ROWS = 200
#: Words kept between batches, about 200 bytes each; a fuller cache starts anew.
CACHE_WORDS = 300_000
#: Words with more symbols are merged pair by pair where a round can do only one.
LONG_WORD = 200

_NEVER = np.int32(2**31 - 1)
_SYMBOL_BITS = 22
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


def _slices(text: str) -> Iterator[str]:
    """``text`` in parts of about SLICE characters; each ends before a single
    space, which the next part stands behind."""
    top = 0
    while top < len(text) or top and top == len(text):
        end = text.find(" ", top + SLICE)
        while end > 0 and text[end - 1] in (" ", SPACE):
            end = text.find(" ", end + 1)
        end = len(text) if end < 0 else end
        yield text[top:end]
        top = end + 1


def _words(text: str) -> list[str]:
    """The words of a text that stands behind a space: each without the space
    in front, further ones as they are."""
    words = text.split(" ")
    if SPACE in text or "" in words:
        words = [w[1:] for w in _WORD.findall(SPACE + text.replace(" ", SPACE))]
    return words


class Pieces:
    """The tables of a BPE model file with byte fallback.

    The model must keep texts as they are, but for a space put in front, and
    must have no pieces that span the end of a word; others raise ValueError.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                   for i in range(size)]
        normal = {p: i for i, p in enumerate(names) if not special[i]}
        probe = f"a  Béﬁ {SPACE}x\t\n "
        if (any(re.search(f"[^{SPACE}]{SPACE}", p) or not set(p) <= normal.keys() for p in normal)
                or model.decode(model.encode(probe)) != probe.replace(SPACE, " ")
                or model.encode("a")[:1] != model.encode("a b")[:1]):
            raise ValueError(f"{path}: not a BPE model of whole words that keeps texts as they are")
        scores = {-model.get_score(i) for i in normal.values()}
        place = {score: n for n, score in enumerate(sorted(scores))}
        self.rank = np.full(size, _NEVER, dtype=np.int32)
        for i in normal.values():
            self.rank[i] = place[-model.get_score(i)]
        self.symbol = np.arange(0x110000, dtype=np.int32) + size  # characters without a piece
        for piece, i in normal.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        pairs = {(normal[p[:k]] << _SYMBOL_BITS) | normal[p[k:]]: i for p, i in normal.items()
                 for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal}
        self.pairs = np.array(list(pairs), dtype=np.int64)
        self.merged = np.array(list(pairs.values()), dtype=np.int32)
        self._index()
        # A piece is calm if it is merged before every piece that it is part of.
        self.calm = np.ones(size, dtype=bool)
        for part in (self.pairs >> _SYMBOL_BITS, self.pairs & ((1 << _SYMBOL_BITS) - 1)):
            self.calm[part[self.rank[self.merged] <= self.rank[part]]] = False
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.size = size
        self.text = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                     else bytes([int(p[3:5], 16)]) if model.is_byte(i)
                     else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _index(self) -> None:
        """A hash table of the pairs: each takes the first free slot from its own on."""
        self.slot_bits = int(len(self.pairs) * 4).bit_length()
        size = 1 << self.slot_bits
        self.slot_key = np.full(size, -1, dtype=np.int64)
        self.slot_made = np.full(size, -1, dtype=np.int32)
        left, at = np.arange(len(self.pairs)), self._slot(self.pairs)
        while len(left):
            free = self.slot_key[at] < 0
            self.slot_key[at[free]] = self.pairs[left[free]]
            placed = self.slot_key[at] == self.pairs[left]
            self.slot_made[at[placed]] = self.merged[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) % size

    def _slot(self, key: np.ndarray) -> np.ndarray:
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.slot_bits)).astype(np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        key = (left.astype(np.int64) << _SYMBOL_BITS) | right
        at = self._slot(key)
        there = self.slot_key[at]
        made = np.where(there == key, self.slot_made[at], np.int32(-1))
        open_ = np.flatnonzero((there != key) & (there >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slot_key) - 1)
            there = self.slot_key[at[open_]]
            same = there == key[open_]
            made[open_[same]] = self.slot_made[at[open_[same]]]
            open_ = open_[~same & (there >= 0)]
        return made

    def _ranks(self, made: np.ndarray) -> np.ndarray:
        return np.where(made < 0, _NEVER, self.rank[made])

    def _merge_one_by_one(self, symbols: list[int]) -> list[int]:
        """The merges of one word with a queue, best pair first, then leftmost."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        table = self.__dict__.setdefault("_table", dict(zip(self.pairs.tolist(),
                                                            self.merged.tolist())))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                a, b = symbols[i], symbols[after[i]]
                if (made := table.get((a << _SYMBOL_BITS) | b)) is not None:
                    heapq.heappush(queue, (int(self.rank[made]), i, a, b, made))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, a, b, made = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = made, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols; ``word`` numbers the word of each symbol."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        made = np.full(len(symbols), -1, dtype=np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        made[inside] = self._pair(symbols[inside], symbols[inside + 1])
        while len(symbols):
            rank = self._ranks(made)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            first = np.repeat(best, sizes)
            hits = np.flatnonzero((rank == first) & (rank != _NEVER))
            new_word = np.r_[True, word[hits][1:] != word[hits][:-1]] if len(hits) else hits > 0
            calm = self.calm[made[hits]]
            # Overlapping pairs: the first, third, ... of each run
            new_run = new_word | np.r_[True, np.diff(hits) != 1][:len(hits)]
            run = np.flatnonzero(new_run)
            offset = np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))
            take = hits[np.where(calm, offset % 2 == 0, new_word)]

            over = best == _NEVER
            slow = np.zeros(len(starts), dtype=bool)
            if (sizes > LONG_WORD).any():
                turn = np.searchsorted(starts, hits[new_word & ~calm], side="right") - 1
                slow[turn] = True
                slow &= sizes > LONG_WORD
                for k in np.flatnonzero(slow):
                    ids = self._merge_one_by_one(symbols[starts[k]:starts[k] + sizes[k]].tolist())
                    done.append((np.array(ids, dtype=np.int32), np.full(len(ids), word[starts[k]])))
            ended = np.repeat(over, sizes)
            done.append((symbols[ended], word[ended]))

            keep = ~np.repeat(over | slow, sizes)
            take = take[keep[take]]
            symbols[take] = made[take]
            keep[take + 1] = False
            place = np.cumsum(keep) - 1
            changed = place[take]
            symbols, word, made = symbols[keep], word[keep], made[keep]
            for at in (changed, changed[changed > 0] - 1):
                made[at] = -1
                at = at[at + 1 < len(word)]
                at = at[word[at] == word[at + 1]]
                made[at] = self._pair(symbols[at], symbols[at + 1])
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with a space in front, into the cache."""
        text = "".join([SPACE + w for w in words])
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
        symbols = self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")]
        symbols, word = self._merge(symbols, np.repeat(np.arange(len(words), dtype=np.int32), sizes))
        lost = np.flatnonzero(symbols >= self.size)
        if len(lost):  # characters without a piece become their bytes
            codes = [chr(c).encode("utf-8", "replace") for c in (symbols[lost] - self.size).tolist()]
            times = np.ones(len(symbols), dtype=np.int64)
            times[lost] = [len(c) for c in codes]
            places = np.repeat(symbols >= self.size, times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[places] = self.bytes[np.frombuffer(b"".join(codes), dtype=np.uint8)]
        counts = np.bincount(word, minlength=len(words))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, symbols.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words``, one after another, and where each word's end."""
        if len(self.known) > CACHE_WORDS:
            self._forget()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), dtype=np.int64,
                         count=len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            unknown = [words[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            at[new] = np.fromiter(map(self.known.__getitem__, unknown), dtype=np.int64,
                                  count=len(new))
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)], ends

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has;
        an empty or null text has none."""
        found, counts = [np.zeros(0, dtype=np.int32)], np.zeros(len(texts), dtype=np.int64)
        words: list[str] = []
        owners: list[tuple[int, int]] = []  # text, words so far
        length = 0

        def flush() -> None:
            nonlocal words, owners, length
            if words:
                ids, ends = self._encode_words(words)
                found.append(ids)
                which, last = (np.array(x) for x in zip(*owners))
                np.add.at(counts, which, np.diff(np.r_[0, ends[last - 1]]))
            words, owners, length = [], [], 0

        for k, text in enumerate(texts):
            for part in _slices(text or ""):
                words += _words(part)
                owners.append((k, len(words)))
                length += len(part)
                if length >= SLICE:
                    flush()
        flush()
        return np.concatenate(found), counts

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that make no character become U+FFFD."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _in_parts(batches: Iterator[pa.Array], convert) -> Iterator[pa.Array]:
    """``convert`` a few hundred rows at a time and hand them on at once, so that
    neither side holds the results of a whole batch."""
    for column in batches:
        for top in range(0, max(len(column), 1), ROWS):
            yield convert(column.slice(top, ROWS))


def codec(spark: SparkSession, model_path: str):
    """(encode, decode, round_trip): functions on columns.

    ``encode`` turns texts into their piece ids, an array of int, ``decode``
    turns ids into texts, and ``round_trip`` gives both for a text, as the
    fields ``ids`` and ``decoded``.  The driver reads the model file and sends
    its tables, of fixed size, to the executors.  A null or empty text has no
    ids, and null or no ids give an empty text.  No begin or end ids are added.
    """
    shared = spark.sparkContext.broadcast(Pieces(model_path))

    def to_ids(texts: pa.Array) -> pa.Array:
        ids, counts = shared.value.encode_all(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()),
                                        pa.array(ids, pa.int32()))

    def to_texts(lists: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(ids.values.to_numpy(zero_copy_only=False))
                         if ids.is_valid else "" for ids in lists], pa.string())

    def to_both(texts: pa.Array) -> pa.Array:
        ids = to_ids(texts)
        return pa.StructArray.from_arrays([ids, to_texts(ids)], names=["ids", "decoded"])

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(batches, to_ids)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(batches, to_texts)

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(batches, to_both)

    return encode, decode, round_trip
