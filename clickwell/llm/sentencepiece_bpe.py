"""SentencePiece BPE encoding and decoding of whole texts.

Words that a worker hasn't met before are encoded together: their symbols lie in
one flat numpy array, and in each round every word merges its best-ranked pair at
the leftmost places, after which the array is compacted.  Rounds go on until no
word has a pair left.  Texts are then put together from the ids of their words.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwell.llm.worker import held

SPACE = "▁"
NONE = np.iinfo(np.int32).max
#: Words whose ids a worker keeps; beyond that it starts afresh.
REMEMBERED_WORDS = 700_000


class PieceEncoder:
    """Encodes as the sentencepiece library does, for BPE models with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.library.get_piece_size())
        self.size = len(ids)
        if any(self.library.is_unused(i) for i in ids) or not self.library.is_byte(self.library.piece_to_id("<0x00>")):
            raise ValueError("only models with byte fallback and without unused pieces are supported")
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.pieces = {self.library.id_to_piece(i): i for i in ids if i not in special}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = self.library.eos_id()
        self._prepare_symbols()
        self._prepare_pairs()
        self._prepare_words()
        self.known: dict[str, bytes] = {"": b""}

    def _symbol(self, text: str) -> int | None:
        """Pieces are numbered by id; other characters follow, by code point."""
        if text in self.pieces:
            return self.pieces[text]
        return self.size + ord(text) if len(text) == 1 else None

    def _prepare_symbols(self) -> None:
        self.symbol_of_char = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.symbol_of_char[ord(piece)] = i

    def _prepare_pairs(self) -> None:
        """The piece and the rank of every pair of symbols that may merge."""
        scores = {p: self.library.get_score(i) for p, i in self.pieces.items()}
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs, overtaken = {}, set()
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                overtaken.update(part for part in (left, right) if scores.get(part, np.inf) < scores[piece])
                a, b = self._symbol(left), self._symbol(right)
                if a is not None and b is not None:
                    pairs[a << 21 | b] = (rank[scores[piece]], i)
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k][0] for k in sorted(pairs)], dtype=np.int32)
        self.pair_pieces = np.array([pairs[k][1] for k in sorted(pairs)], dtype=np.int64)
        #: Ranks whose piece is part of a better-ranked one: after one such merge, a new
        #: pair may come before the next merge of the same rank.
        self.one_at_a_time = np.zeros(len(rank), dtype=bool)
        self.one_at_a_time[[rank[scores[p]] for p in overtaken]] = True

    def _prepare_words(self) -> None:
        """Texts may be cut before a run of spaces and around characters that never merge."""
        merging = {c for p in self.pieces if len(p) > 1 for c in p}
        self.line_break_alone = "\n" not in merging
        inner = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.word = re.compile(r"(?s).+" if inner else rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.plain_words = not inner

    def _words(self, normal: str) -> list[str]:
        if not self.plain_words or SPACE * 2 in normal or " " in normal:
            return self.word.findall(normal)
        if self.line_break_alone:
            normal = normal.replace("\n", " \n ")
        return normal.replace(SPACE, " " + SPACE).split(" ")

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 21 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        return np.where(found, self.pair_ranks[at], NONE), self.pair_pieces[at]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of all words, with each symbol's word, in order."""
        done = []
        rank = np.full(len(symbols), NONE, dtype=np.int32)
        piece = np.zeros(len(symbols), dtype=np.int64)
        stale = np.ones(len(symbols), dtype=bool)
        while len(symbols):
            same = np.zeros(len(symbols), dtype=bool)
            same[:-1] = word[1:] == word[:-1]
            rank[~same] = NONE
            at = np.flatnonzero(stale & same)
            rank[at], piece[at] = self._lookup(symbols[at], symbols[at + 1])

            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            if (over := best == NONE).any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, piece, best = (x[~over] for x in (symbols, word, rank, piece, best))
                if not len(symbols):
                    break

            chosen = np.flatnonzero(rank == best)
            # Of neighbouring candidates, which share a symbol, every other one merges.
            new_run = np.r_[True, np.diff(chosen) > 1]
            in_run = np.arange(len(chosen)) - np.maximum.accumulate(np.where(new_run, np.arange(len(chosen)), 0))
            first = np.r_[True, word[chosen][1:] != word[chosen][:-1]]
            chosen = chosen[first | (in_run % 2 == 0) & ~self.one_at_a_time[best[chosen]]]

            symbols[chosen] = piece[chosen]
            stale = np.zeros(len(symbols), dtype=bool)
            stale[chosen] = True
            stale[np.maximum(chosen - 1, 0)] = True
            keep = np.ones(len(symbols), dtype=bool)
            keep[chosen + 1] = False
            symbols, word, rank, piece, stale = (x[keep] for x in (symbols, word, rank, piece, stale))
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _learn(self, words: list[str]) -> None:
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols, word = self._merge(self.symbol_of_char[chars], np.repeat(np.arange(len(words)), lengths))
        ends = np.searchsorted(word, np.arange(1, len(words) + 1))
        unknown = set(word[symbols >= self.size].tolist())
        data, start = symbols.astype("<i4").tobytes(), 0
        for n, (text, end) in enumerate(zip(words, ends.tolist())):
            ids = data[4 * start : 4 * end]
            if n in unknown:
                parts = ([s] if s < self.size else [self.byte_ids[b] for b in chr(s - self.size).encode()] for s in symbols[start:end].tolist())
                ids = np.fromiter(chain.from_iterable(parts), dtype="<i4").tobytes()
            self.known[text] = ids
            start = end

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text and the end id; NULL counts as empty."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        words = [self._words(x) for x in self.library.normalize([t or "" for t in texts])]
        if new := list(set(chain.from_iterable(words)).difference(self.known)):
            self._learn(new)
        end = np.array([self.end_id], dtype="<i4").tobytes()
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, w)) + end, dtype="<i4") for w in words]

    @property
    def surfaces(self) -> pa.Array:
        """The bytes each id stands for."""
        if not hasattr(self, "_surfaces"):
            surfaces = [b""] * self.size
            for piece, i in self.pieces.items():
                surfaces[i] = piece.replace(SPACE, " ").encode()
            for b, i in enumerate(self.byte_ids):
                surfaces[i] = bytes([b])
            surfaces[self.library.unk_id()] = " ⁇ ".encode()
            self._surfaces = pa.array(surfaces, pa.large_binary())
        return self._surfaces

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of arrays of ids that :meth:`encode` made, without the space put before them.

        The bytes of all ids lie one after the other; a text ends where its last id's bytes do.
        """
        starts = ids.offsets.to_numpy()
        parts = self.surfaces.take(ids.values[starts[0] : starts[-1]])
        _, ends, data = parts.buffers()
        ends = np.frombuffer(ends, dtype=np.int64) if len(parts) else np.zeros(1, dtype=np.int64)
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends[starts - starts[0]]), data or pa.py_buffer(b""))
        texts = pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string())


def encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder for a model; the file must be at this path on every machine."""
    return held(("pieces", model_file), lambda: PieceEncoder(model_file))


def list_array(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, "<i4"), *values]), type=kind))


def encode_text(text: Column, model_file: str) -> Column:
    """An array of the text's token ids with the end id last; NULL and empty texts have the end id only."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own = encoder(model_file)
        return pa.concat_arrays([list_array([], pa.int32()), *(list_array(own.encode(texts.slice(i, 2000).to_pylist()), pa.int32()) for i in range(0, len(texts), 2000))])

    return ids(text)


def decode_ids(ids: Column, model_file: str) -> Column:
    """The text that an array of ids from :func:`encode_text` stands for; NULL stays NULL."""

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        return encoder(model_file).decode(arrays)

    return text(ids)
