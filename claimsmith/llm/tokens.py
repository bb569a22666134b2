"""Subword tokens: encoding texts with a SentencePiece BPE vocabulary, and decoding ids.

Merging runs in vectorised rounds over many words at once.  All symbols lie
in one flat array.  A round finds the best-ranked pair of every word with a
segmented minimum, merges its occurrences from the left in all words
together and closes the gaps, until no word has a pair left to merge.

Only models of the kind used here are accepted: BPE with byte fallback,
no text normalisation, white space kept and escaped as U+2581.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from claimsmith.llm import textarrays as ta
from claimsmith.llm.staging import ship_package

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_NEVER = np.int64(1) << 62
#: Words whose ids a worker keeps at a time.
CACHED_WORDS = 200_000
#: Bytes of text that are encoded, and handed on, at once.
SLICE_BYTES = 1 << 20
_NO_IDS = np.zeros(0, np.int32)


def read_model(path: str | None = None) -> list[tuple[str, float, str]]:
    """Text, score and kind of each piece of the model file, by id.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    kinds = (("byte", model.is_byte), ("control", model.is_control), ("unknown", model.is_unknown), ("unused", model.is_unused))
    pieces = [
        (model.id_to_piece(i), model.get_score(i), next((k for k, holds in kinds if holds(i)), "normal"))
        for i in range(model.get_piece_size())
    ]
    if sum(kind == "byte" for *_, kind in pieces) != 256 or any(k == "unused" or k == "normal" and SPACE in t.lstrip(SPACE) for t, _, k in pieces):
        raise ValueError("the model needs byte fallback, and white space at the start of pieces only")
    return pieces


class PairTable:
    """A fixed set of keys in an open hash table that many keys are looked up in at once."""

    def __init__(self, keys: np.ndarray):
        self.size = 1 << (int(len(keys)).bit_length() + 3)
        self.keys = np.full(self.size, -2)
        rest = keys
        slot = self._slot(rest)
        while len(rest):
            free = self.keys[slot] == -2
            self.keys[slot[free]] = rest[free]
            left = self.keys[slot] != rest
            rest, slot = rest[left], (slot[left] + 1) % self.size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.size.bit_length() + 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or ``size`` for keys that are not in the set."""
        slot = self._slot(keys)
        held = self.keys[slot]
        found = np.where(held == keys, slot, self.size)
        rest = np.flatnonzero((held != keys) & (held != -2))
        while len(rest):
            slot[rest] = (slot[rest] + 1) % self.size
            held = self.keys[slot[rest]]
            hit = held == keys[rest]
            found[rest[hit]] = slot[rest[hit]]
            rest = rest[~hit & (held != -2)]
        return found


class Pieces:
    """A vocabulary prepared for merging; small enough to broadcast, as it never grows with the data."""

    def __init__(self, pieces: list[tuple[str, float, str]]):
        ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == "normal"}
        self.size = len(pieces)
        symbols = dict(ids)
        for text in ids:
            for c in text:
                symbols.setdefault(c, len(pieces) + len(symbols) - len(ids))
        self.width = len(pieces) + len(symbols)
        self.byte_ids = np.zeros(256, np.int32)
        for i, (text, _, kind) in enumerate(pieces):
            if kind == "byte":
                self.byte_ids[int(text[3:5], 16)] = i
        self.char_ids = np.full(0x110000, -1, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.char_ids[ord(text)] = i
        order = {score: rank for rank, score in enumerate(sorted({pieces[i][1] for i in ids.values()}, reverse=True))}
        pairs, neighbours = {}, set()
        for text, i in ids.items():
            for cut in range(1, len(text)):
                neighbours.add((symbols[text[cut - 1]], symbols[text[cut]]))
                if text[:cut] in symbols and text[cut:] in symbols:
                    pairs[symbols[text[:cut]] * self.width + symbols[text[cut:]]] = (order[pieces[i][1]], i)
        self.pairs = PairTable(np.array(list(pairs), np.int64))
        slots = self.pairs.find(np.array(list(pairs), np.int64))
        self.ranks = np.full(self.pairs.size + 1, _NEVER)
        self.merged = np.full(self.pairs.size + 1, -1)
        self.ranks[slots], self.merged[slots] = np.array(list(pairs.values())).T
        self.neighbours = PairTable(np.array([a * self.width + b for a, b in neighbours], np.int64))
        self.surfaces = [self._surface(text, kind) for text, _, kind in pieces]
        self.cache: dict[str, bytes] = {}

    @staticmethod
    def _surface(text: str, kind: str) -> bytes:
        if kind == "byte":
            return bytes([int(text[3:5], 16)])
        return {"control": "", "unknown": " ⁇ "}.get(kind, text.replace(SPACE, " ")).encode()

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands in the pair table; the last place means that it never merges."""
        return self.pairs.find(np.where((left >= 0) & (right >= 0), left * self.width + right, -1))

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers, all words being merged together."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.char_ids[codes].astype(np.int64)
        # A pair of characters that no piece holds side by side is never bridged: the parts merge on their own.
        key = np.where((symbol[:-1] >= 0) & (symbol[1:] >= 0), symbol[:-1] * self.width + symbol[1:], -1)
        joined = (self.neighbours.find(key) < self.neighbours.size) & (owner[1:] == owner[:-1])
        part = np.cumsum(np.append(False, ~joined))
        place = np.arange(len(symbol))
        final = np.full(len(symbol), -2, np.int64)
        never = self.pairs.size
        pair = np.full(len(symbol), never)
        fresh = np.flatnonzero(joined)
        while len(symbol):
            pair[fresh] = self._find(symbol[fresh], symbol[fresh + 1])
            rank = self.ranks[pair]
            first = np.flatnonzero(np.diff(part, prepend=-1))
            sizes = np.diff(np.append(first, len(part)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            done = best == _NEVER
            final[place[done]] = symbol[done]
            chosen = (rank == best) & ~done
            # Of overlapping pairs, as in "aaa", every second one merges.
            run = np.flatnonzero(chosen & ~np.append(False, chosen[:-1]))
            index = np.arange(len(chosen))
            since = np.zeros(len(chosen), np.int64)
            since[run] = run
            chosen &= (index - np.maximum.accumulate(since)) % 2 == 0
            chosen = self._only_first(symbol, part, pair, rank, chosen)
            symbol = np.where(chosen, self.merged[pair], symbol)
            keep = ~done & ~np.append(False, chosen[:-1])
            symbol, part, place, pair, chosen = symbol[keep], part[keep], place[keep], pair[keep], chosen[keep]
            # Only pairs with a symbol that has just changed are looked up again.
            fresh = chosen | np.append(chosen[1:], False)
            last = np.append(part[1:] != part[:-1], True)[: len(part)]
            pair[fresh & last] = never
            fresh = np.flatnonzero(fresh & ~last)
        return self._ids(final, codes, owner, len(words))

    def _only_first(self, symbol, part, pair, rank, chosen) -> np.ndarray:
        """Put off all but a part's first merge where that merge could make a pair of the same or a better rank.

        One merge at a time would then take the new pair first.
        """
        at = np.flatnonzero(chosen)
        again = np.flatnonzero(part[at[1:]] == part[at[:-1]])
        if not len(again):
            return chosen
        at = np.unique(np.concatenate([at[again], at[again + 1]]))
        new = self.merged[pair[at]]
        after = np.minimum(at + 2, len(symbol) - 1)
        before = np.maximum(at - 1, 0)
        left = np.where(chosen[np.maximum(at - 2, 0)] & (at > 1), self.merged[pair[np.maximum(at - 2, 0)]], symbol[before])
        right_rank = np.where((part[after] == part[at]) & (after == at + 2), self.ranks[self._find(new, symbol[after])], _NEVER)
        left_rank = np.where((part[before] == part[at]) & (before == at - 1), self.ranks[self._find(left, new)], _NEVER)
        early = np.unique(part[at[np.minimum(left_rank, right_rank) <= rank[at]]])
        if len(early):
            spots = np.flatnonzero(chosen)
            late = np.append(False, part[spots[1:]] == part[spots[:-1]]) & np.isin(part[spots], early)
            chosen = chosen.copy()
            chosen[spots[late]] = False
        return chosen

    def _ids(self, final: np.ndarray, codes: np.ndarray, owner: np.ndarray, n: int) -> list[bytes]:
        """Split the merged symbols by word; characters without a piece become their UTF-8 bytes."""
        alone = np.flatnonzero((final == -1) | (final >= self.size))
        kept = np.flatnonzero(final != -2)
        if len(alone):
            texts = [chr(c).encode("utf-8", "surrogatepass") for c in codes[alone].tolist()]
            width = np.ones(len(final), np.int64)
            width[alone] = [len(t) for t in texts]
            out = np.repeat(final[kept], width[kept])
            starts = np.cumsum(width[kept]) - width[kept]
            at = np.repeat(starts[np.searchsorted(kept, alone)], width[alone])
            at += np.arange(len(at)) - np.repeat(np.cumsum(width[alone]) - width[alone], width[alone])
            out[at] = self.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
            owner = np.repeat(owner[kept], width[kept])
        else:
            out, owner = final[kept], owner[kept]
        out = out.astype(np.int32).tobytes()
        cuts = (4 * np.searchsorted(owner, np.arange(n + 1))).tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null or empty text has none."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list({w for words in split for w in words if w not in self.cache})
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            self.cache.update(zip(part, self.merge_words(part)))
        return [np.frombuffer(b"".join([self.cache[w] for w in words]), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts before a text."""
        surfaces = self.surfaces
        parts = [surfaces[i] for i in ids.tolist()]
        if parts and parts[0][:1] == b" " and ids[0] != 0:
            parts[0] = parts[0][1:]
        text = b"".join(parts)
        try:
            return text.decode()
        except UnicodeDecodeError:
            return _decode_bytewise(text)


def _decode_bytewise(text: bytes) -> str:
    """UTF-8 in which every byte that belongs to no character gives one U+FFFD."""
    out, at = [], 0
    while at < len(text):
        try:
            out.append(text[at:].decode())
            break
        except UnicodeDecodeError as e:
            out.append(text[at : at + e.start].decode() + "�")
            at += e.start + 1
    return "".join(out)


def encode(df: DataFrame, pieces: Pieces, text_col: str = "text", to: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``df`` plus the token ids of each whole text; a null or empty text has an empty list.

    With ``decoded`` the text that the ids stand for is added under that name,
    by the same workers.  Texts of any length are encoded whole, and rows that
    repeat are encoded each time.  Columns that have one of the new names already are replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(pieces)
    kept = [c for c in df.columns if c not in (to, decoded)]
    new = [StructField(to, ArrayType(IntegerType()))] + ([StructField(decoded, StringType())] if decoded else [])
    names = [*kept, *(f.name for f in new)]

    def tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(parts, text_col, SLICE_BYTES):
            ids = shared.value.encode(part.column(text_col).to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            columns = [part.column(c) for c in kept] + [pa.ListArray.from_arrays(ends, np.concatenate([_NO_IDS, *ids]))]
            if decoded:
                columns.append(pa.array([shared.value.decode(i) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    return df.select(*dict.fromkeys([*kept, text_col])).mapInArrow(tokens, StructType([df.schema[c] for c in kept] + new))


def decode(df: DataFrame, pieces: Pieces, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``df`` plus the text that each list of token ids stands for; a null list gives an empty text."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf(StringType())
    def text_of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in parts:
            yield pd.Series(["" if ids is None else shared.value.decode(ids) for ids in lists], dtype=object)

    return df.withColumn(to, text_of(F.col(ids_col)))
