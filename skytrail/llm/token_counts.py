"""Token counts by byte-pair merging of many words at once in numpy arrays.

The words of a batch lie in one array of symbols. In every round each word merges
its pair of lowest rank, all words together; words without a pair to merge leave
the array with their count. Counts equal those of the tokenizer library for the
same model file. Known words are looked up, so each is merged once per worker.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in normalized text
PRETOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_RANK = np.iinfo(np.int32).max


class PieceMerger:
    """Symbols, ranked pairs and known words of a sentence-piece BPE model."""

    def __init__(self, path: str, most_known: int = 400_000) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        other = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        normal = [i for i in range(library.vocab_size()) if not any(kind(i) for kind in other)]
        pieces = {library.id_to_piece(i): library.get_score(i) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{path} has pieces that go across words")
        symbols = {piece: i for i, piece in enumerate(dict.fromkeys(chain(pieces, *pieces)))}
        rank_of = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = [
            (symbols[piece[:cut]] * len(symbols) + symbols[piece[cut:]], symbols[piece], rank_of[score])
            for piece, score in pieces.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        ]
        self.size = len(symbols)
        self.pairs, self.merged, ranks = (np.array(x, np.int64) for x in zip(*sorted(pairs)))
        self.ranks = ranks.astype(np.int32)
        # A merge is final if no later pair with its result ranks as low: then a
        # word can merge all places of that rank at once.
        result = np.full(self.size, NO_RANK, np.int32)
        result[self.merged] = self.ranks
        next_rank = np.full(self.size, NO_RANK, np.int32)
        for part in (self.pairs // self.size, self.pairs % self.size):
            np.minimum.at(next_rank, part, self.ranks)
        self.final = next_rank > result
        self.tokens = np.array([1 if s in pieces else len(s.encode()) for s in symbols], np.int64)
        self.by_char = np.full(0x110000, -1, np.int32)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.by_char[ord(symbol)] = i
        # What follows from a merge stays within one growing piece. Places further apart
        # than two such pieces don't affect each other.
        self.reach = 2 * max(map(len, pieces)) + 2
        # Neighbours that no piece holds are never merged, nor is anything across them.
        neighbours = {pair for piece in pieces for pair in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(symbols[a] * self.size + symbols[b] for a, b in neighbours), np.int64)
        # Words after one space are keyed without it, all else as a tuple.
        self.known: dict[str | tuple[str], int] = {}
        self.most_known = most_known

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word, merged together round by round.

        Words are cut where no merge can reach across, so that long ones need few rounds.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids, word = self.by_char[codes].astype(np.int64), np.repeat(np.arange(len(words)), lengths)
        # A character that no piece holds becomes its bytes.
        n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        near = ids[:-1] * self.size + ids[1:]
        at = np.minimum(np.searchsorted(self.neighbours, near), len(self.neighbours) - 1)
        cut = (word[:-1] != word[1:]) | (ids[:-1] < 0) | (ids[1:] < 0) | (self.neighbours[at] != near)
        begins = np.r_[True, cut] if len(ids) else np.zeros(0, bool)
        owners, word = word[begins], np.cumsum(begins) - 1
        counts = np.bincount(word, np.where(ids < 0, n_bytes, 0), len(owners)).astype(np.int64)
        while len(ids):
            key = ids[:-1] * self.size + ids[1:]
            key[(word[:-1] != word[1:]) | (ids[:-1] < 0) | (ids[1:] < 0)] = -1
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.append(np.where(self.pairs[at] == key, self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == NO_RANK
            if done.any():
                left = ids[done]
                counts += np.bincount(word[done], np.where(left < 0, 0, self.tokens[left]), len(owners)).astype(np.int64)
            place = np.flatnonzero((rank == best) & ~done)
            if not len(place):
                break
            result, owner = self.merged[at[place]], word[place]
            first = np.r_[True, owner[1:] != owner[:-1]]
            group = np.cumsum(first) - 1
            whole = np.logical_and.reduceat(self.final[result], np.flatnonzero(first))[group]
            run = np.r_[True, np.diff(place) > 1] | first
            in_run = np.arange(len(place)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            apart = first | np.r_[True, np.diff(place) > self.reach]
            take = np.where(whole, in_run % 2 == 0, apart)
            place, result = place[take], result[take]
            ids[place] = result
            keep = ~done
            keep[place + 1] = False
            ids, word = ids[keep], word[keep]
        return np.bincount(owners, counts, len(words)).astype(np.int64)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, as the library counts them without added ones."""
        split = []
        for text in self.library.normalize(texts):
            if text.startswith(SPACE) and SPACE * 2 not in text and not text.endswith(SPACE):
                split.append(text.split(SPACE)[1:])
            else:
                parts = PRETOKEN.findall(text)
                split.append([p[1:] if p[0] == SPACE != p[1:2] != "" else (p,) for p in parts])
        if len(self.known) > self.most_known:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for start in range(0, len(new), 50_000):
            part = new[start : start + 50_000]
            self.known.update(zip(part, self.merge([SPACE + w if isinstance(w, str) else w[0] for w in part]).tolist()))
        return [sum(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def merger(path: str) -> PieceMerger:
    """One merger per worker and model file."""
    return PieceMerger(path)


def token_count(text: Column, model: str) -> Column:
    """Number of tokens of each whole text; a NULL text counts as empty and has none.

    ``model`` is the path of a sentence-piece BPE model that every worker can read.
    """

    def counted(texts: pa.Array) -> pa.Array:
        counts: list[int] = []
        for start in range(0, len(texts), 256):
            counts += merger(model).count([text or "" for text in texts.slice(start, 256).to_pylist()])
        return pa.array(counts, pa.int64())

    return F.arrow_udf(counted, "long").asNondeterministic()(text.cast("string"))


def token_report(docs: DataFrame, model: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counted = docs.select(
        F.col(key),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
