"""Scoring texts with a hidden Markov language model trained on the corpus.

Training learns the states from word classes: frequent words are classes of their
own, and all others share classes by their ending. Expected counts of the
forward-backward recursion are summed over all partitions in every round. Then
every word of the training texts gets probabilities of its own in the states: its
expected count in each, smoothed by its class. A text's probability is exact: the
forward recursion over the whole text, scaled at every word, with the end of the
text as a last token.

Counts of all words, in all and by state, are tables, not dictionaries in memory.
Workers hold only the words above a count that at most ``KNOWN_WORDS`` words
reach; what is known of the others comes by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.llm.text import encoded
from skytrail.workspace import fresh_folder

KNOWN_WORDS = 262_144
OWN_CLASSES = 4096
ENDING_BYTES, ENDING_CLASSES = 3, 1024
END_CLASS = OWN_CLASSES + ENDING_CLASSES
CLASSES = END_CLASS + 1
END = b"\n"  # stands for the end of a text: no word holds it
WINDOW, MARGIN = 512, 32  # words that Baum-Welch reads as one, and those it looks beyond them
COUNTED_AT_ONCE = 500_000
UNIT = 65536  # expected counts of words are kept as whole multiples of 1 / UNIT


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (lower-case bytes) and ``n`` over all texts, each text's end counted as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def batch() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for rows in batches:
            for data in encoded(rows.column(0)):
                counts.update(data.lower().split())
                counts[END] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield batch()
                    counts.clear()
        yield batch()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts, and the size of each class of the others."""

    words: list[bytes]  # most frequent first
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    distinct: int

    @property
    def least_count(self) -> int:
        """Every word with this count or a higher one is among ``words``."""
        return int(self.counts.min()) if len(self.counts) else 2**63 - 1

    @property
    def classes(self) -> np.ndarray:
        """Class of each token number: the frequent words, any other word by its ending, the end."""
        own = min(len(self.words), OWN_CLASSES)
        shared = [ending_class(word) for word in self.words[own:]]
        return np.r_[np.arange(own), np.array(shared, np.int64), np.arange(OWN_CLASSES, CLASSES)]

    @property
    def priors(self) -> np.ndarray:
        """Share of each class in all tokens, never zero."""
        share = self.class_tokens + 1.0
        return share / share.sum()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Sums over the table of counts; at most ``KNOWN_WORDS`` words reach the driver."""
    words = counts.where(F.col("word") != END)
    level = F.floor(F.log2("n") * 8)
    levels = words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect()
    total, lowest = 0, None
    for at, n in sorted(map(tuple, levels), reverse=True):
        total += n
        if total > KNOWN_WORDS:
            break
        lowest = at
    frequent = []
    if lowest is not None:
        held = words.where(level >= lowest).select("word", "n").toArrow()
        frequent = sorted((-n, word) for word, n in zip(held["word"].to_pylist(), held["n"].to_pylist()))
    sums = counts.groupBy(F.when(F.col("word") == END, END_CLASS).otherwise(ending_column()).alias("class"))
    tokens, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for r in sums.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[r["class"]], distinct[r["class"]] = r.n, r.words
    whole = int(tokens.sum()), int(distinct.sum())
    for i, (n, word) in enumerate(frequent[:OWN_CLASSES]):
        tokens[i], distinct[i] = -n, 1
        tokens[ending_class(word)] += n
        distinct[ending_class(word)] -= 1
    return Vocabulary([w for _, w in frequent], np.array([-n for n, _ in frequent], np.int64), tokens, distinct, *whole)


def ending_class(word: bytes) -> int:
    return OWN_CLASSES + crc32(word[-ENDING_BYTES:]) % ENDING_CLASSES


def ending_column() -> Column:
    """``ending_class`` of the column ``word``."""
    ending = F.expr(f"substring(word, -least({ENDING_BYTES}, length(word)), {ENDING_BYTES})")
    return F.lit(OWN_CLASSES) + F.crc32(ending) % ENDING_CLASSES


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as token numbers, the sums that known counts give, and its other words.

    Takes ``key``, ``held_out`` and ``text``. ``seen`` counts the known words, and
    ``base`` sums log10(count + 1) over them. ``tokens`` are numbered as in
    ``Vocabulary.classes``; ``others`` has the words that are not held, in order.
    """
    words, n_end = vocabulary.words, int(vocabulary.class_tokens[END_CLASS])
    logs = np.log10(vocabulary.counts + 1.0)
    base_end = float(np.log10(n_end + 1.0))
    shift = len(words) - OWN_CLASSES  # from a shared class to its token number
    kind = docs.schema["key"].dataType.simpleString()
    fields = ["key", "held_out", "n_tokens", "seen", "base", "tokens", "others"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {word: i for i, word in enumerate(words)}
        for batch in batches:
            for start in range(0, len(batch), 512):
                part, rows = batch.slice(start, 512), []
                for data in encoded(part.column(2)):
                    text = data.lower().split()
                    found = np.fromiter(map(place.get, text, repeat(-1)), np.int32, len(text))
                    new = np.flatnonzero(found < 0)
                    others = [text[i] for i in new.tolist()]
                    base = float(logs[found[found >= 0]].sum())
                    found[new] = np.fromiter(map(ending_class, others), np.int32, len(others)) + shift
                    tokens = np.append(found, np.int32(END_CLASS + shift)).tobytes()
                    rows.append((len(text) + 1, len(text) - len(new) + (n_end > 0), base + base_end, tokens, others))
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
                columns = [pa.array(column, t) for column, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], fields)

    return docs.select("key", "held_out", "text").mapInArrow(
        read, f"key {kind}, held_out boolean, n_tokens long, seen long, base double, tokens binary, others array<binary>"
    )


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of the next state, and of a class in a state."""

    first: np.ndarray
    next: np.ndarray
    emit: np.ndarray  # by class (or word), then state

    def forward(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of each text's probability; all texts advance together, word by word."""
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths, kind="stable")
        lengths, flat = lengths[order], np.concatenate([texts[i] for i in order])
        starts = np.cumsum(lengths) - lengths
        total = np.zeros(len(texts))
        state = np.tile(self.first, (len(texts), 1))
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than t
        for t, n in enumerate(active.tolist()):
            state = state[:n] if t == 0 else state[:n] @ self.next
            state = state * self.emit[flat[starts[:n] + t]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state /= scale[:, None]
        result = np.empty(len(texts))
        result[order] = total
        return result

    def posteriors(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's probabilities of the states, texts in order; their sums by move and at the beginning.

        Long texts are cut into windows, which all advance together. A window also
        reads the ``MARGIN`` words before and after it, so its states, and the move to the
        next window, are those of the whole text but for what lies further away.
        """
        k, flat = len(self.first), np.concatenate(texts)
        ends = np.cumsum([len(text) for text in texts])
        begins = np.r_[0, ends[:-1]]
        windows = [
            (max(begin, i - MARGIN), min(end, i + WINDOW + MARGIN), i, min(end, i + WINDOW))
            for begin, end in zip(begins.tolist(), ends.tolist())
            for i in range(begin, end, WINDOW)
        ]
        windows.sort(key=lambda w: w[0] - w[1])
        starts, stops, own, own_end = map(np.array, zip(*windows))
        opening = np.isin(starts, begins)
        lengths = stops - starts
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left").tolist()
        usual = np.linalg.matrix_power(self.next, 64)[0]  # as often as the states occur
        move, emission = self.next.astype(np.float32), self.emit.astype(np.float32)
        back_move, ones = np.ascontiguousarray(move.T), np.ones(k, np.float32)
        forward, scaled = [], []
        for t, n in enumerate(active):
            emit = emission[flat[starts[:n] + t]]
            state = np.where(opening[:, None], self.first, usual).astype(np.float32) if t == 0 else forward[-1][:n] @ move
            state *= emit
            scale = (1 / (state @ ones))[:, None]
            state *= scale
            emit *= scale
            forward.append(state)
            scaled.append(emit)
        moves, posterior = np.zeros((k, k)), np.empty((len(flat), k), np.float32)
        back = np.ones((active[-1], k), np.float32)
        for t in range(len(active) - 1, -1, -1):
            n, at = active[t], starts[: active[t]] + t
            # Only words near an end can lie in another window's part.
            counted = slice(None) if MARGIN <= t < WINDOW else (at >= own[:n]) & (at < own_end[:n])
            if t + 1 < len(active):
                m = active[t + 1]
                ahead = scaled[t + 1] * back
                if isinstance(counted, slice):
                    moves += forward[t][:m].T @ ahead
                else:
                    moves += forward[t][:m][counted[:m]].T @ ahead[counted[:m]]
                back = np.ones((n, k), np.float32)
                np.matmul(ahead, back_move, out=back[:m])
            posterior[at[counted]] = (forward[t] * back)[counted]
        return posterior, moves * self.next, posterior[begins].sum(0, dtype=np.float64)

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Rows by class, then by state for the next state, then one for the first state."""
        posterior, moves, first = self.posteriors(texts)
        return np.vstack([_sums(np.concatenate(texts), posterior, CLASSES), moves, first])


def _sums(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of ``values`` in each of ``n`` groups."""
    return np.stack([np.bincount(groups, column, n) for column in values.T], axis=1)


def _texts(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(data, np.int32) for data in column.to_pylist()]


def estimated(expected: np.ndarray, priors: np.ndarray) -> HiddenMarkovModel:
    """The model that ``expected_counts`` make most likely, smoothed."""
    emit = expected[:CLASSES] + priors[:, None] * 100
    moves, first = expected[CLASSES:-1] + 1, expected[-1] + 1
    return HiddenMarkovModel(first / first.sum(), moves / moves.sum(1, keepdims=True), emit / emit.sum(0))


def train(texts: DataFrame, vocabulary: Vocabulary, states: int = 8, rounds: int = 8, seed: int = 42) -> HiddenMarkovModel:
    """Baum-Welch over the classes of all ``tokens``; each round sums the counts of every partition."""
    priors, classes = vocabulary.priors, vocabulary.classes
    rng = np.random.default_rng(seed)
    emit = priors[:, None] * np.exp(rng.normal(0, 0.5, (CLASSES, states)))
    stay = np.full((states, states), 0.1 / max(1, states - 1)) + np.eye(states) * 0.9
    model = HiddenMarkovModel(np.full(states, 1 / states), stay / stay.sum(1, keepdims=True), emit / emit.sum(0))
    columns = [f"s{i}" for i in range(states)]
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + states + 1, states))
            for batch in batches:
                for start in range(0, len(batch), 1024):
                    total += model.expected_counts([classes[text] for text in _texts(batch.column(0).slice(start, 1024))])
            used = np.flatnonzero(total.any(axis=1))
            arrays = [pa.array(used), *(pa.array(total[used, s]) for s in range(states))]
            yield pa.RecordBatch.from_arrays(arrays, ["row", *columns])

        schema = "row long, " + ", ".join(f"{c} double" for c in columns)
        sums = texts.select("tokens").mapInArrow(expect, schema).groupBy("row").agg(*(F.sum(c).alias(c) for c in columns))
        total = np.zeros((CLASSES + states + 1, states))
        for row in sums.collect():  # at most one per class and state
            total[row.row] = row[1:]
        model = estimated(total, priors)
    return model


def other_counts(states: int) -> list[bytes]:
    """Names of the rows for moves from each state, first states and the end; no word holds a space."""
    return [b" %d" % i for i in range(states + 2)]


def words_by_state(texts: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel) -> DataFrame:
    """A last round of Baum-Welch whose counts are kept for each word.

    Returns ``word``, its count ``n``, and ``s0``, ``s1``, ...: how often each state is
    expected to have emitted it, times ``UNIT``. Rows with ``n`` 0 have the counts of
    moves, of first states and of the end, named by ``other_counts``.
    """
    words, classes, states = vocabulary.words, vocabulary.classes, len(model.first)
    columns = ["n", *(f"s{i}" for i in range(states))]

    def rows(found: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([found, *map(pa.array, sums.astype(np.int64).T)], ["word", *columns])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, path = np.zeros((len(classes), states + 1)), np.zeros((states + 1, states))
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                texts = _texts(part.column(0))
                tokens = np.concatenate(texts)
                posterior, moves, first = model.posteriors([classes[text] for text in texts])
                path += np.vstack([moves, first])
                values = np.c_[np.ones(len(tokens), np.float32), np.rint(posterior * UNIT)]
                total += _sums(tokens, values, len(classes))
                others = part.column(1).flatten().dictionary_encode()
                new = (tokens >= len(words)) & (tokens < len(classes) - 1)
                yield rows(others.dictionary, _sums(others.indices.to_numpy(), values[new], len(others.dictionary)))
        used = np.flatnonzero(total[: len(words), 0])
        yield rows(pa.array([words[i] for i in used.tolist()], pa.binary()), total[used])
        path = np.vstack([path * UNIT, total[-1, 1:]])
        yield rows(pa.array(other_counts(states), pa.binary()), np.c_[np.zeros(len(path)), path])

    schema = "word binary, " + ", ".join(f"{c} long" for c in columns)
    found = texts.select("tokens", "others").mapInArrow(expect, schema)
    return found.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns))


@dataclass
class WordEmissions:
    """Probabilities of single words in the states.

    A class's probability in a state is shared among its words by their expected
    counts there. Each word, and one for all unseen, counts once more, spread over
    the states as the class is.
    """

    of_class: np.ndarray
    spread: np.ndarray
    whole: np.ndarray

    @classmethod
    def fitted(cls, model: HiddenMarkovModel, vocabulary: Vocabulary, expected: np.ndarray) -> WordEmissions:
        """``expected`` has the expected counts of each class's words by state."""
        spread = (expected + 1 / expected.shape[1]) / (expected.sum(1, keepdims=True) + 1)
        return cls(model.emit, spread, expected + spread * (vocabulary.class_words[:, None] + 1))

    def emit(self, classes: np.ndarray, expected: np.ndarray | float) -> np.ndarray:
        """Of words by their classes and expected counts; classes of a single word have its probabilities."""
        share = (expected + self.spread[classes]) / self.whole[classes]
        alone = (classes < OWN_CLASSES) | (classes == END_CLASS)
        return self.of_class[classes] * np.where(alone[:, None], 1.0, share)


def score_texts(
    docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", states: int = 8, rounds: int = 8
) -> DataFrame:
    """log10 probability of every text, by a model of those that are not ``held_out``.

    Returns the key, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those in the training texts), ``train_tokens``, ``base_score`` (single words
    by their counts plus one) and ``score``. A NULL text counts as empty, a NULL
    ``held_out`` as false. Repeated rows are counted and returned as often as they
    occur. Without training texts every token is unknown.
    """
    folder = fresh_folder(docs.sparkSession, "hidden-markov")
    read = docs.sparkSession.read.parquet
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text")
    )
    word_counts(rows.where(~F.col("held_out"))).write.parquet(f"{folder}/counts")
    words = vocabulary(read(f"{folder}/counts"))
    encode(rows, words).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = read(f"{folder}/texts")
    training = texts.where(~F.col("held_out"))
    model = train(training, words, states, rounds - 1)
    words_by_state(training, words, model).write.parquet(f"{folder}/words")
    by_state = read(f"{folder}/words")
    columns = [f"s{i}" for i in range(states)]
    rare = by_state.where((F.col("n") < words.least_count) & (F.col("n") > 0))

    # Expected counts of the held words, by token number, and of each class.
    n_held = len(words.words)
    classes, place = words.classes, {word: i for i, word in enumerate(words.words)}
    expected, in_class = np.zeros((len(classes), states)), np.zeros((CLASSES, states))
    held = by_state.where((F.col("n") >= words.least_count) & (F.col("n") > 0)).toArrow()
    at = [place[word] for word in held["word"].to_pylist()]
    for s, column in enumerate(columns):
        expected[at, s] = held[column].to_numpy() / UNIT
    np.add.at(in_class, classes, expected)
    for row in rare.groupBy(ending_column().alias("class")).agg(*(F.sum(c) for c in columns)).collect():
        in_class[row[0]] += np.array(row[1:]) / UNIT
    others = {bytes(r.word): r[2:] for r in by_state.where("n = 0").collect()}
    path = np.array([others.get(name, [0] * states) for name in other_counts(states)]) / UNIT
    in_class[END_CLASS] = path[-1]
    model = estimated(np.vstack([in_class, path[:-1]]), words.priors)
    emissions = WordEmissions.fitted(model, words, in_class)
    by_word = HiddenMarkovModel(model.first, model.next, emissions.emit(classes, expected))

    def packed(*sums: pa.Array) -> pa.Array:
        rows = np.stack([s.to_numpy() / UNIT for s in sums], axis=1).astype(np.float32)
        return pa.array([row.tobytes() for row in rows], pa.binary())

    def sequence(tokens: pa.Array, places: pa.Array, sums: pa.Array) -> pa.Array:
        """Scores, with the joined words' probabilities put in at their places among the others."""
        scores = []
        for start in range(0, len(tokens), 4096):
            texts, joined, shared = [], [], [np.empty(0, np.int64)]
            n = len(classes)
            for data, at, found in zip(*(column.slice(start, 4096).to_pylist() for column in (tokens, places, sums))):
                text = np.frombuffer(data, np.int32)
                if at:
                    text = text.copy()
                    known = np.flatnonzero((text >= n_held) & (text < len(classes) - 1))[at]
                    shared.append(classes[text[known]])
                    text[known] = np.arange(n, n + len(at))
                    joined += found
                    n += len(at)
                texts.append(text)
            counts = np.frombuffer(b"".join(joined), np.float32).reshape(-1, states)
            emit = np.vstack([by_word.emit, emissions.emit(np.concatenate(shared), counts)])
            scores.append(HiddenMarkovModel(by_word.first, by_word.next, emit).forward(texts))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    others = texts.select("row", F.posexplode("others").alias("place", "word"))
    known = rare.select("word", "n", F.arrow_udf(packed, "binary")(*columns).alias("sums"))
    found = others.join(known, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("logs"),
        F.count("n").alias("more"),
        F.collect_list(F.struct("place", "sums")).alias("found"),
    )
    size = float(np.log10(words.tokens + words.distinct + 1))
    score = F.arrow_udf(sequence, "double")("tokens", "found.place", "found.sums")
    return texts.drop("others").join(found, "row", "left").select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * size).alias("base_score"),
        score.alias("score"),
    )
