"""A recurrent language model that scores whole texts.

A gated recurrent unit reads a text word by word. Its state predicts first the class of the next
word and then the word among those of its class, so that no step looks at the whole vocabulary.
Classes hold words of similar frequency. Words beyond the ``VOCABULARY`` most frequent ones share a
class in which each has its frequency, so every word has a probability, unseen ones too.

Before training, the model gives each word its frequency. Training follows the gradients of the
states over windows of ``WINDOW`` words; the state itself is carried on from window to window.
Trainers work on documents of their own and then average their weights, in several rounds. A text is
scored from its first word to its end, with one state throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.blocks import key_rows, one_list, placed, stored, with_numbers
from shoplens.llm.words import SPACED, find_words, text_blocks
from shoplens.session import materialized

STATE = 32
CLASSES = 64
VOCABULARY = 4096
WINDOW = 16
LANES = 128  # sequences that a trainer reads side by side
SEQUENCE = 256  # words of a training sequence
ROUNDS = 2  # each learns from a part of the training documents of its own; together they use all
TRAINER_WORDS = 2_000_000  # words that one trainer learns from in a round, about
RATE = 0.1
SCORED = 1 << 15  # states whose predictions are computed at once
BLOCK_BYTES = 4 << 20  # many words are rare, and larger blocks name each less often

END = ""  # the word that ends each text


@dataclass
class Network:
    """Weights by the ids of words, which are ordered by frequency; the last id is any rare word."""

    first: np.ndarray  # first id of each class, and the number of ids
    end: int  # id of END
    words: np.ndarray  # (ids, 3 * STATE): what a word adds to the gates and the candidate state
    states: np.ndarray  # (STATE, 3 * STATE): what the state before adds
    classes: np.ndarray  # (STATE + 1, classes): weights and, last, frequency of each class
    members: np.ndarray  # (ids, STATE + 1): the same for each word within its class

    WEIGHTS = ("words", "states", "classes", "members")

    @classmethod
    def begin(cls, counts: np.ndarray, end: int) -> Network:
        """A model that predicts the ids by their ``counts`` whatever came before."""
        total = np.cumsum(counts[:-1])
        inner = np.searchsorted(total, total[-1] * np.arange(1, CLASSES) / CLASSES) + 1 if len(total) else []
        first = np.unique(np.concatenate([[0], inner, [len(counts) - 1, len(counts)]]).astype(np.int64))
        random = np.random.default_rng(0)
        sums = np.add.reduceat(counts, first[:-1])
        classes = np.zeros((STATE + 1, len(sums)))
        classes[-1] = np.log(sums / sums.sum())
        members = np.zeros((len(counts), STATE + 1))
        members[:, -1] = np.log(counts / np.repeat(sums, np.diff(first)))
        words = random.normal(0, 0.3, (len(counts), 3 * STATE))
        states = random.normal(0, 0.7 / STATE ** 0.5, (STATE, 3 * STATE))
        return cls(first, end, *(w.astype(np.float32) for w in (words, states, classes, members)))

    def packed(self) -> np.ndarray:
        return np.concatenate([getattr(self, name).ravel() for name in self.WEIGHTS])

    def unpacked(self, weights: np.ndarray) -> Network:
        at, found = 0, []
        for name in self.WEIGHTS:
            shape = getattr(self, name).shape
            found.append(weights[at:at + shape[0] * shape[1]].reshape(shape).astype(np.float32))
            at += shape[0] * shape[1]
        return Network(self.first, self.end, *found)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after a word, and what its gradient needs."""
        own, before = self.words[word], state @ self.states
        gates = 0.5 + 0.5 * np.tanh(0.5 * (own[:, :2 * STATE] + before[:, :2 * STATE]))
        update, reset = gates[:, :STATE], gates[:, STATE:]
        recalled = before[:, 2 * STATE:]
        new = np.tanh(own[:, 2 * STATE:] + reset * recalled)
        return state + update * (new - state), update, reset, recalled, new

    def predict(self, states: np.ndarray, ids: np.ndarray, learn: Learner | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The log-probability of each id after its state and, if the model learns, the states' gradients."""
        kind = np.searchsorted(self.first, ids, side="right") - 1
        order = np.argsort(kind, kind="stable")
        states, ids, kind = np.append(states[order], np.ones((len(ids), 1), np.float32), axis=1), ids[order], kind[order]
        each = np.arange(len(ids))
        scores, found = _softmax(states @ self.classes, each, kind)
        back = None
        if learn:
            scores[each, kind] -= 1
            back = scores @ self.classes.T
            learn.change("classes", slice(None), states.T @ scores)
        cuts = np.searchsorted(kind, np.arange(len(self.first)))
        for c in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.first) > 1)):
            rows, own = slice(cuts[c], cuts[c + 1]), slice(self.first[c], self.first[c + 1])
            at, place = each[:cuts[c + 1] - cuts[c]], ids[rows] - self.first[c]
            scores, more = _softmax(states[rows] @ self.members[own].T, at, place)
            found[rows] += more
            if learn:
                scores[at, place] -= 1
                back[rows] += scores @ self.members[own]
                learn.change("members", own, scores.T @ states[rows])
        result = np.empty_like(found)
        result[order] = found
        if learn:
            gradient = np.empty_like(back[:, :-1])
            gradient[order] = back[:, :-1]
            return result, gradient
        return result, None


def _softmax(scores: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's probabilities, and the logarithm of that in the given column."""
    scores -= scores.max(axis=1, keepdims=True)
    own = scores[rows, columns]
    np.exp(scores, out=scores)
    sums = scores.sum(axis=1)
    scores /= sums[:, None]
    return scores, own - np.log(sums)


class Learner:
    """Changes a network's weights by their gradients, each at a rate that falls with its past changes."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self.past = {name: np.full_like(getattr(network, name), 1.0) for name in Network.WEIGHTS}

    def change(self, name: str, rows, gradient: np.ndarray) -> None:
        past = self.past[name][rows] + gradient * gradient
        self.past[name][rows] = past
        getattr(self.network, name)[rows] -= RATE * gradient / np.sqrt(past)

    def learn(self, ids: np.ndarray, before: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> None:
        """Learn sequences of ids side by side; ``before`` has the id before each one, sizes fall."""
        net, state = self.network, np.zeros((len(first), STATE), np.float32)
        for begin in range(0, int(sizes[0]), WINDOW):
            past, at = [], []
            for t in range(begin, min(begin + WINDOW, int(sizes[0]))):
                n = np.searchsorted(-sizes, -t)
                at.append(first[:n] + t)
                old = state[:n]
                new, *parts = net.step(old, before[at[-1]])
                past.append((old, *parts))
                state = new
            # The states' weights stay the same until the whole window's gradients are known.
            ends = np.cumsum([0, *map(len, at)])
            places = np.concatenate(at)
            states = np.concatenate([p[0] + p[1] * (p[4] - p[0]) for p in past])
            _, gradient = net.predict(states, ids[places], self)
            later = np.zeros((0, STATE), np.float32)
            change, words = np.zeros_like(net.states), []
            for i in range(len(past) - 1, -1, -1):
                old, update, reset, recalled, new = past[i]
                own = gradient[ends[i]:ends[i + 1]].copy()
                own[:len(later)] += later
                d_update = own * (new - old) * update * (1 - update)
                d_new = own * update * (1 - new * new)
                d_reset = d_new * recalled * reset * (1 - reset)
                moved = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                words.append(np.concatenate([d_update, d_reset, d_new], axis=1))
                change += old.T @ moved
                later = own * (1 - update) + moved @ net.states.T
            self.change("states", slice(None), change)
            words, read = np.concatenate(words[::-1]), before[places]
            order = np.argsort(read, kind="stable")
            different, start = np.unique(read[order], return_index=True)
            self.change("words", different, np.add.reduceat(words[order], start))


def _before(ids: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The id before each id of texts that begin at ``first``."""
    before = np.concatenate([[end], ids[:-1]])
    before[first[first < len(ids)]] = end
    return before


def _train(shared):
    """One row for each partition: the weights learned from its texts, and the number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        learner, words = Learner(network.unpacked(network.packed())), 0
        for batch in batches:
            ids, counts = _flat(batch["ids"])
            before = _before(ids, np.cumsum(counts) - counts, network.end)
            pieces = -(-counts // SEQUENCE)
            part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = np.repeat(np.cumsum(counts) - counts, pieces) + part * SEQUENCE
            sizes = np.minimum(np.repeat(counts, pieces) - part * SEQUENCE, SEQUENCE)
            order = np.argsort(-sizes, kind="stable")
            groups = [order[i:i + LANES] for i in range(0, len(order), LANES)]
            for i in np.random.default_rng(len(order)).permutation(len(groups)):
                learner.learn(ids, before, first[groups[i]], sizes[groups[i]])
            words += len(ids)
        if words:
            weights = pa.array([learner.network.packed()], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([weights, pa.array([words], pa.int64())], names=["weights", "words"])

    return run


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the size of each row."""
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    return column.flatten().to_numpy().astype(np.int64), sizes.astype(np.int64)


def log_likelihoods(network: Network, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The natural log-probability of each text, given the ids of all texts and their sizes."""
    first = np.cumsum(sizes) - sizes
    before = _before(ids, first, network.end)
    order = np.argsort(-sizes, kind="stable")
    first, falling = first[order], -sizes[order]
    total = np.zeros(len(sizes))
    state = np.zeros((len(sizes), STATE), np.float32)
    states, places, waiting = [], [], 0
    longest = int(sizes.max(initial=0))
    for t in range(longest):
        n = np.searchsorted(falling, -t)
        at = first[:n] + t
        state = network.step(state[:n], before[at])[0]
        states.append(state)
        places.append(at)
        waiting += n
        if waiting >= SCORED or t == longest - 1:
            found, _ = network.predict(np.concatenate(states), ids[np.concatenate(places)])
            np.add.at(total, order[np.concatenate([np.arange(len(p)) for p in places])], found)
            states, places, waiting = [], [], 0
    return total


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block of texts as one row: its documents, their words by number, the distinct words and training counts."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
            words = find_words(data, offsets, SPACED)
            letters = words.data[SPACED[words.data]]
            ends = np.concatenate([[0], np.cumsum(words.end - words.start)])
            coded = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)).dictionary_encode()
            texts = len(offsets) - 1
            sizes = words.counts + 1
            code = np.full(sizes.sum(), len(coded.dictionary), dtype=np.int64)  # an END after each text
            last = np.zeros(len(code), dtype=bool)
            last[np.cumsum(sizes) - 1] = True
            code[~last] = coded.indices.to_numpy()
            train = np.repeat(batch["train"].slice(row, texts).to_numpy(zero_copy_only=False), sizes)
            distinct = pa.array([*coded.dictionary.to_pylist(), END], pa.string())
            rows = pa.StructArray.from_arrays([batch[c].slice(row, texts) for c in ("row", "train", "turn")], names=["row", "train", "turn"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["at"].slice(row, 1), pa.ListArray.from_arrays(pa.array([0, texts], pa.int32()), rows),
                    one_list(sizes, pa.int32()), one_list(code, pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct),
                    one_list(np.bincount(code[train], minlength=len(distinct)), pa.int64()),
                ],
                names=["block", "rows", "sizes", "code", "word", "n"],
            )


def _coded(total: int, distinct: int, rare: float, ids: int):
    """A row for each document of a block: the ids of its words, and what its words' counts say."""

    def run(block: pa.RecordBatch, found: pa.Table) -> pa.RecordBatch:
        sizes, code = block["sizes"][0].values.to_numpy(), block["code"][0].values.to_numpy()
        count, number = (placed(found, name, len(block["n"][0].values)) for name in ("count", "number"))
        number = np.where(number > 0, number - 1, ids - 1)
        base = np.log10((count + 1) / (total + distinct + 1))
        own = np.where(number == ids - 1, np.log10((count + 1) / rare), 0.0)
        first = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x[code], first) for x in ((count > 0).astype(np.int64), base, own)]
        edges = pa.array(np.append(first, len(code)), pa.int32())
        lists = pa.ListArray.from_arrays(edges, pa.array(number[code], pa.int32()))
        return pa.RecordBatch.from_arrays(
            [*block["rows"][0].values.flatten(), lists, pa.array(sizes, pa.int64()), *map(pa.array, sums)],
            names=["row", "train", "turn", "ids", "n_tokens", "n_known", "base_score", "rare_score"],
        )

    return run


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log_likelihoods(shared.value, *_flat(batch["ids"])) / np.log(10) + batch["rare_score"].to_numpy()
            names = ["row", "n_tokens", "n_known", "base_score"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(found)], names=[*names, "score"])

    return run


def fit_network(coded: DataFrame, network: Network, words: int) -> Network:
    """Train on the coded documents marked for it. Only averages of the weights reach the driver."""
    context = coded.sparkSession.sparkContext
    for turn in range(ROUNDS):
        texts = coded.where(F.col("train") & (F.col("turn") == turn)).select("ids")
        texts = texts.coalesce(1 + int(words / ROUNDS / TRAINER_WORDS))
        learned = materialized(texts.mapInArrow(_train(context.broadcast(network)), "weights array<float>, words long"))
        each = learned.select("words", F.posexplode("weights").alias("at", "weight"))
        mean = each.groupBy("at").agg((F.sum(F.col("weight") * F.col("words")) / F.sum("words")).alias("weight")).toArrow()
        if len(mean):
            weights = np.zeros(len(mean))
            weights[mean["at"].to_numpy()] = mean["weight"].to_numpy()
            network = network.unpacked(weights)
    return network


def score_texts(docs: DataFrame, train: Column, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with the log10-probabilities of whole texts added.

    The model learns from the rows for which ``train`` holds. Words are runs of anything but ASCII
    white space, with A-Z as a-z; every text ends with a word of its own, so a NULL or empty text has
    one. Added are n_tokens, n_known (words that occur in training), train_tokens (words in training),
    base_score (by the words' frequencies, with 1 added to each count and one place for unseen words)
    and score (by the model). A column with an added name is replaced.

    Both the counts and the weights are learned from all training texts, the weights from each one once.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *added)]).alias("row")
    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.monotonically_increasing_id().alias("at"), row, text.alias("text"), F.coalesce(train, F.lit(False)).alias("train"),
        F.pmod(F.xxhash64(text), F.lit(ROUNDS)).cast("int").alias("turn"),
    )
    kind = rows.schema["row"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(
        _word_blocks,
        f"block long, rows array<struct<row: {kind}, train: boolean, turn: int>>, sizes array<int>, code array<int>, word array<string>, n array<long>",
    ))
    counts = materialized(key_rows(blocks, "word", "n").groupBy("word").agg(F.sum("n").alias("count")).where("count > 0"))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(VOCABULARY - 1)
    top = top.union(counts.where(F.col("word") == END)).toPandas().sort_values(["count", "word"], ascending=[False, True])
    known = np.append(top["count"].to_numpy(dtype=np.float64) + 1, 0.0)
    rare = known[-1] = total + distinct + 1 - known.sum()
    names = top["word"].tolist()
    network = Network.begin(known, names.index(END) if names else 0)
    numbers = docs.sparkSession.createDataFrame(list(zip(names, range(1, len(names) + 1))), "word string, number int")
    numbers = materialized(counts.join(F.broadcast(numbers), "word", "left").withColumn("number", F.coalesce("number", F.lit(0))))
    coded = with_numbers(
        blocks, "word", numbers, _coded(total, distinct, rare, len(known)),
        f"row {kind}, train boolean, turn int, ids array<int>, n_tokens long, n_known long, base_score double, rare_score double",
    )
    coded = materialized(coded)
    shared = docs.sparkSession.sparkContext.broadcast(fit_network(coded, network, total))
    scored = coded.mapInArrow(_score(shared), f"row {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("row.*", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score").drop("_")
