"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions and gives every position
the probabilities of the languages; a document's are the mean over all its
positions. Words are read on their own, so a distinct word is scored once and
counted as often as it occurs. The network is trained here, in numpy, by
backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.words import slices, split_words, texts_of

# The labelled sample: so many documents, at least so many of each language, and so many characters from each.
SAMPLE_DOCS, LEAST_DOCS, SAMPLE_CHARS = 4_000, 50, 2_000
HIDDEN, STEPS, BATCH, RATE = 16, 500, 512, 0.01
# Word scores that one worker remembers.
MAX_WORDS = 1_000_000
UNKNOWN = "und"

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def letters_of(word: str) -> str:
    """A word's letters in lower case."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as (position, word) and which positions are filled."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    filled = np.arange(sizes.max())[:, None] < sizes
    data = np.zeros(filled.shape, np.uint8)
    data.T[filled.T] = np.frombuffer(b"".join(words), np.uint8)
    return data, filled


@dataclass
class ByteNetwork:
    """Weights by direction (0: forwards, 1: backwards) and the languages in order.

    ``inputs[d]`` (256, 3H) holds what a byte adds to the update gate, reset gate and new
    state; ``states[d]`` (H, 3H) what the state adds; ``output`` (2H + 1, languages).
    """

    languages: list[str]
    inputs: list[np.ndarray]
    states: list[np.ndarray]
    output: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], random: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, [draw(256, 3 * HIDDEN) for _ in "fb"], [draw(HIDDEN, 3 * HIDDEN) for _ in "fb"], draw(2 * HIDDEN + 1, len(languages)))

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, self.output]

    def _run(self, data: np.ndarray, filled: np.ndarray, way: int, tape: list | None = None) -> np.ndarray:
        """States after each position; padding keeps the state."""
        h = np.zeros((data.shape[1], HIDDEN), np.float32)
        out = np.empty((*data.shape, HIDDEN), np.float32)
        for t in range(len(data))[:: -1 if way else 1]:
            x, on = self.inputs[way][data[t]], filled[t][:, None]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + h @ self.states[way][:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + (r * h) @ self.states[way][:, 2 * HIDDEN :])
            if tape is not None:
                tape.append((t, h, z, r, new))
            h = np.where(on, z * h + (1 - z) * new, h)
            out[t] = h
        return out

    def positions(self, data: np.ndarray, filled: np.ndarray, tapes: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Features and language probabilities of every position."""
        both = [self._run(data, filled, way, tapes and tapes[way]) for way in (0, 1)]
        features = np.concatenate([*both, np.ones((*data.shape, 1), np.float32)], 2)
        scores = features @ self.output
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return features, scores / scores.sum(2, keepdims=True)

    def gradients(self, data: np.ndarray, filled: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over filled positions."""
        tapes: tuple[list, list] = ([], [])
        features, error = self.positions(data, filled, tapes)
        error[:, np.arange(len(label)), label] -= 1
        error *= filled[:, :, None] / np.float32(filled.sum())
        back = error @ self.output.T
        grads = [np.zeros_like(w) for w in self.weights()]
        grads[4] = np.tensordot(features, error, ((0, 1), (0, 1)))
        for way in (0, 1):
            states, d_in, d_st = self.states[way], grads[way], grads[2 + way]
            dh = np.zeros((data.shape[1], HIDDEN), np.float32)
            for t, h, z, r, new in reversed(tapes[way]):
                dh = dh + back[t][:, way * HIDDEN : (way + 1) * HIDDEN]
                on = filled[t][:, None]
                d = dh * on
                d_new = d * (1 - z) * (1 - new * new)
                d_rh = d_new @ states[:, 2 * HIDDEN :].T
                d_gates = np.concatenate([d * (h - new) * z * (1 - z), d_rh * h * r * (1 - r)], 1)
                np.add.at(d_in, data[t], np.concatenate([d_gates, d_new], 1))
                d_st[:, : 2 * HIDDEN] += h.T @ d_gates
                d_st[:, 2 * HIDDEN :] += (r * h).T @ d_new
                dh = np.where(on, d * z + d_rh * r + d_gates @ states[:, : 2 * HIDDEN].T, dh)
        return grads

    def score_words(self, words: list[str]) -> np.ndarray:
        """Per word, the sums of its positions' probabilities, then the number of positions."""
        coded = [w.encode("utf-8", "replace") for w in words]
        order = sorted(range(len(coded)), key=lambda i: len(coded[i]))
        found = np.zeros((len(words), len(self.languages) + 1), np.float32)
        start = 0
        while start < len(order):
            stop = min(len(order), start + 4_096)
            while stop > start + 1 and len(coded[order[stop - 1]]) * (stop - start) > 1 << 17:
                stop = start + (stop - start) // 2
            rows = order[start:stop]
            start = stop
            if not coded[rows[-1]]:
                continue
            data, filled = _padded([coded[i] for i in rows])
            _, shares = self.positions(data, filled)
            found[rows, :-1] = (shares * filled[:, :, None]).sum(0)
            found[rows, -1] = filled.sum(0)
        return found


def train_network(texts: list[str], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network to words of labelled texts with Adam.

    A word counts by its letters, of which it learns the first 64 bytes; texts to
    be told apart are later read whole.
    """
    languages = sorted(set(labels))
    words, langs = [], []
    for text, label in zip(texts, labels):
        own = [x for w in text.split() if (x := letters_of(w).encode()[:64])]
        words += own
        langs += [languages.index(label)] * len(own)
    random = np.random.default_rng(seed)
    net = ByteNetwork.fresh(languages, random)
    if not words or len(languages) < 2:
        return net
    label = np.array(langs)
    weight = 1 / np.bincount(label, minlength=len(languages))[label]  # languages count alike
    chance = np.cumsum(weight / weight.sum())
    first = [np.zeros_like(w) for w in net.weights()]
    second = [np.zeros_like(w) for w in net.weights()]
    for step in range(1, STEPS + 1):
        rows = np.minimum(np.searchsorted(chance, random.random(BATCH)), len(words) - 1)
        grads = net.gradients(*_padded([words[i] for i in rows]), label[rows])
        rate = RATE * (1 - 0.9 * step / STEPS)
        for w, g, m, v in zip(net.weights(), grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> ByteNetwork:
    """Train on labelled documents of every language, picked by a hash of id and text.

    ``sample_docs`` are dealt evenly over the languages, so that a rare one is learnt
    from a table of any size; each gives at least ``LEAST_DOCS``, or all it has.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count().collect()
    each = max(LEAST_DOCS, sample_docs // max(1, len(counts)))
    drawn = each + 10 * each**0.5  # so many are expected below the limit, and practically never fewer than wanted
    limits = [(r["lang"], int(min(1.0, drawn / r["count"]) * 2**62)) for r in counts]
    limits = docs.sparkSession.createDataFrame(limits, "sampled_lang string, highest long")
    pick = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    rows = (  # the limit leaves each task a few rows to sort and send
        labelled.join(F.broadcast(limits), F.col("lang") == F.col("sampled_lang")).where(pick <= F.col("highest"))
        .select(F.substring("text", 1, sample_chars).alias("text"), "lang", pick.alias("pick"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text")))
        .where(F.col("place") <= each)
        .orderBy("pick", "text", "lang").select("text", "lang").collect()
    )
    return train_network([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` from the text alone.

    ``und`` with score 0 for a null text, one without a letter, or an untrained
    network. Repeated rows are read each for itself; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches):
        known: dict[str, int] = {}
        table = np.zeros((1 << 16, len(network.languages) + 1), np.float32)
        for batch in slices(batches):
            words = split_words(texts_of(batch))
            plain = list(map(letters_of, words.distinct))
            new = list(set(plain) - known.keys())
            if len(known) + len(new) > MAX_WORDS:
                known.clear()
                new = list(set(plain))
            if new:
                start = len(known)
                if start + len(new) > len(table):
                    table = np.concatenate([table[:start], np.zeros((start + 2 * len(new), table.shape[1]), np.float32)])
                table[start : start + len(new)] = network.score_words(new)
                known.update(zip(new, range(start, start + len(new))))
            rows = np.fromiter(map(known.__getitem__, plain), np.int64, len(plain))
            sums = np.stack([words.totals(column[words.codes]) for column in table[rows].T], 1)
            shares = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
            lettered = (sums[:, -1] > 0.5) & bool(network.languages)
            best = shares.argmax(1) if network.languages else np.zeros(len(shares), int)
            names = [network.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            score = np.where(lettered, shares.max(1, initial=0), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
