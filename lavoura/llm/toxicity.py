"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so tokens are labelled first: in toxic training documents, the
words whose form or stem hardly ever occurs in clean ones. A two-state chain is fitted to
windows around them. Its forward-backward marginals then say how likely each word of a text
is toxic; words above one half are the offending spans, and the strongest one, calibrated on
the document labels, gives the document's score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.llm.words import read

# The model is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 6000
HELD_OUT_EVERY = 5
STEMS = (4, 5)
WINDOW = 8
STRONGEST = 15.0
GROUP_CHARACTERS = 16_000_000
REMEMBERED_WORDS = 1_000_000

_WORD = re.compile(r"\w+")


def features(word: str) -> tuple[str, ...]:
    """The word in lower case and its stems, which end in *."""
    word = word.lower()
    return word, *(word[:size] + "*" for size in STEMS if len(word) >= size)


class ToxicChain:
    """Two states, clean and toxic; a word's features add to the log-odds of toxic."""

    def __init__(self, weights: dict[str, float], bias: float, moves: np.ndarray, scale: tuple[float, float]):
        self.weights, self.bias, self.moves, self.scale = weights, bias, moves, scale
        self.known: dict[str, float] = {}

    def word_odds(self, words: list[str]) -> list[float]:
        known, get = self.known, self.weights.get
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.bias + sum(get(feature, 0.0) for feature in features(word))
        return list(map(known.__getitem__, words))

    def marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Log-odds of every word being toxic, given its whole text.

        Texts are sorted by length and stepped through together; the words at one position
        of all texts lie side by side.
        """
        lengths = np.array([len(words) for words in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        starts = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
        place = np.empty(len(texts), np.int64)
        place[order] = np.arange(len(texts))
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = starts[step] + np.repeat(place, lengths)
        odds = np.empty(len(at))
        odds[at] = np.exp(np.clip([x for words in texts for x in self.word_odds(words)], -STRONGEST, STRONGEST))
        (stay_clean, to_toxic), (to_clean, stay_toxic) = np.exp(self.moves)
        forward, backward = np.empty(len(at)), np.ones(len(at))
        for t, count in enumerate(active):
            here = slice(starts[t], starts[t] + count)
            if t:
                before = forward[starts[t - 1]:starts[t - 1] + count]
                forward[here] = odds[here] * (to_toxic + stay_toxic * before) / (stay_clean + to_clean * before)
            else:
                forward[here] = odds[here]
        for t in range(len(active) - 1, 0, -1):
            after = odds[starts[t]:starts[t] + active[t]] * backward[starts[t]:starts[t] + active[t]]
            backward[starts[t - 1]:starts[t - 1] + active[t]] = (
                (to_clean + stay_toxic * after) / (stay_clean + to_toxic * after))
        return np.split(np.log(forward * backward)[at], np.cumsum(lengths)[:-1])

    def score(self, strongest: np.ndarray) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-(slope * np.clip(strongest, -STRONGEST, STRONGEST) + shift)))


def _strongest(marginals: list[np.ndarray]) -> np.ndarray:
    return np.array([words.max(initial=-STRONGEST) for words in marginals])


def distinct_documents(texts: list[list[str]]) -> list[int]:
    """One of each group of texts that share their lowest four-word hash, so copies don't count as evidence."""
    lowest: dict[int, int] = {}
    for index, words in enumerate(texts):
        hashes = [zlib.crc32(" ".join(words[i:i + 4]).encode()) for i in range(max(1, len(words) - 3))]
        lowest.setdefault(min(hashes), index)
    return sorted(lowest.values())


def toxic_features(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features of several toxic documents that clean ones practically never have."""
    seen = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        seen[label].update({feature for word in set(words) for feature in features(word)})
    share = max(toxic.sum(), 1) / max(len(toxic) - toxic.sum(), 1)
    least = 3 if toxic.sum() >= 30 else 2
    return {name for name, count in seen[1].items() if count >= least and count * 0.1 > seen[0][name] * share}


def fit_chain(windows: list[list[str]], labels: list[list[int]], rounds: int = 80) -> ToxicChain:
    """Maximise the likelihood of labelled windows of equal length by gradient ascent with Adam."""
    counts = Counter(name for words in windows for word in words for name in features(word))
    names = {name: i for i, name in enumerate(name for name, count in counts.items() if count >= 2)}
    none, size, width = len(names), len(names) + 1, 1 + len(STEMS)
    used = np.full((len(windows), len(windows[0]), width), none)
    for i, words in enumerate(windows):
        for t, word in enumerate(words):
            for k, name in enumerate(features(word)):
                used[i, t, k] = names.get(name, none)
    gold = np.array(labels, float)
    pairs = np.stack([gold[:, :-1], gold[:, 1:]], -1).astype(int)
    gold_moves = np.bincount(2 * pairs[..., 0].ravel() + pairs[..., 1].ravel(), minlength=4).reshape(2, 2)
    values, first, second = np.zeros(size + 5), np.zeros(size + 5), np.zeros(size + 5)
    for turn in range(1, rounds + 1):
        weights, bias, moves = values[:size], values[size], values[size + 1:].reshape(2, 2)
        scores = np.stack([np.zeros(gold.shape), weights[used].sum(-1) + bias], -1)
        alpha, beta = scores.copy(), np.zeros(scores.shape)
        for t in range(1, gold.shape[1]):
            alpha[:, t] += np.logaddexp(alpha[:, t - 1, :1] + moves[0], alpha[:, t - 1, 1:] + moves[1])
        for t in range(gold.shape[1] - 2, -1, -1):
            after = (scores[:, t + 1] + beta[:, t + 1])[:, None, :] + moves
            beta[:, t] = np.logaddexp(after[..., 0], after[..., 1])
        total = np.logaddexp(alpha[:, -1, 0], alpha[:, -1, 1])[:, None]
        error = gold - np.exp(alpha[..., 1] + beta[..., 1] - total)
        joint = alpha[:, :-1, :, None] + moves + (scores + beta)[:, 1:, None, :] - total[..., None, None]
        slope = np.concatenate([
            np.bincount(used.ravel(), np.repeat(error.ravel(), width), size), [error.sum()],
            (gold_moves - np.exp(joint).sum((0, 1))).ravel()]) - 0.1 * values
        slope[none] = 0
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values += 0.3 * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-6)
    kept = {name: float(values[i]) for name, i in names.items() if abs(values[i]) > 0.01}
    return ToxicChain(kept, float(values[size]), values[size + 1:].reshape(2, 2), (1.0, 0.0))


def _calibrated(strongest: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from the strongest marginal to the document label."""
    x = np.stack([np.clip(strongest, -STRONGEST, STRONGEST), np.ones(len(toxic))], 1)
    curve = np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.01])
        curve = curve + np.clip(np.linalg.solve(hessian, x.T @ (toxic - p) - 0.01 * curve), -1, 1)
    return float(curve[0]), float(curve[1])


def train(texts: list[str], toxic: list[int]) -> ToxicChain:
    """Fit the chain to labelled documents. Without both labels every text scores alike."""
    words = [_WORD.findall(text or "") for text in texts]
    chosen = distinct_documents(words)
    words, labels = [words[i] for i in chosen], np.array([toxic[i] for i in chosen], int)
    marks = toxic_features(words, labels) if len(labels) else set()
    windows, tags = [], []
    for index, (text, label) in enumerate(zip(words, labels)):
        tagged = [int(bool(label) and not marks.isdisjoint(features(word))) for word in text]
        centres = [i for i, tag in enumerate(tagged) if tag] or [(997 * index) % max(len(text), 1)]
        for centre in centres:
            span = range(centre - WINDOW, centre + WINDOW + 1)
            windows.append([text[i] if 0 <= i < len(text) else "" for i in span])
            tags.append([tagged[i] if 0 <= i < len(text) else 0 for i in span])
    chain = fit_chain(windows, tags) if windows else ToxicChain({}, 0.0, np.zeros((2, 2)), (0.0, 0.0))
    if len(labels):
        chain.scale = _calibrated(_strongest(chain.marginals(words)), labels)
    return chain


def scorer(chain: ToxicChain):
    """Column function giving a text's toxicity score and the character spans of its toxic words."""

    @F.arrow_udf("score double, spans array<struct<start:int,end:int>>")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores, spans, held, size = [], [], [], 0

        def settle() -> None:
            marginals = chain.marginals([_WORD.findall(text) for text in held])
            scores.extend(chain.score(_strongest(marginals)).tolist())
            for text, odds in zip(held, marginals):
                hits = set(np.flatnonzero(odds > 0).tolist())
                spans.append([{"start": m.start(), "end": m.end()} for i, m in enumerate(_WORD.finditer(text))
                              if i in hits] if hits else [])
            held.clear()

        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size > GROUP_CHARACTERS:
                settle()
                size = 0
        if held:
            settle()
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))], ["score", "spans"])

    return toxicity


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_EVERY == 0


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> list:
    """At most the given number of labelled documents (text, toxic), outside the held-out ones."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(rows).select("doc_id", "toxic")
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "toxic", "text").collect()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score, verdict and toxic spans of every document.

    Null and empty texts score as texts without a toxic word. Repeated rows score alike.
    """
    docs = read(spark, folder, "documents")
    sample = training_sample(docs, read(spark, folder, "labels"))
    chain = train([row["text"] for row in sample], [row["toxic"] for row in sample])
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        scorer(chain)(F.col("text")).alias("found"),
    ).select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")
