"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

Multiple-instance learning: each sentence gets a probability of being toxic
from the words it holds, and a document is toxic if any of its sentences is
(noisy-or).  Sentences without a telling word do not count, so a text is not
found toxic for its length.  Only documents are labelled; training finds out
which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import SLICE_BYTES, SPACES, Texts, byte_sums, slices, span_hashes, word_bounds

#: Labelled documents that a model is fitted on, at most.  Scoring has no bound.
TRAINING_DOCUMENTS = 8000

_FEATURE_BITS = 20
_PREFIX_BYTES = (4, 5)

#: Least likelihood ratio (as a chi-square value) for a feature to count, and the pull of weights towards 0.
_SURE = 12.0
_DECAY = 0.05

#: Least weights that a feature may need after the fit.  Training labels alone decide: each half of the
#: labelled texts is scored by a model of the other half, also with clean texts joined to long ones.
_LEAST_WEIGHTS = (0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0)
_LONG_WORDS = 50_000
_FEATURES = 1 + len(_PREFIX_BYTES)

#: Words end at white space and at ASCII punctuation, sentences at these marks and line ends.
_WORD_ENDS = SPACES.copy()
_WORD_ENDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_SENTENCE_ENDS = np.zeros(256, dtype=bool)
_SENTENCE_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Sentences:
    """Sentences with at least one word, of some texts."""

    features: np.ndarray  # a row for each word: hashes of the word and of its beginnings
    first_word: np.ndarray  # by sentence
    text: np.ndarray  # by sentence: the number of its text
    start: np.ndarray  # by sentence, in bytes of the slice
    end: np.ndarray


def _whole_sentences(data: np.ndarray) -> Iterator[tuple[int, Texts]]:
    """A text in pieces of a slice or more that end with a sentence, and where each begins."""
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data):
            marks = _SENTENCE_ENDS[data[end : end + SLICE_BYTES]]
            if marks.any():
                end += int(marks.argmax())
                break
            end += SLICE_BYTES
        piece = data[start:end]
        yield start, Texts(0, piece, np.array([0, len(piece)]))
        start += len(piece)


def sentences(texts: Texts) -> Sentences:
    """All sentences of some texts.  A long text is read in pieces, each of whole sentences."""
    if len(texts) > 1 or len(texts.data) <= 2 * SLICE_BYTES:
        return _sentences(texts)
    parts, words = [], 0
    for at, piece in _whole_sentences(texts.data):
        found = _sentences(piece)
        parts.append((found.features, found.first_word + words, found.text, found.start + at, found.end + at))
        words += len(found.features)
    return Sentences(*map(np.concatenate, zip(*parts)))


def _sentences(texts: Texts) -> Sentences:
    starts, ends, first = word_bounds(texts, _WORD_ENDS)
    sums = byte_sums(texts)
    spans = [ends, *(np.minimum(ends, starts + n) for n in _PREFIX_BYTES)]
    shift = np.uint64(64 - _FEATURE_BITS)
    hashes = [(span_hashes(sums, starts, e) * np.uint64(2 * k + 1) >> shift).astype(np.int32) for k, e in enumerate(spans)]
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    closed = np.cumsum(_SENTENCE_ENDS[texts.data])[starts] if len(starts) else np.zeros(0, np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (closed[1:] != closed[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    last = np.concatenate((at[1:], [len(starts)]))[: len(at)] - 1
    return Sentences(np.stack(hashes, axis=1), at, text[at], starts[at], ends[last])


def _sentence_logits(weights: np.ndarray, bias: float, features: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """The logit of each sentence; minus infinity where no feature has a weight."""
    if not len(first_word):
        return np.zeros(0, np.float32)
    evidence = np.add.reduceat(sum(weights[column] for column in features.T), first_word)
    return np.where(evidence > 0, evidence + bias, -np.inf)


def _noisy_or(logits: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """The probability that any sentence of a text is toxic; 0 for a text without telling ones."""
    return -np.expm1(-np.bincount(text, np.logaddexp(0, logits), n_texts))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by feature; 0 for those that tell nothing, never negative
    bias: float

    def score(self, found: Sentences, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The score of each text, and the logit of each sentence."""
        logits = _sentence_logits(self.weights, self.bias, found.features, found.first_word)
        return _noisy_or(logits, found.text, n_texts), logits


def _telling_features(features: np.ndarray, text_of_word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks the features whose share of toxic documents is surely above the average (likelihood ratio test)."""
    held, bad = np.zeros(1 << _FEATURE_BITS), np.zeros(1 << _FEATURE_BITS)
    for column in features.T:
        seen = text_of_word.astype(np.int64)
        seen <<= _FEATURE_BITS
        seen |= column
        seen.sort()
        seen = seen[np.flatnonzero(np.diff(seen, prepend=-1))]
        kind = seen & (1 << _FEATURE_BITS) - 1
        held += np.bincount(kind, minlength=len(held))
        bad += np.bincount(kind, toxic[seen >> _FEATURE_BITS], len(held))
    rate = toxic.mean()
    share = np.divide(bad, held, out=np.zeros_like(bad), where=held > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(bad * np.log(share / rate)) + np.nan_to_num((held - bad) * np.log((1 - share) / (1 - rate)))
    return (share > rate) & (bad >= 3) & (2 * gain > _SURE)


def _part(features: np.ndarray, first_word: np.ndarray, text: np.ndarray, toxic: np.ndarray, chosen: np.ndarray) -> tuple:
    """What ``fit`` takes, of the ``chosen`` texts only."""
    sizes, kept = np.diff(np.append(first_word, len(features))), chosen[text]
    words, sizes = features[np.repeat(kept, sizes)], sizes[kept]
    return words, np.cumsum(sizes) - sizes, (np.cumsum(chosen) - 1)[text[kept]], toxic[chosen]


def _losses(model: ToxicityModel, features: np.ndarray, first_word: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> list[float]:
    """For each of _LEAST_WEIGHTS, how badly a model foretells labels, long clean texts included."""
    words = np.bincount(text, np.diff(np.append(first_word, len(features))), len(toxic))
    clean = np.flatnonzero(toxic == 0)
    group = np.zeros(len(toxic), np.int64)
    group[clean] = 1 + np.cumsum(words[clean]) // _LONG_WORDS
    losses = []
    for least in _LEAST_WEIGHTS:
        logits = _sentence_logits(np.where(model.weights >= least, model.weights, 0), model.bias, features, first_word)
        right = np.abs(1 - toxic - _noisy_or(logits, text, len(toxic)))
        long = 1 - _noisy_or(logits, group[text], int(group.max()) + 1)[1:]
        losses.append(-np.log(np.clip(right, 1e-6, 1)).mean() - (np.log(np.clip(long, 1e-6, 1)).mean() if len(long) else 0))
    return losses


def fit_checked(features: np.ndarray, first_word: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """``fit`` with the least weight that does best where each half of the texts foretells the other.

    Equal texts are in the same half.
    """
    least = 1.0
    if len(first_word):
        content = np.bincount(text, np.add.reduceat(features[:, 0], first_word, dtype=np.int64), len(toxic))
        first = content % 2 == 0
        losses = np.zeros(len(_LEAST_WEIGHTS))
        for half in (first, ~first):
            if half.any() and not half.all():
                model = fit(*_part(features, first_word, text, toxic, half), least_weight=0)
                losses += _losses(model, *_part(features, first_word, text, toxic, ~half))
        least = _LEAST_WEIGHTS[int(np.argmin(losses))]
    return fit(features, first_word, text, toxic, least_weight=least)


def fit(features: np.ndarray, first_word: np.ndarray, text: np.ndarray, toxic: np.ndarray, steps: int = 200, least_weight: float = 1.0) -> ToxicityModel:
    """Maximise the likelihood of document labels under noisy-or.

    Only features that tell toxic documents from others get a weight, and only
    sentences that hold one take part; Adam then takes ``steps`` steps over all
    documents.  Common words pass as telling where toxic documents are longer
    than others; the fit leaves them next to no weight, and those below
    ``least_weight`` are dropped.
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    n_texts, n_sentences = len(toxic), len(first_word)
    if not n_sentences or toxic.min() == toxic.max():
        return ToxicityModel(weights + np.float32(20 if n_texts and toxic.min() == 1 else 0), 0.0)
    sentence_of_word = np.repeat(np.arange(n_sentences, dtype=np.int32), np.diff(np.concatenate((first_word, [len(features)]))))
    telling = _telling_features(features, text[sentence_of_word], toxic)[features]
    kinds, entry = np.unique(features[telling], return_inverse=True)
    if not len(kinds):
        return ToxicityModel(weights, 0.0)
    held, sentence = np.unique(sentence_of_word[np.nonzero(telling)[0]], return_inverse=True)
    text, n_sentences = text[held], len(held)

    theta = np.zeros(len(kinds) + 1)  # the last is the bias
    theta[-1] = np.log(toxic.mean() * n_texts / n_sentences / 10)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logits = np.bincount(sentence, theta[entry], n_sentences) + theta[-1]
        p = np.clip(_noisy_or(logits, text, n_texts), 1e-9, 1)
        pull = np.where(toxic == 1, (p - 1) / p, 1.0)[text] * np.exp(-np.logaddexp(0, -logits))
        slope = np.append(np.bincount(entry, pull[sentence], len(kinds)) + _DECAY * theta[:-1], pull.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[kinds] = np.where(theta[:-1] >= least_weight, np.maximum(theta[:-1], 0), 0)
    return ToxicityModel(weights, float(theta[-1]))


def _pack(column: pa.Array) -> pa.Array:
    """What ``fit`` needs of each text: the features of its words, and the number of words by sentence."""
    rows = []
    for texts in slices(column, lower=True):
        found = sentences(texts)
        sizes = np.diff(np.concatenate((found.first_word, [len(found.features)]))).astype(np.int32)
        first = np.searchsorted(found.text, np.arange(len(texts) + 1))
        word = np.append(found.first_word, len(found.features))[first]
        for k in range(len(texts)):
            words = found.features[word[k] : word[k + 1]].tobytes()
            rows.append({"words": words, "sentences": sizes[first[k] : first[k + 1]].tobytes()})
    return pa.array(rows, pa.struct({"words": pa.binary(), "sentences": pa.binary()}))


def train(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_documents`` labelled ids take part, chosen by a hash of the
    id, so that neither the fit nor the driver grows with the corpus.  Labels
    without an id or a value are left out; an id with both labels is toxic.
    Without labelled documents, every score is 0.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    pack = F.arrow_udf(_pack, "words binary, sentences binary")
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("toxic", pack("text").alias("found"))
        .select("toxic", "found.words", "found.sentences")
        .toArrow()
    )
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    held = pc.divide(pc.binary_length(rows["sentences"]), 4).to_numpy()
    size, words = _contents(rows["sentences"]), _contents(rows["words"]).reshape(-1, _FEATURES)
    del rows
    return fit_checked(words, np.cumsum(size) - size, np.repeat(np.arange(len(toxic), dtype=np.int32), held), toxic)


def _contents(column: pa.ChunkedArray) -> np.ndarray:
    """The integers in all binary values of a column, end to end."""
    parts = [np.zeros(0, np.int32)]
    for chunk in column.chunks:
        _, where, data = chunk.buffers()
        bounds = np.frombuffer(where, np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
        parts.append(np.frombuffer(data or b"", np.uint8)[slice(*bounds)].view(np.int32))
    return np.concatenate(parts)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``: a ``score`` from 0 to 1 and the ``sentence`` most to blame for it.

    Whole texts are scored, in one pass without a shuffle.  A text that is
    NULL or has no telling words scores 0 and has no sentence.  A column named
    ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(column: pa.Array) -> pa.Array:
        scores, worst = np.zeros(len(column)), [None] * len(column)
        for texts in slices(column, lower=True):
            found = sentences(texts)
            score, logits = shared.value.score(found, len(texts))
            scores[texts.first_row : texts.first_row + len(texts)] = score
            telling = np.flatnonzero(logits > -np.inf)
            order = telling[np.lexsort((-logits[telling], found.text[telling]))]
            _, top = np.unique(found.text[order], return_index=True)
            for k in order[top]:
                row = texts.first_row + found.text[k]
                begin = texts.offsets[found.text[k]]
                worst[row] = (found.start[k] - begin, found.end[k] - begin)
        raw = column.cast(pa.large_binary())
        blamed = [None if w is None else raw[i].as_py()[w[0] : w[1]].decode() for i, w in enumerate(worst)]
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(blamed, pa.string())], ["score", "sentence"])

    return documents.withColumn("toxicity", F.arrow_udf(judge, "score double, sentence string")(text))
