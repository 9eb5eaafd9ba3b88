"""Toxicity by multiple-instance learning: sentence scores trained from document labels.

Only documents are labelled, but a document is toxic because of some
sentences.  A linear model over words and their beginnings gives each
sentence a probability; noisy-or combines them, so a document is clean only
if all of its sentences are.  Training on the documents' likelihood teaches
the model which sentences offend, and scoring names them.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.shingles import split_words, text_slices
from basketflow.llm.storage import release_memory

# Labelled documents used for training: about 30 MB of text.
MAX_TRAINING_DOCUMENTS = 8_000
DIMENSIONS = 1 << 18
PREFIXES = range(3, 9)
STEPS = 120
RATE = 0.1
SHRINK = 2e-4
START_BIAS = -7.0
# G-test value of features that are trained: less than one in a hundred by chance.
LEAST_EVIDENCE = 7.0
OFFENDING = 0.3
LINE = "\x00"
_SENTENCE_END = re.compile(r"[.!?…][\"')\]]*$")


class Sentences(NamedTuple):
    """Texts as word numbers; ``sentence`` and ``document`` say where each word and sentence lies."""

    distinct: list[str]
    words: np.ndarray
    sentence: np.ndarray
    document: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Sentences end at a line's end or at a word that ends with ``.``, ``!``, ``?`` or ``…``."""
    words, counts = split_words(pc.replace_substring(texts, "\n", f" {LINE} "))
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.array([w == LINE or bool(_SENTENCE_END.search(w)) for w in distinct], bool)[codes]
    starts = np.ones(len(codes), bool)
    starts[1:] = ends[:-1] | (owner[1:] != owner[:-1])
    sentence = np.cumsum(starts) - 1
    return Sentences(distinct, codes, sentence, owner[starts])


def _features(word: str) -> list[int]:
    """Hashed features: the word without punctuation, and its beginnings."""
    word = re.sub(r"[\W_]+", "", word).lower()
    if not word:
        return []
    parts = [f"{word}$", *(word[:n] for n in PREFIXES if n <= len(word))]
    return [zlib.crc32(p.encode()) % DIMENSIONS for p in parts]


class ToxicityModel:
    """Feature weights and a bias; scores sentences and documents."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def sentence_scores(self, s: Sentences) -> np.ndarray:
        """A probability for each sentence."""
        table = np.array([self.weights[_features(w)].sum() for w in s.distinct] + [0.0])
        return _sigmoid(self.bias + np.bincount(s.sentence, table[s.words], len(s.document)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def noisy_or(p: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """The probability that at least one sentence of each document offends; 0 without sentences."""
    return -np.expm1(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), documents))


def _feature_table(distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words, and the word that each belongs to."""
    features, counts = array("q"), array("q")
    for word in distinct:
        own = _features(word)
        features.extend(own)
        counts.append(len(own))
    return np.array(features, np.int64), np.repeat(np.arange(len(counts)), np.array(counts, np.int64))


def _telling(s: Sentences, feature: np.ndarray, word: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Features whose share of toxic documents is above the average by a G-test."""
    every, toxic = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    ends = np.searchsorted(s.document[s.sentence], np.arange(len(y)), "right") if len(s.words) else np.zeros(len(y), int)
    for label, a, b in zip(y, np.append(0, ends[:-1]), ends):
        own = np.unique(s.words[a:b])
        first, last = np.searchsorted(word, own), np.searchsorted(word, own, "right")
        shift = np.repeat(last - np.cumsum(last - first), last - first)
        held = np.unique(feature[shift + np.arange(len(shift))])
        every[held] += 1
        toxic[held] += label
    share = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
    clean = every - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        g = 2 * np.nan_to_num(toxic * np.log(toxic / (every * share)))
        g += 2 * np.nan_to_num(clean * np.log(clean / (every * (1 - share))))
    return (toxic > every * share) & (g > LEAST_EVIDENCE)


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Maximise the likelihood of the documents' labels with Adam on all documents at once.

    Only features that toxic documents have more often than chance explains
    are trained; the many others could only learn single documents by heart.
    """
    s = split_sentences(texts)
    y = toxic.astype(float)
    feature, word = _feature_table(s.distinct)
    kept = _telling(s, feature, word, y)[feature]
    feature, word = feature[kept], word[kept]
    trained = np.isin(s.words, word)
    words, sentence = s.words[trained], s.sentence[trained]

    weights, bias = np.zeros(DIMENSIONS), START_BIAS
    m, v = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
    for step in range(1, STEPS + 1):
        table = np.bincount(word, weights[feature], len(s.distinct))
        p = _sigmoid(bias + np.bincount(sentence, table[words], len(s.document)))
        whole = np.clip(noisy_or(p, s.document, len(y)), 1e-9, 1 - 1e-9)
        slope = p * ((whole - y) / whole)[s.document]  # of the negative log likelihood
        by_word = np.bincount(words, slope[sentence], len(s.distinct))
        gradient = np.append(np.bincount(feature, by_word[word], DIMENSIONS), slope.sum()) / max(len(y), 1)
        gradient[:-1] += SHRINK * weights
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        change = RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(weights, float(bias))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit on the labelled documents, or on ``max_documents`` of them drawn by a hash of their id.

    Null labels and texts are left out, and equal texts count once.  Without
    any labelled document the model scores everything close to 0.
    """
    drawn = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(max_documents)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # At most ``max_documents`` rows, so the documents need no shuffle.
    sample = texts.join(F.broadcast(drawn), "id").select("text", "toxic")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        rows = rows.group_by("text").aggregate([("toxic", "max")]).sort_by("text")
        model = fit(rows["text"].combine_chunks(), rows["toxic_max"].to_numpy())
        del rows
        release_memory()
        yield pa.RecordBatch.from_pydict({"weights": [model.weights], "bias": [model.bias]})

    model = sample.repartition(1).mapInArrow(train, "weights array<double>, bias double").toArrow()
    if not model.num_rows:
        return ToxicityModel(np.zeros(DIMENSIONS), START_BIAS)
    return ToxicityModel(model["weights"].combine_chunks().flatten().to_numpy(), model["bias"][0].as_py())


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Columns ``document`` (the input row), ``score`` and ``offending``, the sentences that offend.

    Whole texts are scored.  Null and empty texts score 0.  Repeated rows
    score alike; the input's own columns stay inside ``document``, whatever
    their names.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = ToxicityModel(*shared.value)
        for texts in batches:
            parts = [_score(model, part["text"]) for part in text_slices(iter([_column(texts)]), "text")]
            yield pa.concat_arrays(parts) if parts else pa.array([], _SCORED)

    # Only the text goes to Python.  Spark would call the function twice where a filter follows, if it were free to.
    scored = F.arrow_udf(score, "score double, offending array<string>").asNondeterministic()
    rows = documents.select(F.struct("*").alias("document"), scored(F.col(text_col)).alias("scored"))
    return rows.select("document", "scored.score", "scored.offending")


_SCORED = pa.struct([("score", pa.float64()), ("offending", pa.list_(pa.string()))])


def _column(texts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([texts], names=["text"])


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    s = split_sentences(texts)
    p = model.sentence_scores(s)
    offending: list[list[str]] = [[] for _ in range(len(texts))]
    first = np.searchsorted(s.sentence, np.arange(len(p) + 1))
    for i in np.flatnonzero(p >= OFFENDING).tolist():
        words = [s.distinct[w] for w in s.words[first[i] : first[i + 1]]]
        offending[s.document[i]].append(" ".join(w for w in words if w != LINE))
    columns = [pa.array(noisy_or(p, s.document, len(texts))), pa.array(offending, pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(columns, fields=list(_SCORED))
