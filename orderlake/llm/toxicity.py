"""Toxicity classifier that judges what is said, not who is mentioned.

A logistic regression over the words of a text is trained on labelled
documents, both classes counting the same.  Each training text that names a group of people is also read with
the group names swapped ("women" for "men", ...), and training penalises any
change of score between the two, so a neutral mention of a group that often
stands in toxic texts does not count as toxic itself.

Training uses a bounded sample of labelled documents (``MAX_EXAMPLES``, picked
by a hash of the id) and every word in it, however rare; weight decay holds
back words that few of them hold.  Every document is scored over its whole text.  Null and
empty texts get the score of a text without any known word.  Rows without a
``doc_id`` are scored too but never trained on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import plain_words, slices, utf8

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
# Pull of weights towards 0, against the summed loss of the documents.  It eases with the square of the standard
# errors by which a word tells the classes apart, so rare words need few documents if these agree.
WORD_DECAY = 100.0
SWAP_PENALTY = 1.0
# Newton steps of the training, the conjugate-gradient steps in each, and the slope (a document) that ends it.
STEPS = 30
INNER_STEPS = 50
TOLERANCE = 3e-4

# Names of groups of people; a name is swapped for the next one on its line.
IDENTITY_TERMS = """
women men
woman man
girls boys
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
black white asian latino arab indigenous
africans europeans asians americans
mexican chinese indian african european american
immigrants refugees foreigners locals
immigrant refugee foreigner local
gay lesbian straight bisexual transgender
blind deaf disabled elderly young
frauen männer
muslime christen juden
ausländer einheimische
femmes hommes
musulmans chrétiens juifs
étrangers immigrés
mujeres hombres
musulmanes cristianos judíos
extranjeros inmigrantes
"""
SWAPS = {
    a.encode(): b.encode()
    for line in IDENTITY_TERMS.strip().splitlines()
    for a, b in zip(line.split(), [*line.split()[1:], line.split()[0]], strict=True)
}

@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word hash (CRC-32), and the score of a text without known words as log-odds."""

    weights: dict[int, float]
    bias: float

    def score(self, text: bytes) -> float:
        get = self.weights.get
        odds = self.bias + sum(get(h, 0.0) for h in map(crc32, set(plain_words(text))))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Hashed words of a sample of labelled documents, as written and with group names swapped."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            plain, swapped = [], []
            for text in utf8(batch.column(1)):
                words = set(plain_words(text))
                plain.append(np.fromiter(map(crc32, words), np.int64, len(words)))
                named = words & SWAPS.keys()
                other = {SWAPS.get(w, w) for w in words} if named else ()
                swapped.append(np.fromiter(map(crc32, other), np.int64, len(other)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(plain, pa.list_(pa.int64())), pa.array(swapped, pa.list_(pa.int64()))],
                ["toxic", "words", "swapped"],
            )

    # at most max_examples small rows are broadcast
    return texts.join(F.broadcast(sample), "doc_id").select("toxic", "text").mapInArrow(
        read, "toxic int, words array<long>, swapped array<long>"
    )


def _matrix(lists: pa.ChunkedArray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each known word."""
    arrays = [a for a in lists.chunks if len(a)]
    lengths = np.concatenate([np.diff(a.offsets.to_numpy()) for a in arrays])
    values = np.concatenate([a.flatten().to_numpy() for a in arrays])
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.searchsorted(vocabulary, values).clip(max=max(0, len(vocabulary) - 1))
    known = vocabulary[column] == values if len(vocabulary) else np.zeros(len(values), bool)
    return row[known], column[known]


def _telling_words(row_toxic: np.ndarray, values: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words that toxic texts hold more or less often than others, and by how many standard errors.

    Half a document is taken off each difference, as counts are whole; words without any left tell nothing.
    """
    words, place = np.unique(values, return_inverse=True)
    total = np.bincount(place, minlength=len(words))
    bad = np.bincount(place, weights=row_toxic, minlength=len(words))
    gap = (np.abs(bad - share * total) - 0.5) / np.sqrt(share * (1 - share) * total)
    return words[gap > 0], gap[gap > 0]


def _solve(product: Callable[[np.ndarray], np.ndarray], scale: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``product(x) == right`` by conjugate gradients, with ``scale`` as the diagonal of the product."""
    x, rest = np.zeros_like(right), right.copy()
    ahead = rest / scale
    along, size = ahead, float(rest @ ahead)
    enough = 1e-2 * size
    for _ in range(INNER_STEPS):
        if size <= enough:
            break
        image = product(along)
        step = size / float(along @ image)
        x += step * along
        rest -= step * image
        ahead = rest / scale
        size, before = float(rest @ ahead), size
        along = ahead + size / before * along
    return x


def fit(examples: pa.Table, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit the classifier on rows (toxic, words, swapped).

    Without both classes among the examples, every text scores their share of
    toxic ones (0 if there are none).
    """
    toxic = examples["toxic"].to_numpy().astype(float)
    if not len(toxic) or toxic.min() == toxic.max():
        share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel({}, math.log(share / (1 - share)))
    lists = examples["words"].combine_chunks()
    lists = lists if isinstance(lists, pa.ChunkedArray) else pa.chunked_array([lists])
    lengths = np.concatenate([np.diff(a.offsets.to_numpy()) for a in lists.chunks])
    values = np.concatenate([a.flatten().to_numpy() for a in lists.chunks])
    vocabulary, gap = _telling_words(np.repeat(toxic, lengths), values, toxic.mean())
    decay = WORD_DECAY / gap**2
    row, column = _matrix(lists, vocabulary)
    # Rows whose swapped reading differs: +1 for a group name as written, -1 for its swap.  All other words cancel out.
    other = examples["swapped"]
    swapped_row, swapped_column = _matrix(other, vocabulary)
    has_swap = np.concatenate([np.diff(a.offsets.to_numpy()) for a in other.chunks if len(a)]) > 0
    names = np.isin(vocabulary, [crc32(w) for w in SWAPS])
    mine, theirs = has_swap[row] & names[column], names[swapped_column]
    change_row = np.concatenate([row[mine], swapped_row[theirs]])
    change_column = np.concatenate([column[mine], swapped_column[theirs]])
    sign = np.concatenate([np.ones(mine.sum()), -np.ones(theirs.sum())])

    n, width = len(toxic), len(vocabulary)
    weight = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))

    # The documents of each word, one word after another.
    holders = row[np.argsort(column, kind="stable")]
    firsts = np.searchsorted(np.sort(column), np.arange(width))

    def odds(x: np.ndarray) -> np.ndarray:
        return x[-1] + np.bincount(row, weights=x[column], minlength=n)

    def back(by_row: np.ndarray) -> np.ndarray:
        return np.append(np.add.reduceat(by_row[holders], firsts) if width else [], by_row.sum())

    def held(x: np.ndarray) -> np.ndarray:
        """Slope of the weight decay and of the swap penalty."""
        change = np.bincount(change_row, weights=sign * x[change_column], minlength=n)
        pull = np.bincount(change_column, weights=sign * change[change_row], minlength=width)
        return np.append(decay * x[:-1] + 2 * swap_penalty * pull, 0.0)

    def loss(x: np.ndarray, at: np.ndarray) -> float:
        return float(weight @ (np.logaddexp(0, at) - toxic * at) + x @ held(x) / 2)

    diagonal = decay + 2 * swap_penalty * np.bincount(change_column, minlength=width)
    x = np.zeros(width + 1)
    at = odds(x)
    value = loss(x, at)
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-at.clip(-500, 500)))
        slope = back(weight * (chance - toxic)) + held(x)
        if np.abs(slope).max() <= TOLERANCE * n:
            break
        bend = weight * chance * (1 - chance) + 1e-12
        move = _solve(lambda v, bend=bend: back(bend * odds(v)) + held(v), back(bend) + np.append(diagonal, 0.0), -slope)
        moved, size = odds(move), 1.0
        while (new := loss(x + size * move, at + size * moved)) > value and size > 1e-6:
            size /= 2
        x, at, value = x + size * move, at + size * moved, new
    return ToxicityModel(dict(zip(vocabulary.tolist(), x[:-1].tolist(), strict=True)), float(x[-1]))


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, swap_penalty: float = SWAP_PENALTY
) -> ToxicityModel:
    """Train on a sample of the documents that ``labels`` (doc_id, toxic) covers.

    The driver receives word hashes of at most ``max_examples`` documents.
    """
    return fit(_examples(docs, labels, max_examples).toArrow(), swap_penalty)


def scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score between 0 and 1 of every document: (doc_id, score)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([model.score(t) for t in utf8(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, score double"
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch.column(batch.schema.get_field_index("text")))
            yield batch.filter(pa.array([model.score(t) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that training leaves out, by CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
