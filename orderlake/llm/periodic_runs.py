"""Finds passages that repeat one phrase over and over, and collapses them.

A run is a longest stretch of words with a smallest period: words one period
apart are identical.  Runs of ``MIN_LENGTH`` words or more that hold their
period at least ``MIN_REPEATS`` times are reported.

Each text is read word by word into a suffix automaton.  The suffixes of what
has been read form a path in the tree of suffix links, and each stretch of that
path remembers where its word sequences ended last.  Adding a word recolours
the path with the new end, as the access operation of a link-cut tree does, so
few stretches are touched.  Where the old and the new end of a sequence lie no
further apart than the sequence is long, the text holds a square, a phrase
twice in a row; the square is then extended to its run.

Within a run of that size every window of ``MIN_LENGTH / MIN_REPEATS`` words
occurs again in the same text.  Only stretches of such windows go through the
automaton, which is most texts' end of work.

Words end at ASCII white space and are compared by their 64-bit hash, as
written.  A null or empty text has no runs.  Every row is judged on its own, so
null or repeated ids do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import slices, utf8
from orderlake.llm.word_hashes import WordHashes, sequence_hashes

MIN_LENGTH = 24
MIN_REPEATS = 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SquareFinder:
    """A suffix automaton that knows where each of its word sequences ended last.

    State 1 is the empty sequence and 0 stands for none.  ``up``, ``left`` and
    ``right`` hold the suffix-link tree as splay trees, one per stretch of
    equal last ends, ordered by depth; ``last`` is kept at each tree's root.
    """

    def __init__(self) -> None:
        self.length, self.link, self.next = [0, 0], [0, 0], [{}, {}]
        self.up, self.left, self.right, self.last = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.state, self.size = 1, 0

    def _new_state(self, length: int, follow: dict) -> int:
        self.length.append(length)
        self.next.append(follow)
        self.link.append(0)
        for column in (self.up, self.left, self.right):
            column.append(0)
        self.last.append(-1)
        return len(self.length) - 1

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x
        if left[y] == x:
            child = left[y] = right[x]
            right[x] = y
        else:
            child = right[y] = left[x]
            left[x] = y
        if child:
            up[child] = y
        up[y], up[x] = x, z
        self.last[x] = self.last[y]

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its stretch."""
        up, left, right = self.up, self.left, self.right
        while (y := up[x]) and (left[y] == x or right[y] == x):
            z = up[y]
            if z and (left[z] == y or right[z] == y):
                self._rotate(y if (left[y] == x) == (left[z] == y) else x)
            self._rotate(x)

    def _extend(self, word: int) -> int:
        """Add a word to the automaton; return the state of the whole text."""
        length, link, follow = self.length, self.link, self.next
        state, p = self._new_state(self.size + 1, {}), self.state
        while p and word not in follow[p]:
            follow[p][word] = state
            p = link[p]
        if not p:
            parent = 1
        elif length[parent := follow[p][word]] != length[p] + 1:
            q, parent = parent, self._new_state(length[p] + 1, follow[parent].copy())
            link[parent], link[q] = link[q], parent
            while p and follow[p].get(word) == q:
                follow[p][word] = parent
                p = link[p]
            # The new state takes its place right above q, in the same stretch.
            self._splay(q)
            above = self.left[q]
            self.left[parent], self.left[q], self.up[parent] = above, parent, q
            if above:
                self.up[above] = parent
        link[state] = self.up[state] = parent
        self.state = state
        return state

    def add(self, word: int) -> list[int]:
        """Read the next word; return the periods of the primitive squares that end with it."""
        x, end, below, periods = self._extend(word), self.size, 0, []
        while x:
            self._splay(x)
            shorter, last = self.up[x], self.last[x]
            if last >= 0 and self.length[shorter] < end - last <= self.length[x]:
                periods.append(end - last)
            if cut := self.right[x]:
                self.last[cut] = last
            self.right[x], below = below, x
            x = shorter
        self.last[below] = end
        self.size += 1
        return periods


def stretch_runs(words: list[int], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a word sequence."""
    finder, ends, runs = SquareFinder(), {}, []
    for end, word in enumerate(words):
        for period in finder.add(word):
            if ends.get(period, -1) < end:
                # The first square of a run starts where the run does.
                stop = end + 1
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                ends[period], start = stop - 1, end + 1 - 2 * period
                if stop - start >= max(min_length, min_repeats * period):
                    runs.append((start, stop - start, period))
    return runs


def text_runs(codes: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's word hashes, by start, then period."""
    window = max(1, min_length // min_repeats)
    _, which, counts = np.unique(sequence_hashes(codes, window), return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], counts[which] > 1, [False]]).astype(np.int8)))
    runs = []
    for first, stop in edges.reshape(-1, 2).tolist():
        if stop + window - 1 - first >= min_length:
            found = stretch_runs(codes[first : stop + window - 1].tolist(), min_length, min_repeats)
            runs += [(first + start, length, period) for start, length, period in found]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Runs of every document, and its text with each run cut to its first period: (doc_id, runs, collapsed).

    ``runs`` lists (start, length, period) in words; ``collapsed`` holds the
    words that are left, joined by one space.  ``min_repeats`` is 3 at least.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found, texts = [], []
            for text in utf8(batch.column(1)):
                words = text.split()
                runs = text_runs(hashes.codes(words), min_length, min_repeats)
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    words = [words[k] for k in np.flatnonzero(kept)]
                found.append([dict(zip(RUN.names, run, strict=True)) for run in runs])
                texts.append(b" ".join(words))
            columns = [pa.array(found, pa.list_(RUN)), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    Among runs that repeat equally often, the first one counts, then the one
    with the smallest period.
    """
    most = F.array_min(
        F.transform("runs", lambda run: F.struct((-run["length"] / run["period"]).alias("repeats"), run["start"], run["period"], run["length"]))
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        collapse_runs(docs)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
