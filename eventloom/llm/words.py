"""Vectorised word splitting and hashing of UTF-8 text, used inside tasks.

Words are hashed without creating a Python object for each: a running
polynomial over the bytes gives the hash of every word of a text at once.
Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

_RADIX = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_RADIX, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: Bytes hashed at a time; longer texts are cut between words.
PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (the
    finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def mix_int(x: int) -> int:
    return int(mix(np.array([x & (2**64 - 1)], dtype=np.uint64))[0])


@cache
def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit multipliers."""
    with np.errstate(over="ignore"):
        start = np.uint64(mix_int(seed + 1))
        return mix(start + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_RADIX)) | np.uint64(1)


class WordHasher:
    """Hashes the words of a text.  ``separators`` are the bytes between
    words; with ``fold_case``, A-Z count as a-z."""

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = True):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        self.letter = seeds(256, 7).copy()
        if fold_case:
            self.letter[65:91] = self.letter[97:123]
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, min(2 * len(self.up), PIECE), 4096)
            for name, base in (("up", _RADIX), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word of ``data`` (bytes)."""
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.take(self.is_word, data, out=inside[1:-1])
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        return edge[::2], edge[1::2]

    def hashes(self, text: bytes | None) -> np.ndarray:
        """One 64-bit hash for each word, in order."""
        data = np.frombuffer(text or b"", dtype=np.uint8)
        start, end = self.spans(data)
        if not len(start):
            return np.empty(0, dtype=np.uint64)
        out, i = [], 0
        while i < len(start):
            j = max(i + 1, int(np.searchsorted(end, start[i] + PIECE, side="right")))
            low, high = start[i], end[j - 1]
            self._powers(high - low + 1)
            total = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(self.letter.take(data[low:high]) * self.up[: high - low], out=total[1:])
            a, b = start[i:j] - low, end[i:j] - low
            out.append(mix((total[b] - total[a]) * self.down[a] + (b - a).astype(np.uint64)))
            i = j
        return out[0] if len(out) == 1 else np.concatenate(out)


def rolling(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words."""
    count = len(words) - n + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    if n == 1:
        return words
    total = np.zeros(count, dtype=np.uint64)
    for k, factor in enumerate(seeds(n, 11)):
        total += words[k : k + count] * factor
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct ``n``-word shingles, sorted.  Fewer words than that are
    one shingle as a whole; no words have none."""
    if not len(words):
        return words
    return distinct(rolling(words, n if len(words) >= n else len(words)))


def text_bytes(column: str) -> Column:
    """The column's text as bytes, which tasks read without decoding."""
    return F.col(column).cast("string").cast("binary")


def text_function(make: Callable[[], Callable], kind: str) -> Callable[[Column], Column]:
    """A column function of a text.  ``make`` runs once in each task and returns
    the function from one text (bytes or None) to a value of ``kind``."""

    @F.arrow_udf(kind)
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for part in parts:
            yield pa.array([one(x.as_py()) for x in part], type=arrow)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_type(_parse_datatype_string(kind))
    return run


def map_rows(df: DataFrame, make: Callable[[], Callable[[tuple], tuple]], schema: str, rows: int = 2000) -> DataFrame:
    """Apply a function to every row inside tasks.  ``make`` runs once in
    each task and returns the function from an input tuple to an output
    tuple.  Output leaves in batches of at most ``rows`` rows, so a task
    never holds more than one input batch and one small output batch."""
    empty = df.sparkSession.createDataFrame([], schema)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(empty.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = [each(tuple(v.as_py() for v in row)) for row in zip(*part.columns)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=field.type) for values, field in zip(zip(*made), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
