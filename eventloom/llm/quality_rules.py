"""Quality rules: compression bands.

Text that compresses far better than prose repeats itself; text that hardly
compresses is noise, encoded data or random strings.  How well prose
compresses depends on its length, so each length band has its own limits.
Fixed chunks are judged as well: a long document can look normal as a whole
and still be padded with repetition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from eventloom.llm.words import WHITE_SPACE, WordHasher, map_rows, rolling, text_bytes

#: From this many bytes on: least and greatest compressed size over size.
#: Shorter texts have no limits, because the frame header weighs too much.
BANDS = (
    (128, 0.40, 1.00),
    (256, 0.36, 0.90),
    (512, 0.32, 0.80),
    (1024, 0.28, 0.72),
    (4096, 0.22, 0.65),
    (32768, 0.15, 0.60),
)
CHUNK_BYTES, CHUNK_LIMITS, BAD_CHUNKS = 1024, (0.30, 0.75), 0.2
LEVEL = 3

SYMBOLS = b"#*$%&|<>"
MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 10, 5, 20


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in
    the text, the first occurrence included."""
    grams = rolling(words, window)
    if len(grams) < 2:
        return 0
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return 0
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[again] += 1
    edge[again + window] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def compression_bands(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bands: Sequence[tuple[int, float, float]] = BANDS, chunk_bytes: int = CHUNK_BYTES,
                      chunk_limits: tuple[float, float] = CHUNK_LIMITS, bad_chunks: float = BAD_CHUNKS) -> DataFrame:
    """Judge every document by its counts and its zstandard ratios.

    Returns one row for each input row: ``doc_id``, the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, the
    flags ``base_failed`` and ``kept``, then ``ratio`` (compressed size over
    size; null for an empty text) and ``chunks_out`` (share of chunks outside
    their limits; null for texts shorter than one).  The last chunk ends where the
    text does, so all of it is judged.

    A null text counts as empty: no words, so it fails the base rules.
    Repeated rows are judged alike; other columns of ``docs`` are not read.
    """
    from bisect import bisect_right

    bands = sorted(bands)
    floors = [b[0] for b in bands]

    def make():
        import zstandard

        hasher, packer = WordHasher(fold_case=False), zstandard.ZstdCompressor(level=LEVEL)
        size = lambda part: len(packer.compress(part))

        def judge(row):
            doc_id, text = row[0], row[1] or b""
            data = np.frombuffer(text, dtype=np.uint8)
            count = np.bincount(data, minlength=256)
            words = hasher.hashes(text)
            lines = [x for x in text.split(b"\n") if x.strip(WHITE_SPACE)]
            n_words, n_repeat = len(words), repeated_words(words)
            base_failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * n_words
            ratio = size(text) / len(text) if text else None
            view = memoryview(text)
            starts = list(range(0, len(text) - chunk_bytes + 1, chunk_bytes))
            if starts and len(text) % chunk_bytes:  # the end of the text, in a chunk that overlaps the last
                starts.append(len(text) - chunk_bytes)
            chunks = [size(view[i : i + chunk_bytes]) / chunk_bytes for i in starts]
            out = sum(not chunk_limits[0] <= x <= chunk_limits[1] for x in chunks) / len(chunks) if chunks else None
            kept = not base_failed
            if kept and (band := bisect_right(floors, len(text))):
                kept = bands[band - 1][1] <= ratio <= bands[band - 1][2]
            kept = kept and (out or 0) <= bad_chunks
            characters = len(text) - int(count[0x80:0xC0].sum())
            return (doc_id, n_words, characters - int(count[list(WHITE_SPACE)].sum()), int(count[list(SYMBOLS)].sum()),
                    len(lines) - len(set(lines)), n_repeat, base_failed, kept, ratio, out)

        return judge

    return map_rows(
        docs.select(docs[id_col].cast("long"), text_bytes(text_col)), make,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double, chunks_out double")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document of the ``documents`` table."""
    return compression_bands(spark.read.parquet(f"{tables_dir}/documents.parquet"))
