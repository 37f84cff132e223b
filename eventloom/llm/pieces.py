"""SentencePiece encoding with seeded merge-dropout, and decoding.

Merge-type models build a text's pieces from characters: the best merge of
neighbours is taken from an agenda until none is left.  With dropout (Provilkov,
Emelianenko and Voita, "BPE-Dropout", ACL 2020) each candidate is skipped with
some probability, so a model sees the same word in several segmentations.  Here a
keyed hash decides, not a random generator, for each place of each document anew:
the same seed gives the same pieces again.  All segmentations decode to the same text, byte for byte.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.words import mix, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT, SEED = 0.1, 1
#: Segmentations that a Python worker remembers between parts.
REMEMBERED = 30_000
#: Bytes of text that are encoded side by side.
PART = 1 << 19

#: Characters up to which a word's agenda is a plain list; the cost of no merge.
SHORT, NEVER = 40, float("inf")
#: Words that are merged side by side: their characters, and how many at least and at most.
WIDE, FEW, MANY = 29, 80, 4096

SPACE = "▁"
#: Pieces hold spaces only at their beginning, so words can be merged one by one.
#: A literal space mark in the text stands alone and is written in bytes.
_WORDS = re.compile(f" *[^ {SPACE}]+| +|{SPACE}")


#: Draws for merges that are made at a time, and the step between their hashes' inputs.
DRAWS, _STEP = 1 << 16, np.uint64(0x9E3779B97F4A7C15)
_MASK = 2**64 - 1


class PieceModel:
    """The vocabulary of a merge-type model with byte fallback, in a form that
    is small enough to send to every task."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        texts = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(texts[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.scores = {texts[i]: (model.get_score(i), i) for i in ids
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no byte fallback, so texts could not be decoded without loss")
        if wrong := next((p for p in self.scores if SPACE in p.lstrip(SPACE)), None):
            raise ValueError(f"{path} has pieces that go on after a space: {wrong!r}")
        self.costs = {text: -score for text, (score, _) in self.scores.items()}
        self.decoded = [b""] * len(texts)
        for byte, i in self.bytes.items():
            self.decoded[i] = bytes([byte])
        for text, (_, i) in self.scores.items():
            self.decoded[i] = text.replace(SPACE, " ").encode()
        self.pairs = PairTable(self.scores, self.bytes)
        self.encoders: dict[tuple[float, int], Encoder] = {}

    def encoder(self, dropout: float, seed: int) -> Encoder:
        """The encoder of this process.  A task finds the words that earlier tasks
        of its Python worker have merged."""
        if (dropout, seed) not in self.encoders:
            self.encoders[dropout, seed] = Encoder(self, dropout, seed)
        return self.encoders[dropout, seed]


class PairTable:
    """Which piece two neighbours make, for many pairs at once.  A pair stands at one
    of two places that hashes give it (cuckoo hashing)."""

    #: The order of a pair that makes no piece.  Orders leave five bits for a place in a word.
    NONE = 1 << 30
    _FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)

    def __init__(self, scores: dict[str, tuple[float, int]], single: dict[int, int]):
        """``single``: the pieces of bytes, which write characters that are in no other piece."""
        self.nothing = 1 + max(*single.values(), *(i for _, i in scores.values()))
        self.characters = np.full(0x110000, self.nothing, dtype=np.int32)
        self.characters[:128] = [single[byte] for byte in range(128)]
        used = {character for text in scores for character in text}
        self.characters[[ord(character) for character in used]] = self.nothing
        order = {cost: k << 5 for k, cost in enumerate(sorted({-score for score, _ in scores.values()}))}
        pairs = []
        for text, (score, made) in scores.items():
            if len(text) == 1:
                self.characters[ord(text)] = made
            for cut in range(1, len(text)):
                if (left := scores.get(text[:cut])) and (right := scores.get(text[cut:])):
                    pairs.append((left[1] * (self.nothing + 1) + right[1], made, order[-score]))
        known = "".join(map(chr, np.flatnonzero(self.characters != self.nothing))) + " "
        self.fits = re.compile(f"[{re.escape(known)}]*").fullmatch
        bits = len(pairs).bit_length() + 1
        while not self._fill(pairs, bits):
            bits += 1

    def _fill(self, pairs: list[tuple[int, int, int]], bits: int) -> bool:
        self.shift, size = np.uint64(64 - bits), 1 << bits
        places = self._places(np.array([key for key, _, _ in pairs], dtype=np.int64)).T.tolist()
        held = [-1] * size
        for pair in range(len(pairs)):
            at = places[pair][0]
            for _ in range(100):
                pair, held[at] = held[at], pair
                if pair < 0:
                    break
                at = sum(places[pair]) - at  # the other place of the pair that stood here
            else:
                return False
        rows = [pairs[i] if i >= 0 else (-1, self.nothing, self.NONE) for i in held] + [(-1, self.nothing, self.NONE)]
        self.keys, self.made, self.order = (np.array(column, dtype=kind) for column, kind in
                                            zip(zip(*rows), (np.int64, np.int32, np.int32)))
        return True

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * self._FACTORS[:, None] >> self.shift).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces made and their order, best first."""
        keys = left * np.int64(self.nothing + 1) + right
        first, second = self._places(keys)
        at = np.where(self.keys[first] == keys, first, second)
        at[self.keys[at] != keys] = -1
        return self.made[at], self.order[at]


class Encoder:
    """Encodes texts as piece ids.

    The merges that a text considers are counted from its start, and a hash of the
    text, its document and this count decides which are skipped.  The pieces of a
    word follow from which of its own merges are skipped, so they are remembered
    by that.  Such a set is a number: bit ``k`` stands for the word's merge ``k``.

    Where a word's merges begin is known once the words before it are merged.  So texts
    go on side by side, each to its next unknown word, and these are merged together."""

    def __init__(self, model: PieceModel, dropout: float = DROPOUT, seed: int = SEED):
        import xxhash

        self.model, self.seed, self.hash = model, seed, xxhash.xxh3_64_intdigest
        self.limit = min(int(dropout * 2**64), _MASK)
        self.whole: dict[str, tuple[bytes, int]] = {}
        self.varied: dict[tuple[str, int], tuple[bytes, int]] = {}

    def segment(self, word: str, skipped: int) -> tuple[bytes, int]:
        """Merge the characters of ``word``.  The agenda holds possible merges,
        best score first, then from left to right.  Returns the piece ids and how
        many merges were considered: less than three for each character."""
        if word == SPACE:
            return array("i", [self.model.bytes[b] for b in SPACE.encode()]).tobytes(), 0
        word = word.replace(" ", SPACE)
        cuts, considered = (self._merge_short if len(word) <= SHORT else self._merge_long)(word, skipped)
        get, out = self.model.scores.get, []
        for start, end in zip(cuts, cuts[1:]):
            piece = word[start:end]
            if found := get(piece):
                out.append(found[1])
            else:
                out += [self.model.bytes[b] for b in piece.encode()]
        return array("i", out).tobytes(), considered

    def _merge_short(self, word: str, skipped: int) -> tuple[list[int], int]:
        """Where pieces begin, and the end; merges considered.  The agenda is a
        list with one place for each pair of neighbours, which for few characters
        is faster than a heap."""
        cost, considered = self.model.costs.get, 0
        cuts = list(range(len(word) + 1))
        agenda = [cost(word[i : i + 2], NEVER) for i in cuts[:-2]]
        while agenda and (best := min(agenda)) < NEVER:
            at = agenda.index(best)
            considered += 1
            if skipped:
                skip, skipped = skipped & 1, skipped >> 1
                if skip:
                    agenda[at] = NEVER
                    continue
            del cuts[at + 1], agenda[at]
            if at < len(agenda):
                agenda[at] = cost(word[cuts[at] : cuts[at + 2]], NEVER)
            if at:
                agenda[at - 1] = cost(word[cuts[at - 1] : cuts[at + 1]], NEVER)
        return cuts, considered

    def _merge_long(self, word: str, skipped: int) -> tuple[list[int], int]:
        """The same with a heap, whose time grows little faster than the word."""
        get, push, pop, n, considered = self.model.scores.get, heapq.heappush, heapq.heappop, len(word), 0
        skips = skipped.to_bytes(3 * n // 8 + 9, "little")
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by the start of a piece
        agenda = [(-found[0], i, i + 1, i + 2) for i in range(n - 1) if (found := get(word[i : i + 2]))]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, end = pop(agenda)
            if ends[left] != right or ends[right] != end:
                continue  # one of the two has been merged since
            considered += 1
            if skips[considered - 1 >> 3] >> (considered - 1 & 7) & 1:
                continue
            ends[left], ends[right] = end, 0
            if end < n:
                before[end] = left
                if found := get(word[left : ends[end]]):
                    push(agenda, (-found[0], left, end, ends[end]))
            if (first := before[left]) >= 0 and (found := get(word[first:end])):
                push(agenda, (-found[0], first, left, end))
        cuts = [0]
        while cuts[-1] < n:
            cuts.append(ends[cuts[-1]])
        return cuts, considered

    def _skips(self, key: int, n: int) -> list[float]:
        """Which of ``n`` merges are skipped, in order, and an end that is never reached."""
        out: list[float] = []
        for at in range(0, n if self.limit else 0, DRAWS):
            draws = mix(np.arange(at, min(at + DRAWS, n), dtype=np.uint64) * _STEP + np.uint64(key))
            out += (np.flatnonzero(draws < np.uint64(self.limit)) + at).tolist()
        return [*out, NEVER]

    def _merge_many(self, words: Sequence[str], skipped: Sequence[int]) -> list[tuple[bytes, int]]:
        """``segment`` for many words of up to ``WIDE`` characters that fit the pair table.  Row ``i`` of each table is the ``i``-th character of all words, and what
        begins there."""
        pairs, n = self.model.pairs, len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
        ends = np.cumsum(lengths)
        characters = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32)
        rows = int(lengths.max()) + 2  # nothing stands before and after a word
        cells = (np.arange(1, len(characters) + 1) - np.repeat(ends - lengths, lengths)) * n + np.repeat(np.arange(n), lengths)
        symbols = np.full(rows * n, pairs.nothing, dtype=np.int32)
        symbols[cells] = pairs.characters[characters]
        made, agenda = np.empty_like(symbols), np.full(rows * n, pairs.NONE, dtype=np.int32)
        after = np.arange(n, (rows + 1) * n)
        before = after - 2 * n

        def consider(left: np.ndarray, right: np.ndarray) -> None:
            made[left], order = pairs(symbols[left], symbols[right])
            agenda[left] = order | left // n

        consider(cells, cells + n)
        skips, considered, step = np.array(skipped, dtype=np.int64), np.zeros(n, dtype=np.int64), 0
        by_row = agenda.reshape(rows, n)
        while True:
            best = by_row.min(axis=0)
            word = np.flatnonzero(best < pairs.NONE)
            if not len(word):
                break
            at = (best[word] & 31) * np.int64(n) + word
            agenda[at] = pairs.NONE
            at = at[skips[word] >> step & 1 == 0]
            step += 1
            considered[word] = step
            right, left = after[at], before[at]
            end = after[right]
            symbols[at], symbols[right], agenda[right] = made[at], pairs.nothing, pairs.NONE
            after[at], before[end] = end, at
            consider(np.concatenate([left, at]), np.concatenate([at, end]))
        by_word = symbols.reshape(rows, n).T
        left = by_word != pairs.nothing
        packed, ends = by_word[left].tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [(packed[a:b], k) for a, b, k in zip([0, *ends], ends, considered.tolist())]

    def _segments(self, asked: list[tuple[str, int]]) -> dict[tuple[str, int], tuple[bytes, int]]:
        """``segment`` for each word and its skips."""
        out, together = {}, []
        if len(asked) >= FEW:
            fits = self.model.pairs.fits
            together = [ask for ask in asked if len(ask[0]) <= WIDE and ask[1] < 1 << 63]
            joined = "".join([word for word, _ in together])
            if SPACE in joined or not fits(joined):
                together = [ask for ask in together if fits(ask[0]) and ask[0] != SPACE]
        if len(together) > MANY:
            together.sort(key=lambda ask: len(ask[0]))  # words side by side take as long as the longest
        for i in range(0, len(together), MANY):
            part = together[i : i + MANY]
            out.update(zip(part, self._merge_many(*zip(*part))))
        for ask in asked if len(out) < len(asked) else ():
            if ask not in out:
                out[ask] = self.segment(*ask)
        return out

    def _learn(self, words: set[str]) -> None:
        """Merge new words without a skip.  When too many are remembered, those that are
        not in ``words`` are forgotten."""
        if len(self.whole) > REMEMBERED:
            self.whole = {word: self.whole[word] for word in words if word in self.whole}
        if len(self.varied) > REMEMBERED:
            kept = {ask: made for ask, made in self.varied.items() if ask[0] in words}
            self.varied = kept if len(kept) <= REMEMBERED else {}
        for (word, _), made in self._segments([(word, 0) for word in words if word not in self.whole]).items():
            self.whole[word] = made

    def _vary(self, asked: list[tuple[str, int]]) -> list[tuple[bytes, int]]:
        """The segments of words with skips, which are remembered."""
        made = self._segments(asked)
        for (word, skipped), segment in made.items():
            self.varied[word, skipped & (1 << segment[1]) - 1] = segment  # later skips are those of the next words
        return [made[ask] for ask in asked]

    def _walk(self, words: list[str], skips: list[float], pieces: list[bytes]) -> Iterator[tuple[str, int] | None]:
        """Put the pieces of a text's words in ``pieces``.  Only words with a skip are
        visited.  Asks for their segments if they are not known, and yields None at the end."""
        plain, varied = list(map(self.whole.__getitem__, words)), self.varied
        pieces += [ids for ids, _ in plain]
        counts = list(accumulate([considered for _, considered in plain], initial=0))
        i = k = moved = 0  # merges that skips have added or spared so far
        while (i := bisect_right(counts, skips[k] - moved, i) - 1) < len(words):
            word, at = words[i], counts[i] + moved
            if len(word) > SHORT:
                bits = np.zeros(3 * len(word), dtype=bool)
                bits[np.array(skips[k : bisect_left(skips, at + len(bits), k)], dtype=np.int64) - at] = True
                found = self.segment(word, int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little"))
            else:
                skipped, next_one, reach = 0, k, at + len(word)
                while skips[next_one] < reach:
                    skipped |= 1 << skips[next_one] - at
                    next_one += 1
                    reach = min(reach + 1, at + 3 * len(word))  # a skip lets one more merge be considered
                    if (found := varied.get((word, skipped))) and at + found[1] <= skips[next_one]:
                        break
                else:
                    found = yield word, skipped
            pieces[i] = found[0]
            i += 1
            moved = at + found[1] - counts[i]
            while skips[k] < at + found[1]:
                k += 1
        yield None

    def encode(self, texts: Sequence[str], documents: Sequence[int]) -> list[np.ndarray]:
        """The piece ids of each text.  ``documents`` tell apart documents, and copies of
        one, with the same text."""
        words = [_WORDS.findall(" " + text) if text else [] for text in texts]
        self._learn(set().union(*words))
        out: list[list[bytes]] = [[] for _ in texts]
        walks = [self._walk(own, self._skips(self.hash(text, (self.seed + document) & _MASK), 3 * len(text) + 3), pieces)
                 for text, document, own, pieces in zip(texts, documents, words, out)]
        asked = [(walk, ask) for walk in walks if (ask := next(walk))]
        while asked:
            found = self._vary([ask for _, ask in asked])
            asked = [(walk, ask) for (walk, _), segment in zip(asked, found) if (ask := walk.send(segment))]
        return [np.frombuffer(b"".join(pieces), dtype=np.int32) for pieces in out]

    def __call__(self, text: str, document: int = 0) -> np.ndarray:
        return self.encode([text], [document])[0]


def decode(model: PieceModel, ids) -> bytes:
    """The text of piece ids in UTF-8, without the space that encoding puts first."""
    return b"".join(map(model.decoded.__getitem__, ids))[1:]


def default_model() -> PieceModel:
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def _parts(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut a batch where another ``PART`` bytes of text are reached."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PART)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield batch.slice(start, end - start)


def encode_documents(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text",
                     dropout: float = DROPOUT, seed: int = SEED, copy_col: str | None = None) -> DataFrame:
    """Encode every document and decode it again: ``doc_id``, ``pieces``,
    ``n_pieces``, ``lossless`` (the pieces give back the text).

    Null texts have null pieces, empty texts none.  Repeated rows get the same
    pieces, unless ``copy_col`` numbers them.  Other columns are not read."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary
    keys = [docs[c] for c in ([id_col, copy_col] if copy_col else [id_col])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sent.value.encoder(dropout, seed)
        for batch in batches:
            if not batch.num_rows:
                continue
            for part in _parts(batch, pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()):
                texts = part.column(1).to_pylist()
                coded = encoder.encode([(text or b"").decode("utf-8", "replace") for text in texts], part.column(2).to_pylist())
                ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded)), mask=part.column(1).is_null())
                same = [text is None or decode(sent.value, ids.tolist()) == text for text, ids in zip(texts, coded)]
                yield pa.RecordBatch.from_arrays([part.column(0), pieces, pa.array(same)], names=["doc_id", "pieces", "lossless"])

    coded = docs.select(docs[id_col].cast("long").alias("doc_id"), text_bytes(text_col).alias("text"),
                        F.xxhash64(F.lit(seed), *keys).alias("document")).mapInArrow(
        run, "doc_id long, pieces array<int>, lossless boolean")
    return coded.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "lossless")


def encode_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of the whole ``documents`` table."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model())
