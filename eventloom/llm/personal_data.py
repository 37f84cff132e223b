"""Personal data, labelled by a skip-chain conditional random field.

Patterns find addresses and numbers that are written in full.  A document often
names them again in short or in another form, which no pattern can tell from an
order number.  A skip-chain model (Sutton and McCallum, 2004) can: everything in a
document that looks like an address or a number is a node, neighbours are linked,
and so are distant nodes with the same or nearly the same content.  Loopy message
passing then makes labels agree over those links.

The weights are learned from the documents: what the patterns find is labelled,
all other nodes are not.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.words import map_rows, text_bytes, text_function

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What can be a node: digits with what is written between them, and words with an @.
_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}")
_NODE = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]+|" + _NUMBER.pattern)
_ANY = re.compile(r"[0-9@]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Documents that the weights are learned from, message rounds, and how sure a label must be.
LEARNED_DOCUMENTS, ROUNDS, SURE = 3000, 15, 0.5


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str):
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        done = at + 1  # an @ is never part of what stands before one
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def _addresses(text: str):
    """Four numbers with dots between them; of a longer row of numbers, each
    four in turn."""
    for row in _DOTTED.finditer(text):
        parts, at = row[0].split("."), row.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield at, end
            at = end + 1


def find_patterns(text: str) -> list[Span]:
    """Everything that patterns alone can tell, in text order."""
    if not _ANY.search(text):
        return []
    found = [Span(a, 0, b) for a, b in _emails(text)] + [Span(a, 1, b) for a, b in _addresses(text)]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


class Graph(NamedTuple):
    """The nodes of a document: where they are, what the patterns say (-1:
    nothing), their features, and the links between them."""

    spans: list[tuple[int, int]]
    known: np.ndarray
    features: np.ndarray
    near: np.ndarray
    alike: np.ndarray


#: Signs, digits, and words before a node, each as one number.
FEATURES = 16 + 20 + 32


def _features(text: str, start: int, end: int) -> np.ndarray:
    out, node = np.zeros(FEATURES), text[start:end]
    digits = _NOT_DIGITS.sub("", node)
    out[0] = 1
    for i, sign in enumerate("@.+(- "):
        out[1 + i] = sign in node
    out[7 + min(node.count("."), 4)] = 1
    out[16 + min(len(digits), 19)] = 1
    word = text[max(0, start - 40) : start].split()[-1:]
    if word:
        out[36 + hashlib.blake2b(word[0].lower().encode(), digest_size=1).digest()[0] % 32] = 1
    return out


def build_graph(text: str, found: list[Span]) -> Graph:
    nodes = {(s.start, s.end): s.kind for s in found}
    taken = sorted((s.start, s.end) for s in found)
    at = 0
    for m in (_NODE if "@" in text else _NUMBER).finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            nodes.setdefault((m.start(), m.end()), -1)
    spans = sorted(nodes)
    near = [(i, i + 1) for i in range(len(spans) - 1)]
    alike, last = [], {}
    for i, (start, end) in enumerate(spans):
        node = text[start:end]
        digits = _NOT_DIGITS.sub("", node)
        # Numbers are alike if they end in the same seven digits, words if they are the same.
        keys = [node.lower()] if "@" in node else [digits[-7:]] if len(digits) >= 7 else [digits]
        for key in keys:
            if key in last:
                alike.append((last[key], i))
            last[key] = i
    return Graph(spans, np.array([nodes[s] for s in spans]), np.array([_features(text, *s) for s in spans]),
                 np.array(near, dtype=int).reshape(-1, 2), np.array(alike, dtype=int).reshape(-1, 2))


class Weights(NamedTuple):
    """Log potentials: of features, of labels side by side, of labels of alike
    nodes.  The last label is "nothing"."""

    nodes: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def learn(features: np.ndarray, labels: np.ndarray, near: np.ndarray, alike: np.ndarray, steps: int = 300,
          rate: float = 0.5, shrink: float = 1e-3) -> Weights:
    """Fit feature weights as a softmax regression, and the others by counting
    (piecewise training).  ``near`` and ``alike``: pairs of labels.

    Labels side by side weigh as the smoothed log ratio of how often they are to
    how often chance would have it.  Alike nodes weigh by the odds that they have
    the same label.  What patterns miss may still be private, so only nodes that
    they know tell that."""
    n = len(KINDS) + 1
    weights, target = np.zeros((features.shape[1], n)), np.eye(n)[labels]
    for _ in range(steps if len(labels) else 0):
        score = features @ weights
        p = np.exp(score - score.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights += rate * (features.T @ (target - p) / len(labels) - shrink * weights)

    counts = np.full((n, n), 0.5)
    for a, b in ((0, 1), (1, 0)):
        np.add.at(counts, (near[:, a], near[:, b]), 1)
    share = counts / counts.sum()
    chance = share.sum(axis=0) * share.sum(axis=1)[:, None]
    known = alike[(alike < len(KINDS)).all(axis=1)]
    same = np.count_nonzero(known[:, 0] == known[:, 1])
    odds = (same + 1) / (len(known) - same + 1) * (n - 1)
    return Weights(weights, np.log(share / chance), np.eye(n) * np.log(odds))


def marginals(graph: Graph, weights: Weights, rounds: int = ROUNDS) -> np.ndarray:
    """Probability of each label for each node by loopy message passing.  Nodes
    that patterns have found keep their label."""
    n = len(KINDS) + 1
    node = graph.features @ weights.nodes
    sure = graph.known >= 0
    node[sure] = np.where(np.eye(n, dtype=bool)[graph.known[sure]], 0.0, -50.0)
    pairs = np.concatenate([graph.near, graph.alike])
    tables = np.concatenate([np.repeat(weights.near[None], len(graph.near), 0),
                             np.repeat(weights.alike[None], len(graph.alike), 0)])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    source, goal = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), n))

    def belief():
        total = node.copy()
        np.add.at(total, goal, messages)
        return total

    for _ in range(rounds if len(source) else 0):
        sent = np.logaddexp.reduce((belief()[source] - messages[back])[:, :, None] + tables, axis=1)
        sent -= sent.max(axis=1, keepdims=True)
        if np.abs(sent - messages).max() < 1e-4:
            break
        messages = (messages + sent) / 2
    total = belief()
    p = np.exp(total - total.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def find_private(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """Spans that patterns find, and those with what the model adds."""
    found = find_patterns(text)
    graph = build_graph(text, found)
    if (graph.known >= 0).all():
        return found, found
    more = [Span(s, int(q[:-1].argmax()), e) for (s, e), k, q in zip(graph.spans, graph.known, marginals(graph, weights))
            if k < 0 and q[:-1].max() >= SURE]
    return found, sorted(found + more)


def learn_weights(docs: DataFrame, text_col: str = "text", documents: int = LEARNED_DOCUMENTS) -> Weights:
    """Learn from ``documents`` texts that hold a number or an address, picked by
    hash.  Without any, nothing is added to what the patterns find."""

    def make():
        def one(row):
            graph = build_graph(text := row[0].decode("utf-8", "replace"), find_patterns(text))
            labels = np.where(graph.known < 0, len(KINDS), graph.known).astype(np.int64)
            pairs = [labels[p].astype(np.int64).tobytes() for p in (graph.near, graph.alike)]
            features = graph.features.astype(np.int8).tobytes() if len(labels) else b""
            return labels.tobytes(), features, *pairs

        return one

    texts = docs.where(F.col(text_col).rlike(r"@|[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9]"))
    texts = texts.select(text_bytes(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    # Hashes alone are sorted; then the picked texts are read where they lie.  Copies count once.
    draws = [row["draw"] for row in texts.select("draw").distinct().orderBy("draw").limit(documents).collect()]
    picked = texts.where(F.col("draw") <= (draws[-1] if draws else 0)).dropDuplicates(["draw"])
    rows = map_rows(picked.select("text"), make,
                    "labels binary, features binary, near binary, alike binary").collect()

    def joined(name, kind):
        return np.frombuffer(b"".join(r[name] for r in rows), dtype=kind)

    return learn(joined("features", np.int8).reshape(-1, FEATURES).astype(float), joined("labels", np.int64),
                 joined("near", np.int64).reshape(-1, 2), joined("alike", np.int64).reshape(-1, 2))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan_private(docs: DataFrame, weights: Weights, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document: ``doc_id``, a count for each kind that
    patterns find, ``base_sha256`` (checksum of their spans), ``spans`` (all, as
    kind:start:end in code points, end exclusive), ``n_added`` (by the model).

    Null texts count as empty and have no spans.  Repeated rows are scanned each
    for itself.  Other columns are not read."""

    def make():
        def one(row):
            found, every = find_private((row[1] or b"").decode("utf-8", "replace"), weights)
            counts = np.bincount([s.kind for s in found], minlength=len(KINDS)).tolist() if found else [0] * len(KINDS)
            return (row[0], *counts, hashlib.sha256(_listed(found).encode()).hexdigest(), _listed(every),
                    len(every) - len(found))

        return one

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_rows(docs.select(docs[id_col].cast("long"), text_bytes(text_col)), make,
                    f"doc_id long, {counts}, base_sha256 string, spans string, n_added long")


def without_private(docs: DataFrame, weights: Weights, text_col: str = "text") -> Column:
    """Each text with ``<kind>`` in place of personal data; null stays null."""

    def make():
        def one(text):
            if text is None:
                return None
            text, out, at = text.decode("utf-8", "replace"), [], 0
            for start, kind, end in find_private(text, weights)[1]:
                if start >= at:
                    out += [text[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            return "".join([*out, text[at:]])

        return one

    return text_function(make, "string")(text_bytes(text_col))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return scan_private(docs, learn_weights(docs))
