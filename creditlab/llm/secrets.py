"""Finding credentials in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find assignments to a secret name, cloud access keys and long
hexadecimal strings.  The field then labels every word as the beginning of a
secret, its continuation or neither, from the word's shape, its neighbours and
what the rest of the text looks like; the best labels of a text are found by
Viterbi's algorithm.  What it finds outside the patterns' spans is added, also
the rest of a word that a pattern covers in part.

No text comes with marked secrets, so the field is trained on short made-up
lines, drawn by rule from a fixed seed (``made_up_lines``).

Words without a digit, a secret name, ``=`` or ``:`` that stand apart from such
words always get the label "neither": their score for it exceeds the others by
more than any choice of neighbours could make good.  Only the words in between
go through the algorithm.

A null text has no secrets.  Spans count code points; their end is exclusive.
Repeated rows are searched each, and an empty table gives no rows.  Columns of
the input come through; one named like the result is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm.labelled import Words
from creditlab.llm.words import chunks, plain
from creditlab.tables import table_path

#: Base patterns with the group that must have a least length.  Kinds are listed in this order.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: What a text must hold for the pattern to find anything; cheap to test on whole columns.
HINTS = {"assign": "(?i)(password|passwd|secret|token|api_?key)", "access": "AKIA[A-Z0-9]{12}", "hex": "[0-9a-f]{32}"}
MODEL = "model"
KINDS = [*PATTERNS, MODEL]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARK = "[secret]"
#: A closing quote with nothing but signs after it, which belong to no secret.
CLOSED = re.compile(r"[\"'][\W_]*")

#: Shapes of a word, as patterns.
SHAPES = [r"(?i)(password|passwd|secret|token|api_?key|bearer|credential|private_?key|passphrase)", r"[=:]", r"[=:][\"']?$", r"[0-9]",
          r"^[\"']?[^=:]{16,}$", r"[0-9a-fA-F]{16,}", r"^[\"']?[A-Z0-9]{12,}[\"',.;]*$", r"[a-z][^=:]*[0-9][^=:]*[A-Z]|[A-Z][^=:]*[0-9][^=:]*[a-z]",
          r"[A-Za-z][0-9]+[A-Za-z]+[0-9]", r"://|@|/.*/|\.[a-z]{2,4}$", r"^[+(]?[0-9][0-9().,:/-]*$"]
#: Shapes without which a word says nothing about secrets.
TELLING = [0, 1, 3]
REACH = 2
OUTSIDE, BEGIN, INSIDE = range(3)


def word_features(shapes: np.ndarray, telling_share: float) -> np.ndarray:
    """Features of a run of words from their shapes: each word's own, those of the two before and the one after it, and
    the share of telling words in the whole text."""
    padded = np.pad(shapes, ((2, 1), (0, 0)))
    n = len(shapes)
    return np.column_stack([np.ones(n), shapes, padded[1:n + 1], padded[:n], padded[3:], np.full(n, telling_share)])


class SecretField:
    """A linear-chain conditional random field over the three labels."""

    def __init__(self, emission: np.ndarray, moves: np.ndarray):
        self.emission, self.moves = emission, moves

    @classmethod
    def fit(cls, lines: list[tuple[np.ndarray, np.ndarray]], rounds: int = 120, rate: float = 0.15, decay: float = 2e-3) -> SecretField:
        """Climb the likelihood of the labels; lines of one length go through the sums together."""
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for line in lines:
            by_length.setdefault(len(line[1]), []).append(line)
        stacks = [(np.stack([x for x, _ in g]), np.stack([y for _, y in g])) for g in by_length.values()]
        emission, moves = np.zeros((lines[0][0].shape[1], 3)), np.zeros((3, 3))
        momentum, scale = [np.zeros_like(emission), np.zeros_like(moves)], [np.zeros_like(emission), np.zeros_like(moves)]
        for step in range(1, rounds + 1):
            slopes = [-decay * emission, -decay * moves]
            for x, y in stacks:
                scores = x @ emission
                n = scores.shape[1]
                ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
                for t in range(1, n):
                    ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + moves, axis=1) + scores[:, t])
                    behind.append(np.logaddexp.reduce(moves + (scores[:, n - t] + behind[-1])[:, None, :], axis=2))
                behind.reverse()
                total = np.logaddexp.reduce(ahead[-1], axis=1)[:, None]
                share = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, :, None])
                slopes[0] += np.einsum("btf,btl->fl", x, np.eye(3)[y] - share) / len(lines)
                for t in range(1, n):
                    pair = np.exp(ahead[t - 1][:, :, None] + moves + (scores[:, t] + behind[t])[:, None, :] - total[:, :, None])
                    slopes[1] += (np.einsum("bi,bj->ij", np.eye(3)[y[:, t - 1]], np.eye(3)[y[:, t]]) - pair.sum(0)) / len(lines)
            for k, values in enumerate((emission, moves)):
                momentum[k] = 0.9 * momentum[k] + 0.1 * slopes[k]
                scale[k] = 0.99 * scale[k] + 0.01 * slopes[k] ** 2
                values += rate * (momentum[k] / (1 - 0.9 ** step)) / (np.sqrt(scale[k] / (1 - 0.99 ** step)) + 1e-6)
        return cls(emission, moves)

    def quiet_is_outside(self) -> bool:
        """Whether "neither" is the best label of a word without any shape, among such words, whatever stands beside it."""
        leads = []
        for k in (BEGIN, INSIDE):
            own = self.emission[[0, -1], OUTSIDE] - self.emission[[0, -1], k]
            before, after = self.moves[:, OUTSIDE] - self.moves[:, k], self.moves[OUTSIDE] - self.moves[k]
            leads.append(own[0] + min(0, own[1]) + before.min() + after.min())
        return min(leads) > 0

    def labels(self, x: np.ndarray) -> np.ndarray:
        """The best labels of a run of words that stands between words outside any secret."""
        scores = x @ self.emission
        best, came = scores[0] + self.moves[OUTSIDE], []
        for row in scores[1:]:
            ways = best[:, None] + self.moves
            came.append(ways.argmax(0))
            best = ways.max(0) + row
        found = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for back in reversed(came):
            found.append(int(back[found[-1]]))
        return np.array(found[::-1])


def shapes_of(words: pa.Array) -> np.ndarray:
    return np.column_stack([pc.match_substring_regex(words, s).to_numpy(zero_copy_only=False) for s in SHAPES]).astype(np.float64)


def made_up_lines(count: int = 1000) -> list[tuple[list[str], list[int]]]:
    """Invented lines of words with their labels: secrets in several notations, and things that only look like them."""
    random = np.random.default_rng(5)
    draw = lambda letters, low, high: "".join(random.choice(list(letters), random.integers(low, high + 1)))
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    word = lambda: draw(lower, 2, 10) + random.choice(["", "", "", ".", ","])
    mixed = lower + lower.upper() + digits * 3
    secret = lambda: draw(mixed, 14, 40) + draw(digits, 2, 2) + draw("ABCDEFGH", 1, 1) + draw(lower, 1, 1)
    name = lambda: str(random.choice(["password", "secret", "token", "api_key", "apikey", "credential", "passphrase", "private_key"]))
    quote = lambda value: random.choice(["{}", '"{}"', "'{}'"]).format(value)
    harmless = [lambda: [draw(digits, 1, 9)], lambda: ["+1", f"({draw(digits, 3, 3)})", f"{draw(digits, 3, 3)}-{draw(digits, 4, 4)}"],
                lambda: [f"https://{draw(lower, 4, 9)}.com/{draw(lower + digits, 3, 20)}"], lambda: [f"{draw(lower, 3, 9)}{draw(digits, 1, 3)}@{draw(lower, 4, 9)}.org"],
                lambda: [f"{draw(digits, 4, 4)}-{draw(digits, 2, 2)}-{draw(digits, 2, 2)}"], lambda: [f"v{draw(digits, 1, 1)}.{draw(digits, 1, 2)}"],
                lambda: [f"{draw(lower, 3, 9)}:"], lambda: [f"{draw(lower, 1, 6)}={draw(lower + digits, 1, 5)}"], lambda: [name()], lambda: [name() + ":", word()],
                lambda: [f"{draw(digits, 1, 3)}.{draw(digits, 1, 3)}.{draw(digits, 1, 3)}.{draw(digits, 1, 3)}"], lambda: ["the", name(), "is", word()],
                lambda: [draw(lower, 3, 6) + draw(digits, 1, 2)]]
    telling = [lambda: ([name(), random.choice(["=", ":", "is"]), quote(secret())], [0, 0, 1]), lambda: ([name() + random.choice([":", "="]), quote(secret())], [0, 1]),
               lambda: ([f"{name()}={quote(secret())}"], [1]), lambda: (["Bearer", secret()], [0, 1]), lambda: ([quote(secret())], [1]),
               lambda: ([name() + ":", secret(), secret()], [0, 1, 2])]
    lines = []
    for _ in range(count):
        words, labels = [word() for _ in range(random.integers(1, 6))], []
        labels += [0] * len(words)
        for _ in range(random.integers(0, 3)):
            if random.random() < 0.4:
                more, marks = telling[random.integers(len(telling))]()
            else:
                more = harmless[random.integers(len(harmless))]()
                marks = [0] * len(more)
            words, labels = words + list(map(str, more)), labels + marks
            for _ in range(random.integers(1, 4)):
                words.append(word())
                labels.append(0)
        lines.append((words, labels))
    return lines


@lru_cache(maxsize=1)
def trained_field() -> SecretField:
    lines = made_up_lines()
    shapes = shapes_of(pa.array([w for words, _ in lines for w in words]))
    ends = np.cumsum([len(words) for words, _ in lines])
    rows = []
    for (words, labels), end in zip(lines, ends):
        own = shapes[end - len(words):end]
        rows.append((word_features(own, own[:, TELLING].any(1).mean()), np.array(labels)))
    return SecretField.fit(rows)


def base_spans(text: str, kinds: list[str]) -> list[tuple[int, int, str]]:
    found = []
    for kind in kinds:
        pattern, group, least = PATTERNS[kind]
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def model_words(texts: pa.Array, field: SecretField) -> dict[int, list[tuple[int, int]]]:
    """By text, the first and last word of each secret that the field finds."""
    words = Words.of(texts)
    telling = pc.match_substring_regex(words.distinct, "|".join(f"(?:{SHAPES[k]})" for k in TELLING)).to_numpy(zero_copy_only=False)
    busy = np.flatnonzero(telling)
    shapes = np.zeros((len(telling), len(SHAPES)))
    shapes[busy] = shapes_of(words.distinct.take(pa.array(busy)))
    at = np.flatnonzero(telling[words.place]) if field.quiet_is_outside() else np.arange(len(words.place))
    if not len(at):
        return {}
    text = np.searchsorted(words.offsets, at, side="right") - 1
    share = words.total(telling) / np.maximum(words.counts, 1)
    # Runs of words within reach of a telling one; a run never leaves its text.
    start = np.maximum(at - REACH, words.offsets[text])
    end = np.minimum(at + REACH + 1, words.offsets[text + 1])
    first = np.flatnonzero(np.concatenate([[True], (start[1:] > end[:-1]) | (text[1:] != text[:-1])]))
    found: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(first, [*first[1:], len(at)]):
        low, high, owner = int(start[a]), int(end[b - 1]), int(text[a])
        labels = field.labels(word_features(shapes[words.place[low:high]], share[owner]))
        begins = np.flatnonzero((labels == BEGIN) | (labels == INSIDE) & (np.concatenate([[OUTSIDE], labels[:-1]]) == OUTSIDE))
        for k in begins.tolist():
            last = k
            while last + 1 < len(labels) and labels[last + 1] == INSIDE:
                last += 1
            offset = low - int(words.offsets[owner])
            found.setdefault(owner, []).append((offset + k, offset + last))
    return found


def bare(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the quotes, brackets and punctuation around it."""
    value = text[start:end]
    return start + len(value) - len(value.lstrip("\"'([{<,;")), end - len(value) + len(value.rstrip("\"')]}>,;."))


def uncovered(start: int, end: int, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The parts from ``start`` to ``end`` that lie in none of the spans."""
    parts = []
    for a, b, _ in sorted(spans):
        if start < min(a, end):
            parts.append((start, min(a, end)))
        start = max(start, b)
    return [*parts, (start, end)] if start < end else parts


def secret_spans(texts: pa.Array, field: SecretField) -> list[list[tuple[int, int, str]]]:
    """All spans of every text by start, then kind."""
    texts = plain(texts)
    hinted = {kind: pc.match_substring_regex(texts, hint).to_numpy(zero_copy_only=False) for kind, hint in HINTS.items()}
    modelled = model_words(texts, field)
    found: list[list[tuple[int, int, str]]] = [[] for _ in range(len(texts))]
    for row in sorted({*np.flatnonzero(np.any(list(hinted.values()), axis=0)).tolist(), *modelled}):
        text = texts[row].as_py()
        base = base_spans(text, [kind for kind in PATTERNS if hinted[kind][row]])
        spans = list(base)
        if row in modelled:
            places = [m.span() for m in WORD.finditer(text)]
            for first, last in modelled[row]:
                whole = places[first][0], places[last][1]
                # A secret that a pattern covers in part is completed word by word.
                parts = [whole] if uncovered(*whole, base) == [whole] else [part for word in places[first:last + 1] for part in uncovered(*word, base)
                                                                              if not CLOSED.fullmatch(text, *part)]
                spans += [(start, end, MODEL) for start, end in (bare(text, *part) for part in parts) if start < end]
        found[row] = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    return found


def find_secrets(docs: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, end, kind) of the secrets in their text."""
    field = docs.sparkSession.sparkContext.broadcast(trained_field())
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, text):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in secret_spans(rows.column(text), field.value)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, span)], names=[*rows.schema.names, secrets])

    docs = docs.drop(secrets)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(scan, f"{kept}`{secrets}` array<struct<start:long,end:long,kind:string>>")


def redact(text: str, spans: list[dict]) -> str:
    """``text`` with a mark in place of each secret; spans that overlap or touch share one."""
    parts, done = [], 0
    for span in spans:
        if span["start"] > done or not done:
            parts += [text[done:span["start"]], MARK]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a mark in place of each secret in their text."""
    found = find_secrets(docs, text, "found_secrets")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(t.as_py(), s.as_py()) if len(s) else t.as_py() for t, s in zip(batch.column(text), batch.column("found_secrets"))]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(texts, pa.string())).drop_columns(["found_secrets"])

    return found.mapInArrow(replace, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the number of secrets that each pattern finds, a checksum of those spans, and all spans."""
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != MODEL)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(line(base), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"))
