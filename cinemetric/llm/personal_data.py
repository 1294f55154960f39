"""Personal data in texts: patterns, and a character tagger for what they miss.

E-mail and IP addresses, card and phone numbers that keep their usual form are
found by patterns. Disguised ones ("name at host dot org", "five five five") are left to a
character-level bidirectional LSTM with CRF transitions, trained in NumPy on
labelled spans and their disguised copies.

The tagger reads the surroundings of digits, at signs, the words "at" and "dot",
and runs of digits spelt out in English, in any case. Surroundings longer than
its window are read in overlapping windows; their scores are averaged where they
overlap, and one path is decoded over the whole stretch.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.text import extended, slices
from cinemetric.workspace import table_path

KINDS = ("email", "ip", "card", "phone")
#: Most stretches of text that the tagger is trained on.
TRAINING_STRETCHES = 1_500
CONTEXT = 24
WINDOW = 96
OVERLAP = 32
HIDDEN = 16
TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind
SPANS = "array<struct<kind:string,start:bigint,end:bigint,pattern:boolean>>"

DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT = f"(?:{'|'.join(DIGITS)}|oh)(?![A-Za-z])"
TRIGGER = re.compile(rf"[0-9@]|(?<![A-Za-z])(?:(?:at|dot)(?![A-Za-z])|{_DIGIT}(?:[^A-Za-z0-9]{{1,3}}{_DIGIT}){{2,}})", re.IGNORECASE)
SPELT = re.compile(rf"(?<![A-Za-z]){_DIGIT}(?:[ -]{_DIGIT})*", re.IGNORECASE)
#: An at sign or its word between a name and a host; the bare word needs a dot behind it.
AT = re.compile(r"[a-z0-9] ?(?:@|[(\[{] ?at ?[)\]}]) ?[a-z0-9]|[a-z0-9][ _-]at[ _-][a-z0-9-]+(?:\.| ?[(\[{] ?dot|[ _-]dot[ _-])", re.IGNORECASE)
# Possessive runs keep the search linear on long runs of digits.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from their at signs, so that long runs without one cost nothing."""
    free = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            yield start, found.end()
            free = found.end()


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; positions are code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Surroundings of triggers, joined where they touch."""
    found: list[tuple[int, int]] = []
    for m in TRIGGER.finditer(text):
        start, end = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def letters(text: str, size: int = 0) -> np.ndarray:
    """Character classes: ASCII marks stay apart; digits, capitals, small and other letters are one class each."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = np.where(codes < 127, codes, 127).astype(np.int64)
    for low, high in ((48, 57), (65, 90)):
        kinds[(codes >= low) & (codes <= high)] = low
    return np.concatenate([kinds, np.zeros(max(0, size - len(kinds)), np.int64)])


class Tagger(NamedTuple):
    inputs: np.ndarray  # direction, character class, gates
    recurrent: np.ndarray  # direction, hidden, gates
    out: np.ndarray  # both hidden states and a constant, tags
    moves: np.ndarray  # score of one tag after another

    @classmethod
    def new(cls, seed: int = 3) -> Tagger:
        draw = np.random.default_rng(seed)
        inputs = draw.normal(0, 0.3, (2, 128, 4 * HIDDEN))
        inputs[:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
        return cls(inputs, draw.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)), draw.normal(0, 0.2, (2 * HIDDEN + 1, TAGS)), np.zeros((TAGS, TAGS)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(inputs: np.ndarray, recurrent: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (step, text, unit), and what the way back needs."""
    h = c = np.zeros((x.shape[0], HIDDEN))
    states, trace = [], []
    for t in range(x.shape[1]):
        gates = inputs[x[:, t]] + h @ recurrent
        i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        trace.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = o * np.tanh(c)
        states.append(h)
    return np.stack(states), trace


def _lstm_back(recurrent: np.ndarray, x: np.ndarray, trace: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of inputs and recurrent weights."""
    to_inputs, to_recurrent = np.zeros((128, 4 * HIDDEN)), np.zeros_like(recurrent)
    dh = dc = np.zeros((x.shape[0], HIDDEN))
    for t in range(x.shape[1] - 1, -1, -1):
        h, c, i, f, o, g = trace[t]
        tanh_c = np.tanh(f * c + i * g)
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - tanh_c**2)
        gates = np.concatenate(
            [dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1
        )
        np.add.at(to_inputs, x[:, t], gates)
        to_recurrent += h.T @ gates
        dh, dc = gates @ recurrent.T, dc * f
    return to_inputs, to_recurrent


def tag_scores(tagger: Tagger, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Scores (text, step, tag), the states they come from, and both traces."""
    ahead, trace = _lstm(tagger.inputs[0], tagger.recurrent[0], x)
    back, trace_back = _lstm(tagger.inputs[1], tagger.recurrent[1], x[:, ::-1])
    states = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1))], axis=2).transpose(1, 0, 2)
    return states @ tagger.out, states, [trace, trace_back]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _crf_slopes(scores: np.ndarray, moves: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of tags ``y``, from forward and backward sums."""
    n, steps, _ = scores.shape
    ahead, after = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, steps):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        s = steps - 1 - t
        after[:, s] = _log_sum(moves + (scores[:, s + 1] + after[:, s + 1])[:, None, :], 2)
    total = _log_sum(ahead[:, -1], 1)[:, None]
    to_scores = np.exp(ahead + after - total[..., None])
    joint = ahead[:, :-1, :, None] + moves + (scores + after)[:, 1:, None, :] - total[..., None, None]
    to_moves = np.exp(joint).sum((0, 1))
    to_scores[np.arange(n)[:, None], np.arange(steps), y] -= 1
    np.add.at(to_moves, (y[:, :-1], y[:, 1:]), -1)
    return to_scores / n, to_moves / n


def train_tagger(x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 3) -> Tagger:
    """Fit on windows of character classes ``x`` with tags ``y`` by Adam."""
    tagger, draw, step = Tagger.new(seed), np.random.default_rng(seed), 0
    memory = [(np.zeros_like(p), np.zeros_like(p)) for p in tagger]
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // batch)):
            scores, states, traces = tag_scores(tagger, x[rows])
            to_scores, to_moves = _crf_slopes(scores, tagger.moves, y[rows])
            back = (to_scores @ tagger.out.T).transpose(1, 0, 2)
            ahead = _lstm_back(tagger.recurrent[0], x[rows], traces[0], back[:, :, :HIDDEN])
            behind = _lstm_back(tagger.recurrent[1], x[rows][:, ::-1], traces[1], back[::-1, :, HIDDEN:-1])
            slopes = (
                np.stack([ahead[0], behind[0]]),
                np.stack([ahead[1], behind[1]]),
                np.einsum("nth,ntk->hk", states, to_scores),
                to_moves,
            )
            step += 1
            for value, slope, (m, v) in zip(tagger, slopes, memory, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return tagger


def disguised(text: str, spans: list[tuple[str, int, int]], draw: np.random.Generator) -> tuple[str, list[tuple[str, int, int]]]:
    """A copy with each span written to escape patterns, and where the spans lie in it."""
    out, end, moved = [], 0, []
    forms = (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", " . "), (" at ", " dot "), (" (AT) ", " (DOT) "), (" AT ", " DOT ")
    at, dot = forms[draw.integers(len(forms))]
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < end:
            continue
        value = text[a:b]
        if kind == "email":
            name, _, host = value.partition("@")
            name, host = (name.upper(), host.upper()) if at.isupper() else (name, host)
            value = name + at + host.replace(".", dot)
        elif not draw.integers(4):
            value = " ".join(DIGITS[int(c)] if c.isdigit() else "dot" if c == "." else "plus" for c in value if c in "+." or c.isdigit())
        elif kind == "ip":
            value = value.replace(".", ("[.]", " . ", "(dot)")[draw.integers(3)])
        elif kind == "card":
            digits = re.sub("[ -]", "", value)
            value = ("." if draw.integers(2) else " / ").join(digits[i : i + 4] for i in range(0, len(digits), 4))
        else:
            value = ("00" if draw.integers(2) else "(+) ") + value[1:]
        out.append(text[end:a])
        start = sum(map(len, out))
        out.append(value)
        moved.append((kind, start, start + len(value)))
        end = b
    return "".join(out) + text[end:], moved


def windows_of(examples: list[tuple[str, list[tuple[str, int, int]]]], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Training windows of labelled texts and of their disguised copies."""
    draw, x, y = np.random.default_rng(seed), [], []
    for text, spans in examples:
        for line, marks in ((text, spans), disguised(text, spans, draw)) if spans else ((text, spans),):
            tags = np.zeros(max(len(line), WINDOW), np.int64)
            for kind, a, b in marks:
                tags[a:b] = 2 + 2 * KINDS.index(kind)
                tags[a] -= 1
            codes = letters(line, WINDOW)
            for start in range(0, max(1, len(line) - OVERLAP), WINDOW - OVERLAP):
                start = min(start, len(codes) - WINDOW)
                x.append(codes[start : start + WINDOW])
                y.append(tags[start : start + WINDOW])
    return np.stack(x), np.stack(y)


def _paths(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best tags of each stretch (Viterbi)."""
    best, came = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        total = best[:, :, None] + moves
        came.append(total.argmax(1))
        best = total.max(1) + scores[:, t]
    path = [best.argmax(1)]
    for step in reversed(came):
        path.append(step[np.arange(len(step)), path[-1]])
    return np.stack(path[::-1], 1)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Spans in each stretch, decoded as a whole from overlapping windows."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    rounded = [max(WINDOW, -(-len(t) // (WINDOW - OVERLAP)) * (WINDOW - OVERLAP) + OVERLAP) for t in texts]
    for size in sorted(set(rounded)):
        alike = [i for i, n in enumerate(rounded) if n == size]
        step = max(1, 200_000 // size)
        for part in (alike[i : i + step] for i in range(0, len(alike), step)):
            codes = np.stack([letters(texts[i], size) for i in part])
            total, times = np.zeros((len(part), size, TAGS)), np.zeros((size, 1))
            for start in range(0, size - OVERLAP, WINDOW - OVERLAP):
                total[:, start : start + WINDOW] += tag_scores(tagger, codes[:, start : start + WINDOW])[0]
                times[start : start + WINDOW] += 1
            for i, path in zip(part, _paths(total / times, tagger.moves), strict=True):
                kind = np.append((path[: len(texts[i])] + 1) // 2, 0)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], kind])))
                found[i] = [(KINDS[kind[a] - 1], int(a), int(b)) for a, b in zip(edges, edges[1:], strict=False) if kind[a]]
    return found


def is_plausible(kind: str, value: str) -> bool:
    """Whether a tagged span has the digits or the at sign that its kind needs, as such or spelt out."""
    if kind == "email":
        return bool(AT.search(value))
    value = SPELT.sub(lambda m: "".join(str(DIGITS.index(w) if w != "oh" else 0) for w in re.findall("[a-z]+", m[0].lower())), value)
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 16 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def with_personal_data(docs: DataFrame, tagger: Tagger, into: str = "personal_data") -> DataFrame:
    """``docs`` plus an array ``into`` of spans, ordered by kind (as in ``KINDS``), then start.

    ``pattern`` tells spans found by patterns from those that the tagger added;
    the latter never overlap the former. Null texts have none. A column already
    called ``into`` is replaced.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            places = [(row, a, b) for row, text in enumerate(texts) for a, b in stretches(text)]
            rows: list[list[dict]] = [[] for _ in texts]
            for row in dict.fromkeys(p[0] for p in places):
                rows[row] = [{"kind": k, "start": a, "end": b, "pattern": True} for k, a, b in pattern_spans(texts[row])]
            tagged = tagged_spans(shared.value, [texts[row][a:b] for row, a, b in places])
            for (row, first, _), spans in zip(places, tagged, strict=True):
                for kind, a, b in spans:
                    a, b = a + first, b + first
                    clear = all(b <= s["start"] or a >= s["end"] for s in rows[row])
                    if clear and is_plausible(kind, texts[row][a:b]):
                        rows[row].append({"kind": kind, "start": a, "end": b, "pattern": False})
            for row in rows:
                row.sort(key=lambda s: (KINDS.index(s["kind"]), s["start"]))
            kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "pattern": pa.bool_()}))
            yield batch.append_column(into, pa.array(rows, kind))

    return docs.mapInArrow(run, extended(docs, into, SPANS))


def labelled_stretches(docs: DataFrame, rows: int = TRAINING_STRETCHES) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Stretches with their pattern spans as labels, at most ``rows``, chosen by a hash; a third may have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text in batch.column(0).to_pylist():
                for a, b in stretches(text or ""):
                    part = (text[a:b])[: 4 * WINDOW]
                    out.append({"part": part, "marks": [{"kind": k, "start": s, "end": e} for k, s, e in pattern_spans(part)]})
            marks = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_pylist(out, pa.schema({"part": pa.string(), "marks": marks}))

    found = docs.select("text").mapInArrow(run, "part string, marks array<struct<kind:string,start:bigint,end:bigint>>")
    order = (F.xxhash64("part"), "part")
    full = found.where("size(marks) > 0").orderBy(*order).limit(rows - rows // 3)
    bare = found.where("size(marks) = 0").orderBy(*order).limit(rows // 3)
    return [(r["part"], [tuple(m) for m in r["marks"]]) for part in (full, bare) for r in part.collect()]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts by kind and a digest of pattern spans, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    examples = labelled_stretches(docs)
    tagger = train_tagger(*windows_of(examples)) if examples else Tagger.new()
    found = with_personal_data(docs, tagger).drop("text")
    base = F.filter("personal_data", lambda s: s["pattern"])
    return found.select(
        "doc_id",
        *[F.size(_of_kind(base, kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("personal_data")).alias("spans"),
        F.size(F.filter("personal_data", lambda s: ~s["pattern"])).alias("n_added"),
    )
