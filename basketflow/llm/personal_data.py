"""Personal data in documents: fixed patterns, and further spans learned from voting labelers.

E-mail addresses, IP addresses, card and phone numbers have patterns that are
always reported.  Other candidates (secrets, identity numbers, bank accounts,
spelled-out addresses, names) are judged by labelers that look at format,
word lists and context, vote for, against or not at all, and are wrong at
times.  Expectation-maximisation over the votes of the whole corpus estimates
how reliable each labeler is and how likely each candidate is personal data.
These likelihoods train the classifier that decides on the spans.

Only counts of equal votes and features leave the tasks: a small table of
fixed size, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.shingles import text_slices
from basketflow.llm.storage import Workspace

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("secret", "identity", "account", "address", "name")
ACCEPT = 0.5

# The optional tails let one search pass over a run of characters that has no match.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATES = {
    "secret": re.compile(r"(?<![\w-])[A-Za-z0-9_-]{16,}(?![\w-])"),
    "identity": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "address": re.compile(r"(?<!\w)[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?: ?(?:[\[(]dot[\])]|\.) ?\w{2,20}){1,4}", re.I),
}
_NAME = re.compile(r"(?<!\w)(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|[Nn]ame is|[Nn]ame:)\.? ((?:[A-Z][\w'-]+ ){0,2}[A-Z][\w'-]+)")

# Words before a span that speak for and against personal data.
CUES = frozenset(
    "account address apikey auth bearer call card contact credential email iban key login mail mobile name passport "
    "password passwd phone pin secret signed ssn tel token user username".split()
)
COUNTER_CUES = frozenset("chapter commit figure isbn issn license page section sha version volume".split())
GIVEN_NAMES = frozenset(
    "alice anna carlos charles daniel david elena emily emma hans james jean john jose julia karl laura linda luis "
    "maria marie mary michael nina patricia paul peter pierre robert sarah sophie thomas william".split()
)
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the matches of the fixed patterns, by start and then kind."""
    out = []
    if "@" in text:
        out += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    for m in _IP.finditer(text):
        if m[1] and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(start, end, BASE_KINDS[kind]) for start, kind, end in sorted(out)]


def _iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _format_vote(kind: str, span: str) -> int:
    if kind == "secret":
        classes = sum(bool(re.search(p, span)) for p in ("[a-z]", "[A-Z]", "[0-9]"))
        return 1 if classes > 1 and len(set(span)) > 9 else -1
    if kind == "identity":
        return -1 if span.startswith(("000", "666", "9")) or "-00-" in span or span.endswith("0000") else 1
    if kind == "account":
        return 1 if _iban(span) else -1
    if kind == "card":
        return 1 if _luhn(_digits(span)) else -1
    return 0


def _votes(text: str, start: int, end: int, kind: str) -> tuple[int, ...]:
    """Of the labelers for format, context, word lists, surroundings and variety."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    words = re.findall(r"[a-z]+", before.lower())[-4:]
    cue = int(not CUES.isdisjoint(words)) - int(not COUNTER_CUES.isdisjoint(words))
    first = re.match(r"\w*", span)[0].lower()
    known = int(span.startswith(KEY_PREFIXES) or first in GIVEN_NAMES or bool(re.search(r"@\w*mail", span)))
    assigned = int(bool(re.search(r"[=:]\s*[\"']?$", before)))
    numbers = sum(c.isdigit() for c in span)
    variety = 1 if numbers * 5 >= len(span) else -1 if kind == "secret" and not numbers else 0
    return _format_vote(kind, span), cue, known, assigned, variety


def _features(text: str, start: int, end: int, kind: str, votes: tuple[int, ...]) -> int:
    """The classifier's view of a span as one number: kind, length, digits, case, context."""
    span = text[start:end]
    numbers = sum(c.isdigit() for c in span) * 4 // len(span)
    length = min(len(span).bit_length(), 7)
    mixed = span != span.lower()
    kinds = (*BASE_KINDS, *LEARNED_KINDS)
    code = kinds.index(kind)
    for value, size in ((length, 8), (numbers, 5), (int(mixed), 2), (votes[0] + 1, 3), (votes[1] + 1, 3), (votes[3], 2)):
        code = code * size + value
    return code


def _unpack(code: int) -> list[int]:
    values = []
    for size in (2, 3, 3, 2, 5, 8):
        code, value = divmod(code, size)
        values.append(value)
    return [code, *values[::-1]]


def _pack(votes: tuple[int, ...]) -> int:
    code = 0
    for v in votes:
        code = code * 3 + v + 1
    return code


def _joined(spans: list[tuple[int, int, str]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans in order of their start cover."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end, _ in spans:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _scan(text: str) -> tuple[list[dict], list[dict]]:
    """The fixed spans of a text, and candidates (these among them) with votes and features."""
    fixed = fixed_spans(text)
    spans = list(fixed)
    starts, ends = _joined(fixed)
    found = [(m.start(), m.end(), kind) for kind, p in _CANDIDATES.items() for m in p.finditer(text)]
    found += [(*m.span(1), "name") for m in _NAME.finditer(text)]
    last = 0
    for start, end, kind in sorted(found):
        before = bisect_left(starts, end)  # fixed spans that start before this one ends
        if start >= last and (not before or ends[before - 1] <= start):
            spans.append((start, end, kind))
            last = end
    candidates = []
    for start, end, kind in spans:
        votes = _votes(text, start, end, kind)
        candidates.append({
            "kind": kind, "start": start, "end": end,
            "votes": _pack(votes), "features": _features(text, start, end, kind, votes),
        })
    return [{"kind": k, "start": a, "end": b} for a, b, k in fixed], candidates


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Likelihood that the spans of each row of votes (-1, 0, 1) are personal data.

    Expectation-maximisation for labelers that err independently.  It starts
    from the majority of the votes, which also says which class is which.
    """
    p = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(steps):
        odds = np.full(len(p), np.log((counts @ p + 1) / (counts @ (1 - p) + 1)))
        for labeler in votes.T:
            for v in (-1, 0, 1):
                at = labeler == v
                yes = (counts[at] @ p[at] + 1) / (counts @ p + 3)
                no = (counts[at] @ (1 - p[at]) + 1) / (counts @ (1 - p) + 3)
                odds[at] += np.log(yes / no)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def train_classifier(codes: list[int], likelihood: np.ndarray, counts: np.ndarray, steps: int = 500) -> dict[int, float]:
    """Logistic regression on one-hot span features; returns the probability for each feature code."""
    values = np.array([_unpack(c) for c in codes]).reshape(len(codes), -1)
    x = np.hstack([values[:, [j]] == np.unique(values[:, j]) for j in range(values.shape[1])]).astype(float)
    w, weight = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 2.0 * (x.T @ (weight * (p - likelihood)) + 1e-4 * w)
    return dict(zip(codes, (1 / (1 + np.exp(-x @ w))).tolist()))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``fixed`` and ``spans``: arrays of (kind, start, end) in code points, end exclusive.

    ``fixed`` has the matches of the fixed patterns, ``spans`` these and the
    learned ones, both by start and then kind.  Null and empty texts have
    none.  Repeated rows are searched alike.  Other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = [_scan(t) if t else ([], []) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([r[0] for r in rows], _SPANS), pa.array([r[1] for r in rows], _VOTED)],
                names=["id", "fixed", "candidates"],
            )

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    span = "kind: string, start: int, end: int"
    schema = f"id {kind}, fixed array<struct<{span}>>, candidates array<struct<{span}, votes: int, features: int>>"
    found = Workspace(documents.sparkSession).store(rows.mapInArrow(scan, schema), "candidates")

    patterns = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count()
    patterns = sorted(tuple(r) for r in patterns.collect())
    accepted: list[int] = []
    if patterns:
        votes = np.array([[v // 3**k % 3 - 1 for k in range(5)] for v, _, _ in patterns])
        counts = np.array([n for _, _, n in patterns], float)
        likelihood = estimate_reliability(votes, counts)
        codes = sorted({f for _, f, _ in patterns})
        at = np.searchsorted(codes, [f for _, f, _ in patterns])
        per_code = np.bincount(at, counts)
        scores = train_classifier(codes, np.bincount(at, counts * likelihood) / per_code, per_code)
        accepted = [code for code, p in scores.items() if p >= ACCEPT]

    learned = F.filter("candidates", lambda c: c["kind"].isin(*LEARNED_KINDS) & c["features"].isin(accepted))
    added = F.transform(learned, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select(F.col("id").alias(id_col), "fixed", _in_order(F.concat("fixed", added)).alias("spans"))


def _in_order(spans: Column) -> Column:
    order = F.array(*[F.lit(k) for k in (*BASE_KINDS, *LEARNED_KINDS)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("k"), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda s: s["span"])


_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_SPANS = pa.list_(pa.struct(_FIELDS))
_VOTED = pa.list_(pa.struct([*_FIELDS, ("votes", pa.int32()), ("features", pa.int32())]))
