"""Fixed patterns against plain regular expressions (all texts and numbers are made up for the tests)."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from basketflow.llm.personal_data import _scan, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _plain(text: str) -> list[tuple[int, int, str]]:
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and _luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(out)]


def test_fixed_patterns_match_plain_expressions(spark):
    rng = random.Random(6)
    pieces = ["ann@mail.example", "a@b", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+49 (30) 901820-44", "+1", "word", "é", "\U0001f600", "2024-01-02", " ", "\n", ".", "7", "-", "@"]
    rows = [(i, "".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(0, 25)))) for i in range(400)]
    rows += [(900, None), (901, ""), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit(1), "spans": F.lit("x")})
    found = sorted((r["doc_id"], [(s["start"], s["end"], s["kind"]) for s in r["fixed"]]) for r in find_personal_data(docs).collect())
    assert found == sorted((i, _plain(text or "")) for i, text in rows)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_long_texts_full_of_hashes_take_seconds():
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("0123456789abcdefABCDEF", k=40)) for _ in range(60_000))
    started = time.perf_counter()
    _, candidates = _scan(text)
    assert len(candidates) > 50_000
    assert time.perf_counter() - started < 30
