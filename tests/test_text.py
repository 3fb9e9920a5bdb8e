"""Text rules checked against plain-Python versions of the same rules."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from roastery.operators import documents as docs
from roastery.plans import assistant


# Made-up questions for the test; the personal data in them is invented.
SAMPLES = [
    "Mail me at jo.doe+x@example.org please",
    "My SSN is 123-45-6789, thanks",
    "Card 4111 1111 1111 1111 was charged",
    "Card 4111-1111-1111-1111 and 41111111111111112 (too long)",
    "Call +1 (555) 123-4567 or 555-0192 or 555.123.4567",
    "Router 10.0.0.1 and 192.168.100.254 lost link",
    "Order 12345678 is not a phone; 1234-5678 is",
    "Nothing to hide here",
    "x1234-5678y",
]


def py_tokens(s: str) -> list[str]:
    return re.findall(r"[^\W_]+", s.lower())


def test_route_matches_python(spark, sf_dir):
    qs = {r.span_id: r.question for r in assistant._questions(spark, sf_dir).collect()}
    sources = [(r.source_name, set(py_tokens(r.description))) for r in spark.read.parquet(f"{sf_dir}/agent_sources.parquet").collect()]
    got = {r.span_id: (r.source_name, r.score) for r in assistant.route_questions(spark, sf_dir).collect()}
    for k, q in qs.items():
        toks = set(py_tokens(q))
        best = min(((-len(toks & d), name) for name, d in sources))
        score = -best[0]
        want = (best[1] if score >= 2 else "web_search", score)
        assert got[k] == want, q


def test_retrieve_matches_python(spark, sf_dir):
    raw = docs.raw_reports(
        docs.first_versions(assistant.Tables(spark, sf_dir).fault_report_files.where(docs.name_matches("path")))
    ).where(F.col("raw_text").isNotNull())
    texts = {r.source_file: py_tokens(r.raw_text) for r in raw.collect()}
    n = len(texts)
    dfreq = {}
    for toks in texts.values():
        for t in set(toks):
            dfreq[t] = dfreq.get(t, 0) + 1
    qs = {r.span_id: r.question for r in assistant._questions(spark, sf_dir).collect()}
    got = {}
    for r in assistant.retrieve_documents(spark, sf_dir).collect():
        got.setdefault(r.span_id, []).append((r.rank, r.source_file, r.score))
    checked = 0
    for k, q in sorted(qs.items())[:150]:
        qt = set(py_tokens(q))
        scores = []
        for f, toks in texts.items():
            s = sum(toks.count(t) * math.log(n / dfreq[t]) for t in qt if t in dfreq)
            if s > 0:
                scores.append((-s, f))
        scores.sort()
        want = [(i + 1, f, -s) for i, (s, f) in enumerate(scores[:5])]
        have = sorted(got.get(k, []))
        assert [(a, b) for a, b, _ in have] == [(a, b) for a, b, _ in want], q
        assert [c for _, _, c in have] == pytest.approx([c for _, _, c in want])
        checked += 1
    assert checked > 0


FAULT_RE = re.compile(r"(?<![^\W_])[A-Z]-\d{2}(?![^\W_])")
PART_RE = re.compile(r"[A-Z]{3}-[A-Za-z0-9]+-[A-Z]+-\d{3}")


def test_grounding_check_matches_python(spark, sf_dir):
    t = assistant.Tables(spark, sf_dir)
    codes = {(r.fault_code or "").strip().upper() for r in t.fault_events.select("fault_code").collect()}
    parts = {r.part_id for r in t.order_requests.select("part_id").collect()}
    want = set()
    for r in t.trace_spans.where("parent_id IS NULL").dropDuplicates(["span_id"]).collect():
        if r.output is None:
            continue
        for c in set(FAULT_RE.findall(r.output)) - codes:
            want.add((r.span_id, c, "fault_code"))
        for p in set(PART_RE.findall(r.output)) - parts:
            want.add((r.span_id, p, "part_id"))
    got = {(r.span_id, r.token, r.kind) for r in assistant.grounding_check(spark, sf_dir).collect()}
    assert got == want
