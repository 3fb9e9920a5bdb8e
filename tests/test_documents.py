"""Document parsing and field extraction on made-up report files, and the report questions
checked against a plain-Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from roastery.operators import documents as docs
from roastery.plans import documents as plans

T0 = dt.datetime(2026, 1, 1, 8, 0, 0)

# Made-up report files for the tests: an HTML page, a label-lines report with odd label
# spelling, a prose-only file, unreadable bytes, and a file outside the name rule.
HTML = (
    b"  <HTML><head><title>Fault report RPT-1</title><script>var x='</p>';</script>"
    b"<style>p{color:red}</style></head><body><h1>Service   visit</h1><p>Machine ID: EM-0000001</p>"
    b"<p></p><p>Fault  Code : P-14</p><table><tr><th>Part</th><td>VER-X4-BURR-024</td></tr></table>"
    b"<p>Done <b>quickly</b>.</p></body></html>"
)
LINES = b"FAULT REPORT RPT-2\r\nmachine id:  EM-0000002 \nMACHINE MODEL : Verano X4\n\nIssue Description:\nReport Date: 07/03/2024\n"
PROSE = b"Noise from the grinder increased over the shift."
BAD = b"\xff\xfe\x00bad"


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def listing(spark):
    return files(
        spark,
        [
            ("/landing/a/rpt_1.pdf", T0, len(HTML), bytearray(HTML)),
            ("/landing/a/rpt_2.pdf", T0, len(LINES), bytearray(LINES)),
            ("/landing/b/rpt_3.pdf", T0, len(PROSE), bytearray(PROSE)),
            ("/landing/b/rpt_4.pdf", T0, len(BAD), bytearray(BAD)),
            ("/landing/b/rpt_5.PDF", T0, len(PROSE), bytearray(PROSE)),
        ],
    )


def test_layout_elements(spark):
    out = docs.layout_elements(listing(spark).where(docs.name_matches("path")))
    got = {}
    for r in out.orderBy("source_file", "element_index").collect():
        got.setdefault(r.source_file, []).append((r.element_index, r.element_type, r.content))
    assert got["rpt_1.pdf"] == [
        (0, "title", "Fault report RPT-1"),
        (1, "heading", "Service visit"),
        (2, "paragraph", "Machine ID: EM-0000001"),
        (3, "paragraph", "Fault Code : P-14"),
        (4, "table_cell", "Part"),
        (5, "table_cell", "VER-X4-BURR-024"),
        (6, "paragraph", "Done quickly."),
    ]
    assert [c for _, _, c in got["rpt_2.pdf"]] == [
        "FAULT REPORT RPT-2", "machine id:  EM-0000002", "MACHINE MODEL : Verano X4", "Issue Description:",
        "Report Date: 07/03/2024",
    ]
    assert got["rpt_3.pdf"] == [(0, "paragraph", "Noise from the grinder increased over the shift.")]
    assert got["rpt_4.pdf"] == [(0, "error", None)]
    assert "rpt_5.PDF" not in got


def test_raw_text_and_fields(spark):
    raw = docs.raw_reports(listing(spark).where(docs.name_matches("path")))
    fields = {r.source_file: r for r in docs.extract_fields(raw).collect()}
    texts = {r.source_file: r for r in raw.collect()}
    assert texts["rpt_4.pdf"].raw_text is None and texts["rpt_4.pdf"].parse_error
    assert fields["rpt_1.pdf"].machine_id == "EM-0000001"
    assert fields["rpt_1.pdf"].fault_code == "P-14"
    assert fields["rpt_2.pdf"].machine_id == "EM-0000002"
    assert fields["rpt_2.pdf"].machine_model == "Verano X4"
    assert fields["rpt_2.pdf"].issue_description is None
    assert fields["rpt_2.pdf"].report_date == "07/03/2024"
    assert fields["rpt_3.pdf"].machine_id is None
    assert all(getattr(fields["rpt_4.pdf"], f) is None for f in docs.REPORT_FIELDS)


def test_first_and_latest_versions(spark):
    later = T0 + dt.timedelta(days=3)
    df = files(
        spark,
        [
            ("/l/r.pdf", later, 10, bytearray(b"Machine ID: NEW")),
            ("/l/r.pdf", T0, 10, bytearray(b"Machine ID: OLD")),
        ],
    )
    first = docs.extract_fields(docs.raw_reports(docs.first_versions(df))).first()
    latest = docs.extract_fields(docs.raw_reports(docs.first_versions(df, latest=True))).first()
    assert (first.machine_id, latest.machine_id) == ("OLD", "NEW")


def _python_fields(text: str) -> dict:
    out = {}
    for name, label in docs.REPORT_FIELDS.items():
        pat = re.compile(r"^[ \t]*" + r"\s+".join(label.split()) + r"[ \t]*:[ \t]*([^\r\n]*)$", re.I | re.M)
        m = pat.search(text)
        v = m.group(1).strip() if m else ""
        out[name] = v or None
    return out


def test_structured_reports_match_python_reading(spark, sf_dir):
    raw = docs.raw_reports(
        docs.first_versions(plans._files(spark, sf_dir).where(docs.name_matches("path")))
    ).collect()
    got = {r.source_file: r for r in plans.structured_reports(spark, sf_dir).collect()}
    assert len(got) == len(raw)
    for r in raw:
        want = _python_fields(r.raw_text) if r.raw_text is not None else dict.fromkeys(docs.REPORT_FIELDS)
        assert {f: getattr(got[r.source_file], f) for f in docs.REPORT_FIELDS} == want, r.source_file


def test_latest_report_and_recurring(spark, sf_dir):
    reports = plans.structured_reports(spark, sf_dir).withColumn("report_day", F.lit(None))
    rows = [r.asDict() for r in docs.with_report_day(plans.structured_reports(spark, sf_dir)).collect()]
    best = {}
    for r in rows:
        if r["machine_id"] is None:
            continue
        key = (r["report_day"] is not None, r["report_day"] or dt.date.min, r["source_file"])
        if r["machine_id"] not in best or key > best[r["machine_id"]][0]:
            best[r["machine_id"]] = (key, r["source_file"])
    got = {r.machine_id: r.source_file for r in plans.latest_report(spark, sf_dir).collect()}
    assert got == {m: f for m, (_, f) in best.items()}
    pairs = {}
    for r in rows:
        if r["machine_id"] and r["fault_code"]:
            pairs.setdefault((r["machine_id"], r["fault_code"]), set()).add(r["source_file"])
    want = {k: len(v) for k, v in pairs.items() if len(v) >= 2}
    got = {(r.machine_id, r.fault_code): r.report_count for r in plans.recurring_reports(spark, sf_dir).collect()}
    assert got == want
    assert reports.count() == len(rows)


def test_reports_by_date_order(spark, sf_dir):
    rows = plans.reports_by_date(spark, sf_dir).collect()
    keys = [(r.report_day is None, -(r.report_day.toordinal() if r.report_day else 0), r.source_file) for r in rows]
    assert keys == sorted(keys)


def test_incremental_equals_first_versions(spark, sf_dir):
    inc = {r.source_file: r for r in plans.fault_report_incremental(spark, sf_dir).collect()}
    batch = {r.source_file: r for r in plans.structured_reports(spark, sf_dir).collect()}
    assert set(inc) == set(batch)
    for k, r in batch.items():
        assert all(getattr(inc[k], f) == getattr(r, f) for f in docs.REPORT_FIELDS)


def test_full_refresh_takes_current_versions(spark, sf_dir):
    full = {r.source_file: r for r in plans.fault_report_full_refresh(spark, sf_dir).collect()}
    latest = docs.extract_fields(docs.raw_reports(plans.current_report_files(spark, sf_dir)))
    want = {r.source_file: r for r in latest.collect()}
    assert set(full) == set(want)
    for k, r in want.items():
        assert all(getattr(full[k], f) == getattr(r, f) for f in docs.REPORT_FIELDS)


def test_supplied_decoder_reads_other_encodings(spark):
    # Made-up file in Latin-1, which is not valid UTF-8, and a decoder supplied for it.
    latin = "Machine ID: EM-0000009\nLocation: Zürich".encode("latin-1")
    df = files(spark, [("/l/x.pdf", T0, len(latin), bytearray(latin)), ("/l/y.pdf", T0, 3, bytearray(BAD))])
    plain = {r.source_file: r.element_type for r in docs.layout_elements(df).collect()}
    assert plain == {"x.pdf": "error", "y.pdf": "error"}

    def decoder(b: bytes):
        return None if b.startswith(b"\xff") else b.decode("latin-1")

    out = docs.extract_fields(docs.raw_reports(df, decoder=decoder)).collect()
    got = {r.source_file: (r.machine_id, r.location_name) for r in out}
    assert got == {"x.pdf": ("EM-0000009", "Zürich"), "y.pdf": (None, None)}
