"""Fault-report documents: bytes to layout elements, text, and named fields.

Everything is built from Spark string and array functions, so parsing runs inside
the JVM on the executors, one file per row, without a Python round trip.

* :func:`layout_elements` turns file bytes into ordered elements (title, heading,
  paragraph, table cell); HTML pages are read by tag, other text line by line.
* :func:`elements_to_text` joins the element contents into the raw report text.
* :func:`extract_fields` pulls ``Label: value`` fields out of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.dates import parse_report_date

#: The structured report fields and the label each one is read from.
REPORT_FIELDS = {
    "machine_id": "Machine ID",
    "machine_model": "Machine Model",
    "fault_code": "Fault Code",
    "issue_description": "Issue Description",
    "location_name": "Location",
    "contact_name": "Contact Name",
    "report_date": "Report Date",
}

#: HTML tags read as elements, and the element type each one gives.
ELEMENT_TAGS = {
    "title": "title",
    "h1": "heading", "h2": "heading", "h3": "heading", "h4": "heading", "h5": "heading", "h6": "heading",
    "p": "paragraph",
    "td": "table_cell", "th": "table_cell",
}

_TAG_ALT = "title|h[1-6]|p|td|th"
_ELEMENT_RE = rf"(?is)<({_TAG_ALT})\b[^>]*>(.*?)</(?:{_TAG_ALT})\s*>"
_DROP_RE = r"(?is)<(script|style)\b[^>]*>.*?</(script|style)\s*>"


def stripped(text: Column) -> Column:
    """Without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def file_name(path="path") -> Column:
    """Last component of a file path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"([^/]*)$", 1)


def name_matches(path="path", suffix: str = ".pdf") -> Column:
    """True when the file name ends in ``suffix`` (case-sensitive)."""
    return file_name(path).endswith(suffix)


def _clean(text: Column) -> Column:
    """Tags removed, white-space runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", ""), r"\s+", " "))


def _html_elements(text: Column) -> Column:
    body = F.regexp_replace(text, _DROP_RE, " ")
    tags = F.regexp_extract_all(body, F.lit(_ELEMENT_RE), 1)
    inner = F.regexp_extract_all(body, F.lit(_ELEMENT_RE), 2)
    type_map = F.create_map(*[x for k, v in ELEMENT_TAGS.items() for x in (F.lit(k), F.lit(v))])
    pairs = F.arrays_zip(tags.alias("tag"), inner.alias("inner"))
    els = F.transform(
        pairs,
        lambda e: F.struct(
            F.element_at(type_map, F.lower(e["tag"])).alias("element_type"),
            _clean(e["inner"]).alias("content"),
        ),
    )
    return F.filter(els, lambda e: e["content"] != "")


def _line_elements(text: Column) -> Column:
    lines = F.transform(F.split(text, r"\r?\n|\r"), stripped)
    kept = F.filter(lines, lambda s: s != "")
    return F.transform(kept, lambda s: F.struct(F.lit("paragraph").alias("element_type"), s.alias("content")))


def element_array(content="content") -> Column:
    """Ordered elements of file bytes as array<struct<element_type, content>>.

    Null for bytes that are not valid UTF-8 (the caller records a parse error).
    """
    raw = F.col(content) if isinstance(content, str) else content
    text = raw.cast("string")
    valid = F.is_valid_utf8(text)
    is_html = text.rlike(r"(?i)^\s*<html")
    return F.when(valid, F.when(is_html, _html_elements(text)).otherwise(_line_elements(text)))


def decode_with(files: DataFrame, decoder: Callable[[bytes], str | None]) -> DataFrame:
    """Pass files whose bytes are not UTF-8 text through a caller-supplied codec.

    ``decoder`` turns one file's bytes into text (for example a PDF text extractor) or
    returns None. It runs as a pandas UDF, in Arrow batches on the executors, and only on
    the files that need it; text files never leave the JVM. A decoder error or None
    leaves the file unreadable, which the parser records as an error.
    """

    def one(b):
        if b is None:
            return None
        try:
            text = decoder(bytes(b))
        except Exception:
            return None
        return None if text is None else text.encode("utf-8")

    @F.pandas_udf("binary")
    def decode(contents: pd.Series) -> pd.Series:
        return contents.map(one)

    valid = F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(False))
    return files.where(valid).unionByName(files.where(~valid).withColumn("content", decode("content")))


def layout_elements(files: DataFrame, decoder: Callable[[bytes], str | None] | None = None) -> DataFrame:
    """One row per element: source_file, element_index (from 0), element_type, content.

    Invalid UTF-8 (after the optional ``decoder``) gives one row with type 'error' and
    null content; files without elements give no rows.
    """
    if decoder is not None:
        files = decode_with(files, decoder)
    err = F.array(F.struct(F.lit("error").alias("element_type"), F.lit(None).cast("string").alias("content")))
    els = F.coalesce(element_array("content"), err)
    return files.select(file_name("path").alias("source_file"), F.posexplode(els).alias("element_index", "e")).select(
        "source_file",
        F.col("element_index").cast("int"),
        F.col("e.element_type").alias("element_type"),
        F.col("e.content").alias("content"),
    )


def elements_to_text(elements: Column) -> Column:
    """Element contents joined by newlines, nulls skipped; null stays null."""
    return F.array_join(F.transform(elements, lambda e: e["content"]), "\n")


def raw_reports(
    files: DataFrame, ingested_at: Column | None = None, decoder: Callable[[bytes], str | None] | None = None
) -> DataFrame:
    """Raw report rows: source_file, raw_text (null when unreadable), ingested_at, parse_error."""
    if decoder is not None:
        files = decode_with(files, decoder)
    els = element_array("content")
    return files.select(
        file_name("path").alias("source_file"),
        elements_to_text(els).alias("raw_text"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
        F.when(els.isNull(), F.lit("invalid UTF-8")).alias("parse_error"),
        "path",
        "modification_time",
    )


def label_value(text: Column, label: str) -> Column:
    """Value of the first 'Label: value' line (label case-insensitive, spaces allowed before
    the colon); trimmed, null when absent or empty."""
    words = re.escape(label).replace(r"\ ", " ")
    pattern = rf"(?im)^[ \t]*{words}[ \t]*:[ \t]*([^\r\n]*)$"
    got = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(pattern), F.nullif(stripped(got), F.lit("")))


def extract_fields(
    raw: DataFrame, fields: dict[str, str] = REPORT_FIELDS, text_col: str = "raw_text", keep: Sequence[str] = ()
) -> DataFrame:
    """Structured reports: one column per named field, then extracted_at = ingested_at and the ``keep`` columns."""
    t = F.col(text_col)
    return raw.select(
        "source_file",
        *[label_value(t, label).alias(name) for name, label in fields.items()],
        F.col("ingested_at").alias("extracted_at"),
        *keep,
    )


def first_versions(files: DataFrame, key: str = "path", order: str = "modification_time", latest: bool = False) -> DataFrame:
    """One row per ``key``: its earliest version (or latest when ``latest``)."""
    pick = F.max_by if latest else F.min_by
    cols = [c for c in files.columns if c != key]
    return files.groupBy(key).agg(pick(F.struct(*cols), F.col(order)).alias("_v")).select(key, "_v.*")


def with_report_day(reports: DataFrame) -> DataFrame:
    return reports.withColumn("report_day", parse_report_date("report_date"))


def reports_by_date(reports: DataFrame) -> DataFrame:
    """Reports newest first by parsed report date (nulls last), then source_file."""
    return with_report_day(reports).orderBy(F.col("report_day").desc_nulls_last(), F.col("source_file").asc())


def latest_report(reports: DataFrame) -> DataFrame:
    """The newest report per machine_id (null report days rank lowest; ties to the greater
    file name). One aggregation per machine: max_by over (day, file)."""
    r = with_report_day(reports).where(F.col("machine_id").isNotNull())
    cols = [c for c in r.columns if c != "machine_id"]
    order = F.struct(F.col("report_day").isNotNull().alias("has_day"), F.col("report_day").alias("d"), F.col("source_file").alias("f"))
    return r.groupBy("machine_id").agg(F.max_by(F.struct(*cols), order).alias("_r")).select(
        "_r.source_file", "machine_id", *[f"_r.{c}" for c in cols if c != "source_file"]
    )


def recurring_reports(reports: DataFrame, min_count: int = 2) -> DataFrame:
    """(machine_id, fault_code) pairs found in at least ``min_count`` distinct files."""
    r = reports.where(F.col("machine_id").isNotNull() & F.col("fault_code").isNotNull())
    return (
        r.groupBy("machine_id", "fault_code")
        .agg(F.count_distinct("source_file").alias("report_count"))
        .where(F.col("report_count") >= min_count)
    )


def extraction_diff(a: DataFrame, b: DataFrame, fields: Sequence[str] = tuple(REPORT_FIELDS), key: str = "source_file") -> DataFrame:
    """Field-by-field differences between two extractions of the same files.

    A full outer join on the key, then one row per differing field (null-safe, exact).
    """
    left = a.select(key, *[F.col(f).alias(f"a_{f}") for f in fields])
    right = b.select(key, *[F.col(f).alias(f"b_{f}") for f in fields])
    j = left.join(right, key, "full")
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"a_{f}").alias("value_a"), F.col(f"b_{f}").alias("value_b"))
            for f in fields
        ]
    )
    return (
        j.select(key, F.explode(pairs).alias("d"))
        .select(key, "d.field", "d.value_a", "d.value_b")
        .where(~F.col("value_a").eqNullSafe(F.col("value_b")))
    )

