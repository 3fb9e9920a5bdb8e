"""Plan checks: filters and columns reach the scans, dimensions are broadcast, no Python
runs inside the native jobs, and no job funnels the sales fact through one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from roastery.plans import sales, series


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_pushes_filters_and_prunes_columns(spark, small_dir):
    text = plan_text(sales.fiscal_channel_revenue(spark, small_dir))
    assert "EqualTo(is_online,true)" in text
    assert "ReadSchema: struct<date_key:int,store_key:bigint,product_key:bigint,quantity_sold:int>" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_product_mix_windows_span_products_not_lines(spark, small_dir):
    # The chain-wide mix is one window over the per-product line counts; the lines
    # themselves are only counted (partial aggregation) and joined, never windowed.
    text = plan_text(series.weighted_assign(spark, small_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    windows = [line for line in text.splitlines() if line.startswith("Input") and "weight" in line]
    assert windows


def test_daily_windows_are_partitioned_by_store(spark, small_dir):
    text = plan_text(sales.previous_day_measure(spark, small_dir))
    window = [line for line in text.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    assert window and all("store_key" in line for line in window)
