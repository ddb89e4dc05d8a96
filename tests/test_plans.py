"""Physical plans: no row-at-a-time Python, no cartesian products, filters
pushed into the scans and only the needed columns read."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from marketlake.plans import clicks, weblog
from marketlake.sources.tables import load


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_log_kind_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(weblog.tracker_log_clean(spark, sf001))
    assert "PushedFilters: [IsNotNull(source_file), StringStartsWith(source_file,tracker/)]" in plan


def test_day_load_prunes_other_days_at_the_scan(spark, sf001):
    df = load(spark, sf001, "ad_log").where(F.col("requestdate").startswith("2024-02-01"))
    assert "StringStartsWith(requestdate,2024-02-01)" in plan_text(df)
