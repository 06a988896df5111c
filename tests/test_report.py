"""Page parsers and the daily report against their SQL statements."""

import os

import pytest

from slatewise.plans import report, report_sql
from tests.compare import assert_same, duck

CASES = [
    ("vendor_page_projections", report_sql.VENDOR_PAGE_PROJECTIONS_SQL),
    ("vendor_page_slates", report_sql.VENDOR_PAGE_SLATES_SQL),
    ("site_results", report_sql.SITE_RESULTS_SQL),
    ("source_projection_rows", report_sql.SOURCE_PROJECTION_ROWS_SQL),
    ("source_projection_wide", report_sql.SOURCE_PROJECTION_WIDE_SQL),
    ("vendor_line_projections", report_sql.VENDOR_LINE_PROJECTIONS_SQL),
    ("source_comparison", report_sql.SOURCE_COMPARISON_SQL),
    ("projection_errors", report_sql.PROJECTION_ERRORS_SQL),
    ("source_scorecard", report_sql.SOURCE_SCORECARD_SQL),
    ("weighted_scorecard", report_sql.WEIGHTED_SCORECARD_SQL),
    ("best_value", report_sql.BEST_VALUE_SQL),
    ("worst_value", report_sql.WORST_VALUE_SQL),
    ("top_hits", report_sql.TOP_HITS_SQL),
    ("top_misses", report_sql.TOP_MISSES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(report, name)(spark, base), duck(base), sql)
