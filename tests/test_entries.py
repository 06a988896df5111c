"""Contest-entry and feed-health jobs against their SQL statements."""

import os

import pytest

from slatewise.plans import entries, entries_sql, feeds
from tests.compare import assert_same, duck

CASES = [
    (entries, "lineup_exposure", entries_sql.LINEUP_EXPOSURE_SQL),
    (entries, "entry_scores", entries_sql.ENTRY_SCORES_SQL),
    (entries, "entrant_money_line_hits", entries_sql.ENTRANT_MONEY_LINE_HITS_SQL),
    (entries, "field_ownership", entries_sql.FIELD_OWNERSHIP_SQL),
    (entries, "entrant_share_topk", entries_sql.ENTRANT_SHARE_TOPK_SQL),
    (entries, "exposure_report", entries_sql.EXPOSURE_REPORT_SQL),
    (entries, "lineup_validity_audit", entries_sql.LINEUP_VALIDITY_AUDIT_SQL),
    (feeds, "feed_column_profile", entries_sql.FEED_COLUMN_PROFILE_SQL),
    (feeds, "missing_feed_dates", entries_sql.MISSING_FEED_DATES_SQL),
    (feeds, "feed_rejects", entries_sql.FEED_REJECTS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, module, name, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(module, name)(spark, base), duck(base), sql)
