import pytest

from reelhouse.operators import facets, franchise, insights, quality, rankings
from reelhouse.plans import catalogue as C

from tests.duck_compare import assert_same, duck

CASES = [
    ("catalog_listing", rankings.CATALOG_LISTING_SQL),
    ("top_popular", rankings.TOP_POPULAR_SQL),
    ("character_roster", rankings.CHARACTER_ROSTER_SQL),
    ("top_titles_by_tag", rankings.TOP_TITLES_BY_TAG_SQL),
    ("top_episodes", rankings.TOP_EPISODES_SQL),
    ("top_studios", rankings.TOP_STUDIOS_SQL),
    ("title_lookup", rankings.TITLE_LOOKUP_SQL),
    ("facet_filter", facets.FACET_FILTER_SQL),
    ("facet_options", facets.FACET_OPTIONS_SQL),
    ("facet_value_counts", facets.FACET_VALUE_COUNTS_SQL),
    ("faceted_browse", facets.FACETED_BROWSE_SQL),
    ("episode_timeline", insights.EPISODE_TIMELINE_SQL),
    ("completion_rate", insights.COMPLETION_RATE_SQL),
    ("title_scorecard", insights.TITLE_SCORECARD_SQL),
    ("engagement_breakdown", insights.ENGAGEMENT_BREAKDOWN_SQL),
    ("filler_breakdown", insights.FILLER_BREAKDOWN_SQL),
    ("score_histogram", insights.SCORE_HISTOGRAM_SQL),
    ("display_fields", insights.DISPLAY_FIELDS_SQL),
    ("yearly_genre_summary", insights.YEARLY_GENRE_SUMMARY_SQL),
    ("orphan_children_report", insights.ORPHAN_CHILDREN_REPORT_SQL),
    ("episode_key_conflicts", insights.EPISODE_KEY_CONFLICTS_SQL),
    ("studio_yearly_output", insights.STUDIO_YEARLY_OUTPUT_SQL),
    ("audience_score_distribution", insights.AUDIENCE_SCORE_DISTRIBUTION_SQL),
    ("genre_popularity", insights.GENRE_POPULARITY_SQL),
    ("episode_score_trend", insights.EPISODE_SCORE_TREND_SQL),
    ("character_reach", franchise.CHARACTER_REACH_SQL),
    ("quality_report", quality.QUALITY_REPORT_SQL),
    ("title_detail_report", C.TITLE_DETAIL_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(C, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(C, name)(spark, odd), duck(odd), sql)
