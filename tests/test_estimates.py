"""Test that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

from tests.helpers import run_sql, collect_tuples
from touchline.queries.lineups import estimate_distinct_players
from touchline.queries.players import approx_rating_quantiles
from touchline.queries.sql_views import ALL_IDS


def test_distinct_player_estimates_are_within_five_percent(spark, data_dir):
    counts_sql = f"""
        SELECT league_id, season, count(DISTINCT player_id)
        FROM (SELECT league_id, season, unnest({ALL_IDS}) AS player_id FROM raw_matches)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY league_id, ROLLUP (season)
    """
    exact = {row[:2]: row[2] for row in collect_tuples(run_sql(data_dir, counts_sql))}
    estimates = collect_tuples(estimate_distinct_players(spark, data_dir))

    assert len(estimates) == len(exact)
    for league, season, estimate in estimates:
        assert abs(estimate - exact[league, season]) <= max(
            2, 0.05 * exact[league, season]
        )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    scores_sql = """
        SELECT year(date::TIMESTAMP), attribute, list(score ORDER BY score)
        FROM raw_player_attributes
        UNPIVOT (score FOR attribute IN (potential, sprint_speed, shot_power)) GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in collect_tuples(run_sql(data_dir, scores_sql))}
    estimates = collect_tuples(approx_rating_quantiles(spark, data_dir))

    assert len(estimates) == len(exact)
    for year, attribute, value_count, *quantiles in estimates:
        values = exact[year, attribute]
        assert value_count == len(values)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.01) * len(values)
            assert bisect_right(values, estimate) >= (probability - 0.01) * len(values)
