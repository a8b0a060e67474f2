"""Test ratings against reference implementations and evaluate trained models on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, mode, when

from tests.helpers import assert_same_rows, create_dataframe, run_sql, collect_tuples
from tests.made_up import match
from touchline.models import clusters, elo
from touchline.models.imputation import impute_potential
from touchline.models.prediction import predict_results
from touchline.models.trend import with_trend_line
from touchline.queries import models
from touchline.queries.inputs import (
    build_curated_tables,
    read_raw_attributes,
    raw_matches,
)
from touchline.queries.sql_views import with_shared_views

RESULTS = ["Ganado", "Empate", "Perdido"]


def reference_elo_ratings(data_dir):
    matches_sql = with_shared_views("""
        SELECT league_id, team_id, opponent_id, (sign(goals - conceded) + 1) / 2 FROM scored_sides
        WHERE is_home AND league_id IS NOT NULL AND played_at IS NOT NULL
        ORDER BY played_at, match_id
    """)
    ratings = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    for league, home, away, outcome in collect_tuples(run_sql(data_dir, matches_sql)):
        home, away = (league, home), (league, away)
        delta = 20 * (outcome - 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400)))
        ratings[home] += delta
        ratings[away] -= delta
        match_counts.update([home, away])
    return [(*team, match_counts[team], ratings[team]) for team in ratings]


def test_elo_matches_sequential_reference(spark, data_dir):
    assert_same_rows(
        models.elo_ratings(spark, data_dir),
        reference_elo_ratings(data_dir),
        tolerance=0,
    )


def test_elo_is_unchanged_when_leagues_and_seasons_are_split(spark, awkward_dir):
    ratings_df = elo.elo_ratings(raw_matches(spark, awkward_dir), pool_limit=50)
    assert_same_rows(ratings_df, reference_elo_ratings(awkward_dir), tolerance=0)


def test_opponent_adjusted_strength_matches_exact_solution(spark, data_dir):
    sides = with_shared_views(
        "SELECT team_id, opponent_id, sign(goals - conceded) FROM scored_sides"
    )
    sides = collect_tuples(run_sql(data_dir, sides))
    team_index = {team: i for i, team in enumerate({side[0] for side in sides})}
    matrix = 2 * np.eye(len(team_index))
    rhs = np.ones(len(team_index))
    outcomes = defaultdict(list)
    for team, opponent, outcome in sides:
        matrix[team_index[team], team_index[team]] += 1
        matrix[team_index[team], team_index[opponent]] -= 1
        rhs[team_index[team]] += outcome / 2
        outcomes[team].append(outcome)
    solution = np.linalg.solve(matrix, rhs).tolist()

    expected = [
        (t, len(o), o.count(1), o.count(-1), solution[team_index[t]])
        for t, o in outcomes.items()
    ]
    assert_same_rows(
        models.compute_opponent_adjusted_strength(spark, data_dir),
        expected,
        tolerance=1e-5,
    )


@pytest.mark.parametrize(
    ("points", "line"),
    [
        ([(1.0, 3), (2.0, 5), (4.0, 9)], (2.0, 1.0, 1.0)),
        ([(0.1, 3), (0.7, 3)], (0.0, 3.0, None)),
        ([(0.1, 3), (0.1, 4), (0.1, 8)], (None, None, None)),
    ],
)
def test_trend_line(spark, points, line):
    fitted_df = with_trend_line(
        create_dataframe(spark, "x double, y long", points), "x", "y"
    )
    assert_same_rows(
        fitted_df.select("slope", "intercept", "correlation"), [line] * len(points)
    )


@pytest.fixture(scope="module")
def predictions(spark, sample_dir):
    return collect_tuples(models.predict_match_results(spark, sample_dir))


def test_predictions_beat_baseline_log_loss(predictions, sample_dir):
    sql_template = (
        "SELECT DISTINCT match_id, result FROM matches WHERE played_at {} '2015-07-01'"
    )
    training_rows, holdout_rows = (
        collect_tuples(run_sql(sample_dir, with_shared_views(sql_template.format(op))))
        for op in ("<", ">=")
    )
    assert_same_rows([row[:2] for row in predictions], holdout_rows)
    assert all(
        min(row[2:]) > 0 and math.isclose(sum(row[2:]), 1) for row in predictions
    )

    class_counts = Counter(result for _, result in training_rows)
    baseline_loss = -sum(
        math.log(class_counts[result] / len(training_rows))
        for _, result in holdout_rows
    )
    loss = -sum(
        math.log(probabilities[RESULTS.index(result)])
        for _, result, *probabilities in predictions
    )
    assert loss <= 0.98 * baseline_loss


def test_predictions_do_not_leak_current_or_future_data(spark, predictions, sample_dir):
    matches_df = raw_matches(spark, sample_dir)
    attributes_df = read_raw_attributes(spark, sample_dir)
    cutoff = matches_df.dropna().where("date > '2016'").agg(F.min("date")).first()[0]
    on_or_after_cutoff = col("date") >= cutoff
    away_goals = when(on_or_after_cutoff, 9).otherwise(col("away_team_goal"))
    modified_matches_df = matches_df.withColumn("away_team_goal", away_goals)
    modified_attributes_df = attributes_df.union(
        attributes_df.withColumns({"date": lit(cutoff), "potential": lit(1)})
    )

    actual = collect_tuples(
        predict_results(
            modified_matches_df.repartition(3), modified_attributes_df, date(2015, 7, 1)
        )
    )
    ids_through_cutoff = {
        row[0] for row in collect_tuples(matches_df.where(col("date") <= cutoff))
    }
    assert_same_rows(
        [(row[0], *row[2:]) for row in actual if row[0] in ids_through_cutoff],
        [(row[0], *row[2:]) for row in predictions if row[0] in ids_through_cutoff],
        tolerance=0,
    )


def test_predictions_are_uniform_without_training_data(spark):
    matches_df = create_dataframe(spark, "raw_matches", [match(1)])
    predictions_df = predict_results(
        matches_df,
        create_dataframe(spark, "raw_player_attributes", []),
        date(2000, 1, 1),
    )
    assert_same_rows(
        predictions_df, [(1, "Ganado", 1 / 3, 1 / 3, 1 / 3)], tolerance=1e-5
    )


@pytest.fixture(scope="module")
def imputed(spark, sample_dir):
    return models.impute_missing_ratings(spark, sample_dir)


def test_imputation_beats_training_mean_baseline(imputed, sample_dir):
    snapshots_sql = """
        SELECT DISTINCT * REPLACE (date::TIMESTAMP AS date)
        FROM raw_player_attributes WHERE player_api_id IS NOT NULL
    """
    assert_same_rows(
        imputed.drop("estimate", "filled_potential"), run_sql(sample_dir, snapshots_sql)
    )

    pdf = imputed.toArrow().to_pandas()
    assert pdf.estimate.notna().all()
    assert (pdf.filled_potential == pdf.potential.fillna(pdf.estimate)).all()
    is_training = pdf.rated_at < datetime(2014, 1, 1)
    holdout_pdf = pdf[~is_training]
    mse = ((holdout_pdf.potential - holdout_pdf.estimate) ** 2).mean()
    baseline_mse = (
        (holdout_pdf.potential - pdf.potential[is_training].mean()) ** 2
    ).mean()
    assert math.sqrt(mse) <= 0.7 * math.sqrt(baseline_mse)


def test_imputation_does_not_leak_current_or_future_potential(
    spark, imputed, sample_dir
):
    attributes_df = read_raw_attributes(spark, sample_dir)
    cutoff = attributes_df.where("date > '2015'").agg(mode("date")).first()[0]
    shifted_potential = col("potential") + when(col("date") >= cutoff, 100).otherwise(0)
    actual_df = impute_potential(
        attributes_df.withColumn("potential", shifted_potential), date(2014, 1, 1)
    )

    on_or_before_cutoff = col("rated_at").cast("string") <= cutoff
    assert_same_rows(
        actual_df.where(on_or_before_cutoff).select("player_id", "estimate"),
        imputed.where(on_or_before_cutoff).select("player_id", "estimate"),
        tolerance=0,
    )


def test_imputation_requires_at_least_one_training_example(spark):
    snapshots = [
        (1, "2013-01-01 00:00:00", 70, None, 50),
        (2, "2015-01-01 00:00:00", None, 1, 2),
    ]
    attributes_df = create_dataframe(spark, "raw_player_attributes", snapshots)
    imputed_df = impute_potential(attributes_df, date(2014, 1, 1))
    assert_same_rows(imputed_df.select("filled_potential"), [(70.0,), (70.0,)])
    with pytest.raises(ValueError, match="no potential before"):
        impute_potential(attributes_df, date(2013, 1, 1))


def test_clusters_are_compact_and_independent_of_partitioning(spark, sample_dir):
    rows = sorted(collect_tuples(models.player_clusters(spark, sample_dir)))
    features_sql = """
        SELECT player_api_id, height, weight, avg(potential), avg(sprint_speed), avg(shot_power)
        FROM raw_players
        JOIN (FROM raw_player_attributes WHERE COLUMNS(*) IS NOT NULL) USING (player_api_id)
        GROUP BY ALL
    """
    assert_same_rows([row[:-1] for row in rows], run_sql(sample_dir, features_sql))

    points, labels = np.array([row[1:-1] for row in rows]), np.array(
        [row[-1] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()

    players_df = build_curated_tables(spark, sample_dir)["players"].repartition(5)
    attributes_df = read_raw_attributes(spark, sample_dir).repartition(
        7, "player_api_id"
    )
    assert (
        sorted(collect_tuples(clusters.player_clusters(players_df, attributes_df)))
        == rows
    )


def test_clustering_handles_identical_players_and_empty_input(spark, empty_dir):
    players_df = create_dataframe(
        spark, "player_id long, height double, weight long", [(1, 1.1, 2), (2, 1.1, 2)]
    )
    snapshots = [(player_id, "2013-01-01 00:00:00", 70, 60, 50) for player_id in (1, 2)]
    clustered_df = clusters.player_clusters(
        players_df, create_dataframe(spark, "raw_player_attributes", snapshots)
    )
    assert_same_rows(clustered_df.select("player_id", "cluster"), [(1, 0), (2, 0)])
    assert models.player_clusters(spark, empty_dir).dtypes == clustered_df.dtypes
    assert models.player_clusters(spark, empty_dir).count() == 0
