import math
import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from rankforge.operators import forecast
from rankforge.operators.rating import HISTORY_SCHEMA


def _made_up_history(spark, games=1200, seed=3):
    """Made-up rated games: a side's chance to win follows the gap between
    the ratings it brings, so a model of the pre-game facts can beat the
    base rate. Some players debut at the start rating."""
    rng = random.Random(seed)
    rows, outcomes = [], []
    t0 = datetime(2024, 1, 1)
    for g in range(games):
        ratings = [500.0 if rng.random() < 0.1 else rng.gauss(500, 60) for _ in range(10)]
        rad, dire = sum(ratings[:5]), sum(ratings[5:])
        p = 1 / (1 + math.exp(-(rad - dire) / 60))
        won = rng.random() < p
        outcomes.append((g + 1, won))
        for i, r in enumerate(ratings):
            is_rad = i < 5
            rows.append(
                (1, g + 1, t0 + timedelta(hours=g), 1000 * g + i, is_rad, i % 5 + 1,
                 int(won == is_rad), rad, dire, rad / dire, None, None, None, None, None, r, None)
            )
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    matches = spark.createDataFrame(outcomes, "match_id bigint, radiant_won boolean")
    return history, matches


def test_model_beats_base_rate_on_later_games(spark):
    history, matches = _made_up_history(spark)
    features = forecast.pregame_features(history)
    assert not {"radiant_won", "label"} & set(features.columns)
    split = F.lit("2024-02-10 00:00:00").cast("timestamp_ntz")
    labelled = forecast.labelled(features, matches)
    training = labelled.where(F.col("finished_at") < split)
    later = features.where(F.col("finished_at") >= split)
    path = tempfile.mkdtemp(prefix="rankforge-model-") + "/model"
    forecast.fit_win_chance(training, path)
    model = forecast.PipelineModel.load(path)
    predicted = forecast.predict_win_chance(model, later)
    assert predicted.count() == later.count()
    assert predicted.where((F.col("p_radiant") < 0) | (F.col("p_radiant") > 1)).count() == 0
    share = training.agg(F.avg("label")).first()[0]
    constant = later.select("match_id", F.lit(share).alias("p_radiant"))
    model_loss = forecast.mean_log_loss(predicted, labelled).first()["log_loss"]
    base_loss = forecast.mean_log_loss(constant, labelled).first()["log_loss"]
    assert model_loss < base_loss - 0.02


def test_debuts_are_counted_per_side(spark):
    history, _ = _made_up_history(spark, games=30)
    features = forecast.pregame_features(history)
    seen, want = set(), {}
    for row in history.orderBy("finished_at", "match_id").collect():
        sides = want.setdefault(row.match_id, [0, 0])
        if (row.league_id, row.player_id) not in seen:
            sides[0 if row.is_radiant else 1] += 1
            seen.add((row.league_id, row.player_id))
    assert {r.match_id: [r.radiant_debuts, r.dire_debuts] for r in features.collect()} == want
