"""Win-chance job over a store folder: learn from earlier games, predict later ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.storage import checkpoint_dir, materialize, stored
from rankforge.operators import forecast, streaks
from rankforge.plans.core import MatchPipeline

# Games finished before this time train the model; later games are predicted.
SPLIT_TIME = "2024-07-01 00:00:00"


def win_chance_model(
    spark: SparkSession, folder: str, model_path: str | None = None, split_time: str = SPLIT_TIME
) -> DataFrame:
    """Fit the model on valid games finished before split_time, keep it at
    model_path (by default a fresh folder in the shared checkpoint folder),
    load it back and predict every valid game finished at or after it."""
    p = MatchPipeline(spark, folder)
    # One row per game is kept; the ten times larger history is read once and not written.
    features = stored(forecast.pregame_features(p.replay_with(streaks.follow_debuts())))
    split = F.lit(split_time).cast("timestamp_ntz")
    # Cut once: the search fits several models over the same training games.
    training = materialize(
        forecast.labelled(features.where(F.col("finished_at") < split), p.store.matches)
    )
    later = features.where(F.col("finished_at") >= split)
    path = model_path or f"{checkpoint_dir(spark)}/win_chance_model-{uuid.uuid4().hex}"
    forecast.fit_win_chance(training, path)
    model = forecast.PipelineModel.load(path)
    return forecast.predict_win_chance(model, later)
