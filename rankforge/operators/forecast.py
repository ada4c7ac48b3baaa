"""The chance that Radiant wins, learnt from what is known before a game.

Every feature comes from the rating history as it stood when the game began:
the ratings each side brought (rating_before, their weighted strengths and
th_skew) and how many of its players were playing their first rated game.
The game's own score, duration, net worth and outcome never enter a feature;
the outcome is only the label.

The model is a Spark ML pipeline (assembler, scaler, logistic regression), so
fitting is a distributed aggregation over the training games and scoring is
a plain projection that stays inside Spark. The regularisation is chosen by
log loss on the latest fifth of the training games. If no candidate clearly
beats the plain Radiant win share there, the model predicts exactly that share.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = [
    "log_th_skew",
    "log_strength_ratio",
    "radiant_mean", "dire_mean",
    "radiant_min", "dire_min",
    "radiant_max", "dire_max",
    "radiant_debuts", "dire_debuts",
]


def pregame_features(history: DataFrame) -> DataFrame:
    """One row per rated game: league, finish time and the pre-game features.

    A player's first rated game in a league is a debut. A history that tells so already
    (streaks.follow_debuts()) is not looked through for it.
    """
    rad = F.col("is_radiant")
    before = F.col("rating_before")
    if "is_debut" not in history.columns:
        debuts = history.groupBy("league_id", "player_id").agg(
            F.min(F.struct("finished_at", "match_id")).alias("first")
        )
        history = history.join(debuts, ["league_id", "player_id"]).withColumn(
            "is_debut", F.col("match_id") == F.col("first.match_id")
        )
    debut = F.col("is_debut").cast("int")

    def side(agg, cond):
        return agg(F.when(cond, before))

    games = history.groupBy("league_id", "match_id", "finished_at").agg(
        F.first("th_skew", ignorenulls=True).alias("th_skew"),
        F.first("radiant_strength", ignorenulls=True).alias("radiant_strength"),
        F.first("dire_strength", ignorenulls=True).alias("dire_strength"),
        side(F.avg, rad).alias("radiant_mean"),
        side(F.avg, ~rad).alias("dire_mean"),
        side(F.min, rad).alias("radiant_min"),
        side(F.min, ~rad).alias("dire_min"),
        side(F.max, rad).alias("radiant_max"),
        side(F.max, ~rad).alias("dire_max"),
        F.sum(F.when(rad, debut).otherwise(0)).alias("radiant_debuts"),
        F.sum(F.when(~rad, debut).otherwise(0)).alias("dire_debuts"),
    )

    def safe_log(x):
        return F.when(x > 0, F.log(x)).otherwise(F.lit(0.0))

    out = games.withColumn("log_th_skew", safe_log(F.col("th_skew"))).withColumn(
        "log_strength_ratio",
        safe_log(F.try_divide(F.col("radiant_strength"), F.col("dire_strength"))),
    )
    for c in FEATURE_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return out.select("league_id", "match_id", "finished_at", *FEATURE_COLUMNS)


def labelled(features: DataFrame, matches: DataFrame) -> DataFrame:
    """Features with the label radiant_won (1.0 / 0.0) from the matches table."""
    label = matches.select("match_id", F.col("radiant_won").cast("double").alias("label"))
    return features.join(label, "match_id").where(F.col("label").isNotNull())


# Ridge strengths tried.
REG_PARAMS = [0.01, 0.1, 1.0]


def win_chance_pipeline() -> tuple[Pipeline, LogisticRegression]:
    """Assemble, standardise and fit a logistic regression on the features."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=100
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            lr,
        ]
    )
    return pipeline, lr


def fit_win_chance(training: DataFrame, model_path: str) -> PipelineModel:
    """Pick the ridge strength by log loss on the latest training games, refit
    on all of them and save the fitted pipeline at model_path."""
    pipeline, lr = win_chance_pipeline()
    # Without any iteration the fit stays where it starts: at the base rate.
    candidates = [{lr.maxIter: 0}, *({lr.regParam: reg} for reg in REG_PARAMS)]
    when = F.unix_timestamp(F.col("finished_at").cast("timestamp"))
    cut = training.agg(F.percentile_approx(when, 0.8)).first()[0]
    chosen = candidates[0]
    if cut is not None:
        early, late = training.where(when < cut), training.where(when >= cut)
        if not early.isEmpty():
            plain = predict_win_chance(pipeline.fit(early, candidates[0]), late)
            gains = [_sure_gain(predict_win_chance(pipeline.fit(early, c), late), plain, late)
                     for c in candidates[1:]]
            if max(gains) > 0:
                chosen = candidates[1 + gains.index(max(gains))]
    model = pipeline.fit(training, chosen)
    model.write().overwrite().save(model_path)
    return model


def predict_win_chance(model: PipelineModel, games: DataFrame) -> DataFrame:
    """match_id, league_id and p_radiant (the probability of label 1)."""
    scored = model.transform(games)
    return scored.select(
        "match_id", "league_id",
        vector_to_array("probability")[1].alias("p_radiant"),
    )


def _log_loss(p: Column) -> Column:
    """A prediction's loss against label, with p clipped away from 0 and 1."""
    eps = 1e-15
    p, y = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps)), F.col("label")
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def _sure_gain(predictions: DataFrame, plain: DataFrame, labels: DataFrame) -> float:
    """How much less the predictions lose per game than the plain ones, less two
    standard errors."""
    other = plain.select("match_id", F.col("p_radiant").alias("p_plain"))
    gain = _log_loss(F.col("p_plain")) - _log_loss(F.col("p_radiant"))
    row = predictions.join(other, "match_id").join(labels.select("match_id", "label"), "match_id").agg(
        F.avg(gain) - 2 * F.stddev_pop(gain) / F.sqrt(F.count(gain))
    ).first()
    return row[0] or 0.0


def mean_log_loss(predictions: DataFrame, labels: DataFrame, p_col: str = "p_radiant") -> DataFrame:
    """One row: the mean log loss of the predictions against the labels."""
    return predictions.join(labels.select("match_id", "label"), "match_id").agg(
        F.avg(_log_loss(F.col(p_col))).alias("log_loss"), F.count(F.lit(1)).alias("games")
    )
