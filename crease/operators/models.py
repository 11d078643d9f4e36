"""Models over player and match features, trained with Spark ML.

Features are built with DataFrame aggregates; fitting runs Spark ML's
distributed estimators, so the training data never has to fit on one
machine. Quality is always measured on rows the measured model did not
see: k-fold out-of-fold predictions, or a held-out split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.operators.player_stats import player_profile

# Player statistics used as auction features; a missing side counts as 0.
AUCTION_FEATURES = [
    "total_runs",
    "total_balls_faced",
    "outs",
    "total_boundary_runs",
    "batting_strike_rate",
    "batting_average",
    "total_balls_bowled",
    "total_runs_conceded",
    "total_wickets",
    "economy_rate",
    "bowling_strike_rate",
]


def auction_features(balls: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per catalogued player: statistics, their logs, base price, label and fold."""
    profile = player_profile(balls)
    rows = prices.join(profile, "player", "left")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in AUCTION_FEATURES]
    logged = [F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in AUCTION_FEATURES]
    return rows.select(
        "player",
        *filled,
        *logged,
        F.log1p("base_price").alias("log_base_price"),
        F.when(F.col("auction_value") > 0, F.log("auction_value")).alias("label"),
        "auction_value",
        F.pmod(F.xxhash64("player"), F.lit(5)).cast("int").alias("fold"),
    )


def _auction_pipeline(seed: int) -> Pipeline:
    """Ridge-regularised linear regression of log price on statistics and their logs."""
    inputs = AUCTION_FEATURES + [f"log_{c}" for c in AUCTION_FEATURES] + ["log_base_price"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    return Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)])


def fit_auction_model(features: DataFrame, folds: int = 5, seed: int = 7) -> tuple[PipelineModel, DataFrame, float]:
    """Fit on all labelled players; return the model, predictions and held-out quality.

    Predictions for labelled players come from the fold model that did
    not see them; unlabelled players get the model fitted on all labels.
    Quality is the Spearman correlation of out-of-fold predictions with
    the auction value.
    """
    features = features.checkpoint()
    labelled = features.where(F.col("label").isNotNull())
    pipeline = _auction_pipeline(seed)
    held_out = None
    for fold in range(folds):
        model = pipeline.fit(labelled.where(F.col("fold") != fold))
        part = model.transform(labelled.where(F.col("fold") == fold)).select("player", "prediction", "auction_value")
        held_out = part if held_out is None else held_out.unionByName(part)
    full = pipeline.fit(labelled)
    unlabelled = full.transform(features.where(F.col("label").isNull())).select("player", "prediction")
    predictions = held_out.select("player", "prediction").unionByName(unlabelled).select(
        "player", F.exp("prediction").alias("predicted_value")
    )
    quality = spearman(held_out, "prediction", "auction_value")
    return full, predictions, quality


def spearman(df: DataFrame, a: str, b: str) -> float:
    """Spearman rank correlation of two columns, computed by Spark."""
    vectors = VectorAssembler(inputCols=[a, b], outputCol="pair").transform(df.select(a, b))
    return float(Correlation.corr(vectors, "pair", "spearman").first()[0][0, 1])


# Playing-role clusters.

ROLE_FEATURES = [
    "batting_strike_rate",
    "batting_average",
    "economy_rate",
    "bowling_strike_rate",
    "bat_share",
    "log_balls",
]


def role_cluster_features(balls: DataFrame) -> DataFrame:
    """Per player: balls faced or bowled, rates and the batting share of those balls."""
    profile = player_profile(balls)
    involved = F.col("total_balls_faced") + F.col("total_balls_bowled")
    return profile.select(
        "player",
        involved.alias("balls"),
        F.coalesce("batting_strike_rate", F.lit(0.0)).alias("batting_strike_rate"),
        F.coalesce("batting_average", F.lit(0.0)).alias("batting_average"),
        F.coalesce("economy_rate", F.lit(0.0)).alias("economy_rate"),
        F.coalesce("bowling_strike_rate", F.lit(0.0)).alias("bowling_strike_rate"),
        (F.col("total_balls_faced") / involved).alias("bat_share"),
        F.log(involved.cast("double")).alias("log_balls"),
    )


def player_role_clusters(balls: DataFrame, k: int = 4, seed: int = 11, min_balls: int = 120) -> DataFrame:
    """K-means clusters of players on standardised batting and bowling rates.

    The clusters are found among players with at least ``min_balls`` balls
    faced or bowled, whose rates are steady; then every player is assigned
    to the nearest one. Each cluster is named by its dominant side:
    batting, bowling or mixed.
    """
    features = role_cluster_features(balls).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=ROLE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(features.where(F.col("balls") >= min_balls)).transform(features)
    share = clustered.groupBy("cluster").agg(F.avg("bat_share").alias("cluster_bat_share"))
    role = (
        F.when(F.col("cluster_bat_share") >= 0.7, "batting")
        .when(F.col("cluster_bat_share") <= 0.3, "bowling")
        .otherwise("mixed")
    )
    return clustered.join(F.broadcast(share), "cluster").select(
        "player",
        F.col("cluster").cast("int").alias("cluster"),
        role.alias("cluster_role"),
        *ROLE_FEATURES,
    )


# Per-ball dismissal probability.

#: Matches are dealt into folds; the first one is held out.
WICKET_FOLDS = 5
#: What is assumed of players before they are seen: a dismissal in 20 balls, with the weight of so many balls.
USUAL_OUT_RATE, USUAL_WEIGHT = 0.05, 60


def wicket_features(balls: DataFrame) -> DataFrame:
    """Per ball: fold, label, over, inning, score and wickets before it, and both players' dismissal rates.

    The score before a ball is a running sum within its innings, a window over at most a few hundred rows.
    Players' rates leave out the matches of the ball's own fold and the held-out fold, so no ball's outcome is
    among its own features, and none of a held-out match is in any.
    """
    keyed = balls.where(
        F.col("match_id").isNotNull() & F.col("inning").isNotNull() & F.col("over").isNotNull()
        & F.col("ball").isNotNull() & F.col("batsman").isNotNull() & F.col("bowler").isNotNull()
    ).withColumn("fold", F.pmod(F.xxhash64("match_id"), F.lit(WICKET_FOLDS)).cast("int"))
    before = (
        Window.partitionBy("match_id", "inning")
        .orderBy("over", "ball")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    situated = keyed.select(
        "match_id", "inning", "over", "ball", "batsman", "bowler", "fold",
        M.is_real_dismissal().cast("int").alias("label"),
        F.coalesce(F.sum(F.col("is_wicket")).over(before), F.lit(0)).cast("double").alias("wickets_before"),
        F.coalesce(F.sum(F.col("total_runs")).over(before), F.lit(0)).cast("double").alias("runs_before"),
    )

    def by_fold(player: str) -> DataFrame:
        outs = [F.count_if(M.is_real_dismissal() & (F.col("fold") == f)) for f in range(WICKET_FOLDS)]
        faced = [F.count_if(F.col("fold") == f) for f in range(WICKET_FOLDS)]
        return keyed.groupBy(player).agg(F.array(*outs).alias(f"{player}_outs"), F.array(*faced).alias(f"{player}_balls"))

    def elsewhere(counts: str) -> F.Column:
        others = F.filter(counts, lambda n, f: (f != 0) & (f != F.col("fold")))
        return F.aggregate(others, F.lit(0).cast("long"), lambda a, n: a + n)

    def rate(player: str) -> F.Column:
        return (elsewhere(f"{player}_outs") + USUAL_OUT_RATE * USUAL_WEIGHT) / (elsewhere(f"{player}_balls") + USUAL_WEIGHT)

    return situated.join(by_fold("batsman"), "batsman").join(by_fold("bowler"), "bowler").select(
        "match_id", "inning", "over", "ball", "batsman", "bowler", "fold", "label",
        F.col("over").cast("double").alias("over_d"),
        F.col("inning").cast("double").alias("inning_d"),
        "wickets_before", "runs_before",
        rate("batsman").alias("batsman_out_rate"), rate("bowler").alias("bowler_wicket_rate"),
    )


def fit_wicket_model(features: DataFrame) -> tuple[PipelineModel, DataFrame, float]:
    """Logistic regression of dismissal on ball situation; returns model, scored balls and the AUC on held-out matches."""
    cols = ["over_d", "inning_d", "wickets_before", "runs_before", "batsman_out_rate", "bowler_wicket_rate"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    features = features.checkpoint()
    held = F.col("fold") == 0
    model = pipeline.fit(features.where(~held))
    test = model.transform(features.where(held))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    scored = model.transform(features).select(
        "match_id", "inning", "over", "ball", "batsman", "bowler",
        vector_to_array("probability")[1].alias("wicket_probability"),
    )
    return model, scored, auc


# Match winner.

#: Days that recent form looks back.
FORM_DAYS = 365
#: Matches, half of them won, that are assumed of every team.
EVEN_MATCHES = 4


def match_winner_features(matches: DataFrame) -> DataFrame:
    """Per decided match: toss, and how both teams did before its day: lately, altogether and at its venue.

    Matches are those of :func:`decided_matches`. Results are summed per team and day first, so windows
    hold one row per day of play. All three are shares of matches won, drawn towards one half where there are few.
    """
    agreed = decided_matches(matches).withColumn("venue", F.coalesce("match_venue", F.lit("unknown")))
    sides = agreed.select("match_date", "venue", "winner", F.explode(F.array("team1", "team2")).alias("team"))

    def share(sums: DataFrame, keys: list[str], days: int, name: str) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(F.unix_date("match_date")).rangeBetween(days, -1)
        won, played = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("won", "played"))
        return sums.withColumn(name, (won + EVEN_MATCHES / 2) / (played + EVEN_MATCHES))

    counts = [F.count_if(F.col("winner") == F.col("team")).alias("won"), F.count("*").alias("played")]
    by_day = sides.groupBy("team", "match_date").agg(*counts)
    by_day = share(share(by_day, ["team"], -FORM_DAYS, "form"), ["team"], Window.unboundedPreceding, "strength")
    at_venue = share(sides.groupBy("team", "venue", "match_date").agg(*counts), ["team", "venue"], Window.unboundedPreceding, "at_venue")
    found = agreed
    for side in ("team1", "team2"):
        found = found.join(by_day.select(F.col("team").alias(side), "match_date", *[F.col(c).alias(f"{side}_{c}") for c in ("form", "strength")]), [side, "match_date"])
        found = found.join(at_venue.select(F.col("team").alias(side), "venue", "match_date", F.col("at_venue").alias(f"{side}_at_venue")), [side, "venue", "match_date"])
    return found.select(
        "match_id", "match_date", "season", "team1", "team2", "venue",
        F.coalesce((F.col("toss_winner") == F.col("team1")).cast("double"), F.lit(0.5)).alias("team1_won_toss"),
        F.coalesce((F.col("toss_decision") == "bat").cast("double"), F.lit(0.5)).alias("toss_bat"),
        *[f"{side}_{c}" for side in ("team1", "team2") for c in ("form", "strength", "at_venue")],
        "label",
    )


def fit_match_winner_model(features: DataFrame, train_share: float = 0.8) -> tuple[PipelineModel, DataFrame, float]:
    """Logistic regression for team1 winning; returns model, scored matches and the AUC on later matches.

    The model learns from the first ``train_share`` of matches by date and is measured on those after them, as
    earlier results are among the features of later matches.
    """
    gaps = {f"{c}_gap": F.col(f"team1_{c}") - F.col(f"team2_{c}") for c in ("form", "strength", "at_venue")}
    assemble = VectorAssembler(inputCols=[*gaps, "team1_won_toss", "toss_bat"], outputCol="features")
    pipeline = Pipeline(stages=[assemble, LogisticRegression(labelCol="label", maxIter=50, regParam=0.01)])
    features = features.withColumns(gaps).checkpoint()
    last_day = features.agg(F.percentile_approx(F.unix_date("match_date"), train_share, 10_000)).first()[0]
    later = F.unix_date("match_date") > F.lit(last_day)
    model = pipeline.fit(features.where(~later))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(features.where(later)))
    scored = model.transform(features).select(
        "match_id", "team1", "team2", vector_to_array("probability")[1].alias("team1_win_probability"),
        F.when(vector_to_array("probability")[1] >= 0.5, F.col("team1")).otherwise(F.col("team2"))
        .alias("predicted_winner"),
    )
    return model, scored, auc


# Team strength.


def decided_matches(matches: DataFrame) -> DataFrame:
    """One row per match whose earliest-date rows agree on two different teams and a winner among them.

    Toss, venue, date and season come from one of those rows, the same in every run; ``label`` is 1.0 when
    team1 won.
    """
    keyed = matches.where(F.col("match_id").isNotNull())
    first = keyed.groupBy("match_id").agg(F.min("match_date").alias("first_date"))
    rows = keyed.join(first, "match_id").where(F.col("match_date") == F.col("first_date"))
    return (
        rows.groupBy("match_id")
        .agg(
            F.count_distinct(F.struct("team1", "team2", "winner")).alias("versions"),
            F.min(F.struct("team1", "team2", "winner", "toss_winner", "toss_decision", "match_venue", "match_date")).alias("row"),
        )
        .select("match_id", "versions", "row.*", F.year("row.match_date").cast("int").alias("season"))
        .where(
            (F.col("versions") == 1)
            & F.col("team1").isNotNull()
            & F.col("team2").isNotNull()
            & (F.col("team1") != F.col("team2"))
            & ((F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2")))
        )
        .select(
            "match_id",
            "season",
            "team1",
            "team2",
            "winner",
            "toss_winner",
            "toss_decision",
            "match_venue",
            "match_date",
            (F.col("winner") == F.col("team1")).cast("double").alias("label"),
        )
    )


def team_strength_ratings(matches: DataFrame, reg: float = 0.01) -> DataFrame:
    """Bradley-Terry strengths: the log-odds scale on which teams beat each other.

    Each decided match is a row with +1 for team1 and -1 for team2 over
    the team index, built with array functions; a logistic regression of
    "team1 won" on those rows, fitted by Spark ML, gives one coefficient
    per team (centred to mean 0) and an intercept for being listed first.
    The team list (one name per franchise, small whatever the number of
    matches) is read once to fix the index order.
    """
    decided = decided_matches(matches).checkpoint()
    teams = (
        decided.select(F.col("team1").alias("team"))
        .union(decided.select(F.col("team2").alias("team")))
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    names = [r.team for r in teams.select("team").orderBy("team").collect()]
    if not names:
        return teams.select("team", F.lit(None).cast("double").alias("strength"), "matches")
    index = F.create_map(*[item for i, name in enumerate(names) for item in (F.lit(name), F.lit(i))])
    t1, t2 = index[F.col("team1")], index[F.col("team2")]
    signs = F.transform(
        F.sequence(F.lit(0), F.lit(len(names) - 1)),
        lambda i: F.when(i == t1, F.lit(1.0)).when(i == t2, F.lit(-1.0)).otherwise(F.lit(0.0)),
    )
    rows = decided.select(array_to_vector(signs).alias("features"), "label")
    model = LogisticRegression(labelCol="label", regParam=reg, maxIter=100).fit(rows)
    coefficients = model.coefficients.toArray()
    mean = float(coefficients.mean())
    strengths = matches.sparkSession.createDataFrame(
        [(name, float(c) - mean) for name, c in zip(names, coefficients)], "team string, strength double"
    )
    return strengths.join(teams, "team").select("team", "strength", "matches")
