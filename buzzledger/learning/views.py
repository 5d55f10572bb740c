"""Predict a post's view count about one day after its first sighting."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from buzzledger.functions.clock import seconds_between
from buzzledger.functions.columns import collect_aggregate_literals
from buzzledger.operators.posts import get_first_sightings, with_posted_time
from buzzledger.operators.records import POSITION_COLUMNS, filter_numbered_posts
from buzzledger.operators.runs import join_runs
from buzzledger.operators.skew import lookup_join
from buzzledger.sources.tables import materialize

NEXT_DAY_HOURS = (20, 30)
HOLDOUT_DAYS = 7

# Views grow quickly at first and then plateau, so next-day growth is mostly a nonlinear function of post age.
FEATURE_EXPRS = {
    "has_clock": "double(grain = 'minute')",
    "has_date": "double(grain = 'day')",
    "age": "if(grain = 'minute', ln(age_hours + 0.1), 0)",
    "age_squared": "age * age",
    "age_cubed": "age * age * age",
    "age_by_date": "if(grain = 'day', ln(age_hours + 1), 0)",
    "log_views": "ln(1 + double(first_views))",
    "few_views": "1 / (1 + double(first_views))",
    "log_views_without_age": "if(grain = 'none', log_views, 0)",
    "log_replies": "ln(1 + double(greatest(replies, 0)))",
}


def build_next_day_examples(sightings_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Label each post's first sighting with next-day ``actual_views``, flagging the latest days as ``holdout``."""
    columns = ("local_ts", "views", "replies", "posted_text")
    observations_df = materialize(
        join_runs(filter_numbered_posts(sightings_df), runs_df).selectExpr(
            *POSITION_COLUMNS, "post_no", *columns
        )
    )
    first_sightings_df = get_first_sightings(observations_df, *columns).selectExpr(
        "post_no", f"struct({', '.join(columns)}) AS first"
    )
    window_start, window_end = (
        f"first.local_ts + INTERVAL {hours} HOURS" for hours in NEXT_DAY_HOURS
    )
    next_day_df = lookup_join(observations_df, first_sightings_df, "post_no").filter(
        f"local_ts BETWEEN {window_start} AND {window_end}"
    )
    labeled_df = get_first_sightings(next_day_df, "first", "views").selectExpr(
        "post_no", "first.*", "views AS actual_views"
    )
    examples_df = materialize(
        labeled_df.filter("views >= 0 AND actual_views >= 0").withColumnRenamed(
            "views", "first_views"
        )
    )
    (last_training_day,) = collect_aggregate_literals(
        examples_df, f"date(max(local_ts)) - {HOLDOUT_DAYS}"
    )
    return examples_df.withColumn(
        "holdout", F.expr("date(local_ts)") > last_training_day
    )


def fit_growth_model(examples_df: DataFrame) -> LinearRegressionModel:
    """Fit a linear regression for the growth in ln(1 + views), in a single pass over the non-holdout examples."""
    label_expr = "ln(1 + double(actual_views)) - log_views AS label"
    training_df = _add_features(examples_df.filter("NOT holdout")).selectExpr(
        *FEATURE_EXPRS, label_expr
    )
    # Add one all-zero row so that the model predicts no growth when the training set is empty.
    prior_df = examples_df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["0D"] * len(training_df.columns)
    )
    return LinearRegression(solver="normal", regParam=1e-4).fit(
        _assemble_features(training_df.union(prior_df))
    )


def predict_views(
    first_sightings_df: DataFrame, model: LinearRegressionModel
) -> DataFrame:
    """Add ``predicted_views`` to rows with ``first_views``, ``replies``, ``posted_text`` and the run's ``local_ts``."""
    scored_df = model.transform(_assemble_features(_add_features(first_sightings_df)))
    return scored_df.selectExpr(
        *first_sightings_df.columns,
        "greatest(expm1(log_views + prediction), 0D) AS predicted_views",
    )


def log_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error in ln(1 + views) for the model and for a no-growth baseline."""
    return predictions.selectExpr(
        "count(*) AS examples",
        "avg(abs(log1p(predicted_views) - log1p(actual_views))) AS model_error",
        "avg(abs(log1p(first_views) - log1p(actual_views))) AS baseline_error",
    )


def _add_features(df: DataFrame) -> DataFrame:
    age_hours = greatest(
        seconds_between("posted_local", "local_ts").cast("double") / 3600, lit(0)
    )
    with_age_df = with_posted_time(df).withColumn("age_hours", age_hours)
    return with_age_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FEATURE_EXPRS.items())
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(FEATURE_EXPRS), outputCol="features"
    ).transform(df)
