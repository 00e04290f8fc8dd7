"""Predict the probability that a line is discounted, without using its amount as a feature."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import date_literal, format_iso_date
from tillroll.functions.money import is_finite
from tillroll.operators.joins import join_stored
from tillroll.operators.sales import Sales
from tillroll.sources.schemas import LINE_SCHEMA
from tillroll.sources.workspace import materialize

# Item and location IDs have high cardinality, so they are target-encoded by discount rate.
_TARGET_ENCODED_KEYS = ("item_id", "location_id")
_ODDS_COLUMNS = [f"{key}_odds" for key in _TARGET_ENCODED_KEYS]
# Smoothing strength: the line count at which a key's rate and the global rate have equal weight.
_RATE_PRIOR = 20
# Binned features, each defined by a SQL expression and its bin edges.
_BANDS = {
    "weekday_band": ("weekday(day)", (1, 2, 3, 4, 5, 6)),
    "quantity_band": ("quantity", (2, 3, 4, 6, 12)),
    "value_band": ("price * quantity", (1, 2, 5, 20, 100)),
    "row_band": ("row_num", (10, 20)),
}


def _build_banded_lines(sales: Sales, cutoff: date, tolerance: float) -> DataFrame:
    """Build the features and ``label`` for each line. ``identity`` is null for training rows."""
    is_valid = (
        (F.col("quantity") > 0) & is_finite(F.col("price")) & is_finite(F.col("amount"))
    )
    label = (F.col("price") * F.col("quantity") - F.col("amount") > tolerance).cast(
        "int"
    )
    band_cols = (
        F.expr(" + ".join(f"int({expression} >= {edge})" for edge in bin_edges)).alias(
            name
        )
        for name, (expression, bin_edges) in _BANDS.items()
    )
    is_holdout = F.col("day") >= date_literal(cutoff)
    identity = F.when(is_holdout, F.struct("order_number", "row_num", "day"))
    lines = sales.where_lines(is_valid).rows(*LINE_SCHEMA.names, "location_id", "day")
    return lines.select(
        *_TARGET_ENCODED_KEYS,
        *band_cols,
        label.alias("label"),
        identity.alias("identity"),
    )


def _with_log_odds(lines: DataFrame, global_rate: float, training: bool) -> DataFrame:
    """Add the smoothed discount log odds for each key, using leave-one-out encoding in training."""
    for key in _TARGET_ENCODED_KEYS:
        positives = F.zeroifnull(f"{key}_hits")
        total = F.zeroifnull(f"{key}_lines")
        if training:
            positives = F.greatest(positives - F.col("label"), F.lit(0))
            total = F.greatest(total - 1, F.lit(0))
        odds = (positives + _RATE_PRIOR * global_rate) / (
            total - positives + _RATE_PRIOR * (1 - global_rate)
        )
        # Round to the nearest 0.25 so training data aggregates to a bounded set of weighted rows.
        lines = lines.withColumn(f"{key}_odds", F.rint(4 * F.log(odds)) / 4)
    return lines


def _features() -> list[Column]:
    """Return the model features: log odds and one-hot encoded bands, dropping the lowest band."""
    features = [F.col(name) for name in _ODDS_COLUMNS]
    for name, (_, bin_edges) in _BANDS.items():
        features += [
            F.expr(f"double({name} = {band + 1})") for band in range(len(bin_edges))
        ]
    return features


def _count_discounts_by_key(history: DataFrame, key: str) -> DataFrame:
    counts = F.sum("label").alias(f"{key}_hits"), F.count("*").alias(f"{key}_lines")
    return materialize(history.groupBy(key).agg(*counts))


def _fit(history: DataFrame, global_rate: float) -> Column:
    """Fit the regression and return it as a Column, so scoring stays in whole-stage codegen."""
    encoded = _with_log_odds(history, global_rate, training=True)
    weighted_rows = materialize(
        encoded.groupBy(*_ODDS_COLUMNS, *_BANDS, "label").count()
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=25, tol=1e-4
    )
    model = regression.fit(
        weighted_rows.withColumn("features", array_to_vector(F.array(*_features())))
    )
    terms = zip(_features(), model.coefficients.toArray().tolist())
    log_odds = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def score_discounts(sales: Sales, cutoff: date, tolerance: float) -> DataFrame:
    """Fit a logistic regression to the lines before ``cutoff`` and score the remaining lines."""
    lines = materialized_lines = materialize(
        _build_banded_lines(sales, cutoff, tolerance)
    )
    history = lines.where("identity IS NULL")
    discount_counts = run_concurrently(
        lines.sparkSession,
        *(
            partial(_count_discounts_by_key, history, key)
            for key in _TARGET_ENCODED_KEYS
        ),
    )
    for key, key_counts in zip(_TARGET_ENCODED_KEYS, discount_counts):
        lines = join_stored(
            lines, key_counts, [key], "left", sampled=materialized_lines
        )
    positives, total = history.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    global_rate = (positives + 1) / (total + 2)
    score = (
        _fit(lines.where("identity IS NULL"), global_rate)
        if 0 < positives < total
        else F.lit(global_rate)
    )
    return _with_log_odds(
        lines.where("identity IS NOT NULL"), global_rate, training=False
    ).select(
        "identity.order_number",
        "identity.row_num",
        *_TARGET_ENCODED_KEYS,
        format_iso_date(F.col("identity.day")).alias("date_id"),
        F.col("label").cast("boolean").alias("discounted"),
        score.alias("score"),
    )
