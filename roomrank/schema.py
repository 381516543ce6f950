"""Column layouts and preset constants of the hotel-search log.

The search log has 54 columns. The booking classifier uses 18 of them as
numbered features (1-based, in the order below), and the GLM study and the
recommender use small subsets. Everything that must stay equal across jobs
(names, order, imputation values, z-score statistics, seeds) lives here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 54 columns of the search log, in file order, with their Spark types.
IMPRESSION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("srch_id", T.LongType()),
    ("date_time", T.StringType()),
    ("site_id", T.IntegerType()),
    ("visitor_location_country_id", T.IntegerType()),
    ("visitor_hist_starrating", T.DoubleType()),
    ("visitor_hist_adr_usd", T.DoubleType()),
    ("prop_country_id", T.IntegerType()),
    ("prop_id", T.IntegerType()),
    ("prop_starrating", T.IntegerType()),
    ("prop_review_score", T.DoubleType()),
    ("prop_brand_bool", T.IntegerType()),
    ("prop_location_score1", T.DoubleType()),
    ("prop_location_score2", T.DoubleType()),
    ("prop_log_historical_price", T.DoubleType()),
    ("position", T.IntegerType()),
    ("price_usd", T.DoubleType()),
    ("promotional_flag", T.IntegerType()),
    ("srch_destination_id", T.IntegerType()),
    ("srch_length_of_stay", T.IntegerType()),
    ("srch_booking_window", T.IntegerType()),
    ("srch_adult_count", T.IntegerType()),
    ("srch_children_count", T.IntegerType()),
    ("srch_room_count", T.IntegerType()),
    ("srch_saturday_night_bool", T.IntegerType()),
    ("srch_query_affinity_score", T.DoubleType()),
    ("orig_destination_distance", T.DoubleType()),
    ("random_bool", T.IntegerType()),
] + [
    col
    for n in range(1, 9)
    for col in (
        (f"comp{n}_rate", T.IntegerType()),
        (f"comp{n}_inv", T.IntegerType()),
        (f"comp{n}_rate_percent_diff", T.DoubleType()),
    )
] + [
    ("click_bool", T.IntegerType()),
    ("gross_booking_usd", T.DoubleType()),
    ("booking_bool", T.IntegerType()),
]

IMPRESSION_NAMES: list[str] = [name for name, _ in IMPRESSION_COLUMNS]
IMPRESSION_TYPES: dict[str, T.DataType] = dict(IMPRESSION_COLUMNS)
IMPRESSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in IMPRESSION_COLUMNS])

LABEL = "booking_bool"

# Columns left out of the correlation screen: text, list position, the
# randomisation flag and outcomes other than the label itself.
SCREEN_EXCLUDED = ("date_time", "position", "random_bool", "click_bool", "gross_booking_usd", LABEL)
SCREEN_COLUMNS: list[str] = [c for c in IMPRESSION_NAMES if c not in SCREEN_EXCLUDED]

# The classifier's 18 features; a feature's index is its 1-based position here.
FEATURE_COLUMNS: list[str] = [
    "srch_booking_window",
    "srch_children_count",
    "srch_length_of_stay",
    "comp3_inv",
    "srch_room_count",
    "comp1_rate",
    "comp2_rate",
    "comp3_rate",
    "comp4_rate",
    "comp5_rate",
    "comp6_rate",
    "comp7_rate",
    "comp8_rate",
    "prop_starrating",
    "prop_review_score",
    "srch_query_affinity_score",
    "promotional_flag",
    "prop_location_score2",
]
FEATURE_VIEW_COLUMNS: list[str] = [LABEL] + FEATURE_COLUMNS
FEATURE_VIEW_SCHEMA = T.StructType(
    [T.StructField(c, IMPRESSION_TYPES[c], True) for c in FEATURE_VIEW_COLUMNS]
)
INTERCEPT_FEATURE = 0

# The GLM study's eight predictors and the seven of its L1-penalised fits.
GLM_PREDICTORS: list[str] = [
    "srch_booking_window",
    "srch_children_count",
    "srch_length_of_stay",
    "srch_room_count",
    "prop_starrating",
    "prop_review_score",
    "promotional_flag",
    "prop_location_score2",
]
LASSO_PREDICTORS: list[str] = [c for c in GLM_PREDICTORS if c != "srch_length_of_stay"]
INTERCEPT_TERM = "(Intercept)"

# Imputation values of the GLM study (review score, location score 2).
GLM_IMPUTE = {"prop_review_score": 3.8, "prop_location_score2": 0.1308}

# Imputation values of the recommender: the z-score means, so filled cells get z = 0.
RATING_IMPUTE = {"prop_location_score2": 0.13083132, "prop_review_score": 3.8}

# z-score statistics (mean, standard deviation) of the four rated hotel attributes.
ZSCORE_STATS = {
    "prop_location_score2": (0.13083132, 0.1384),
    "prop_review_score": (3.8, 1.0),
    "promotional_flag": (0.2222, 0.4157379),
    "prop_starrating": (3.186, 1.045),
}

# Rating weights on the z-scores: location, promotion, review, stars.
RATING_WEIGHTS = {
    "prop_location_score2": 4.0,
    "promotional_flag": 2.0,
    "prop_review_score": 1.0,
    "prop_starrating": 1.0,
}
VARIANT_STAR_WEIGHT = 0.5

SEED = 31
TRAIN_SHARE = 0.8

# Factor model presets: global mean used for scoring, latent factors, iterations.
FACTOR_MU = -0.0692
FACTOR_RANK = 10
FACTOR_ITERATIONS = 50
DEFAULT_TOP_K = 5
VARIANT_TOP_K = 10

# L1-penalised fits: lambda for the reported coefficients and for classification.
LASSO_LAMBDA_COEF = 0.01
LASSO_LAMBDA_CLASSIFY = 0.005
LASSO_PATH_STEPS = 100
LASSO_PATH_MIN_RATIO = 1e-4

# Tokens that mean a missing value in text drops.
NULL_TOKENS = ("", "\\N", "NULL")
