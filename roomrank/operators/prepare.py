"""Projections, filters and cleaning steps over the search log.

Each function takes and returns a DataFrame and stays a narrow, per-row
transform (no shuffle), so Catalyst pushes the filters and the column choice
down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank import schema as S


def feature_view(impressions: DataFrame, columns: Sequence[str] = tuple(S.FEATURE_VIEW_COLUMNS)) -> DataFrame:
    """Rows of non-random searches with the classifier's columns, label first.

    The column order fixes the feature indices (1-based after the label).
    Values are unchanged and repeated rows stay repeated.
    """
    return impressions.where(F.col("random_bool") == 0).select(*columns)


def rename_columns(df: DataFrame, names: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename columns by a mapping (old to new) or by position (a list of new
    names for the leading columns; later columns keep theirs)."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    new = list(names)
    if len(new) > len(df.columns):
        raise ValueError(f"{len(new)} names for {len(df.columns)} columns")
    return df.toDF(*new, *df.columns[len(new):])


def filter_known_hotels(impressions: DataFrame) -> DataFrame:
    """Keep only rows that name a hotel."""
    return impressions.where(F.col("prop_id").isNotNull())


def impute(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Fill NULL cells of the named columns with constants (as doubles)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(float(v))) for c, v in values.items()}
    )


def impute_scores(impressions: DataFrame) -> DataFrame:
    """The recommender's input: hotel rows with review and location scores filled."""
    rows = filter_known_hotels(impressions).select(
        "srch_id", "prop_id", "prop_location_score2", "prop_review_score",
        "promotional_flag", "prop_starrating",
    )
    return impute(rows, S.RATING_IMPUTE)


def zscore(col: str, mean: float, sd: float):
    """``(x - mean) / sd`` as a double; NULL when sd is 0."""
    return F.try_divide(F.col(col).cast("double") - F.lit(float(mean)), F.lit(float(sd)))


def zscore_attributes(imputed: DataFrame, stats: Mapping[str, tuple[float, float]] = S.ZSCORE_STATS) -> DataFrame:
    """Standardise the four rated hotel attributes with fixed means and deviations."""
    return imputed.select(
        "srch_id",
        "prop_id",
        zscore("prop_location_score2", *stats["prop_location_score2"]).alias("z_location"),
        zscore("prop_review_score", *stats["prop_review_score"]).alias("z_review"),
        zscore("promotional_flag", *stats["promotional_flag"]).alias("z_promotion"),
        zscore("prop_starrating", *stats["prop_starrating"]).alias("z_stars"),
    )


def weighted_rating(zscores: DataFrame, star_weight: float = 1.0, weights: Mapping[str, float] = S.RATING_WEIGHTS) -> DataFrame:
    """One implicit rating per shown hotel: a weighted sum of the z-scores.

    ``4*location + 2*promotion + review + w*stars`` with the star weight ``w``
    a parameter (1 in the main run, 0.5 in the variant).
    """
    rating = (
        F.lit(weights["prop_location_score2"]) * F.col("z_location")
        + F.lit(weights["promotional_flag"]) * F.col("z_promotion")
        + F.lit(weights["prop_review_score"]) * F.col("z_review")
        + F.lit(weights["prop_starrating"] * float(star_weight)) * F.col("z_stars")
    )
    return zscores.select("srch_id", "prop_id", rating.alias("rating"))


def ratings(impressions: DataFrame, star_weight: float = 1.0) -> DataFrame:
    """(srch_id, prop_id, rating) for every log row that names a hotel."""
    return weighted_rating(zscore_attributes(impute_scores(impressions)), star_weight)


def glm_input(features: DataFrame, predictors: Sequence[str] = tuple(S.GLM_PREDICTORS), keep: Sequence[str] = ()) -> DataFrame:
    """The GLM study's input: label, predictors, review and location imputed.

    Imputed columns become doubles; other NULLs stay NULL.
    """
    imputed = {c: v for c, v in S.GLM_IMPUTE.items() if c in predictors}
    return impute(features.select(*keep, S.LABEL, *predictors), imputed)
