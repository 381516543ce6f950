"""Every job that has reference SQL returns the same rows as DuckDB does."""

import os

import pytest

from compare import assert_same_rows, duck_rows
from roomrank.plans import classifier, glm, loading, prices, ranking, recommender, scaling, scoring, similar, sparse_rows
from roomrank.plans.sql import reference_sql

JOBS = {
    "feature_view": classifier.feature_view,
    "correlation_screen": classifier.correlation_screen,
    "encode_sparse": classifier.encode_sparse,
    "split_sizes": classifier.split_sizes,
    "average_weights": scoring.average_weights,
    "classify_probabilities": scoring.classify_probabilities,
    "accuracy": scoring.accuracy,
    "confusion_matrix": scoring.confusion_matrix,
    "class_error": scoring.class_error,
    "misclassification_rate": scoring.misclassification_rate,
    "roc_curve": scoring.roc_curve,
    "roc_auc": scoring.roc_auc,
    "evaluate_fixed_linear_model": scoring.evaluate_fixed_linear_model,
    "parse_features": sparse_rows.parse_features,
    "libsvm_to_sparse_rows": sparse_rows.libsvm_to_sparse_rows,
    "recode_labels": sparse_rows.recode_labels,
    "add_bias": sparse_rows.add_bias,
    "explode_features": sparse_rows.explode_features,
    "join_model_weights": sparse_rows.join_model_weights,
    "sigmoid_margin": sparse_rows.sigmoid_margin,
    "predict_logistic": sparse_rows.predict_logistic,
    "join_actuals": sparse_rows.join_actuals,
    "sparse_row_count": sparse_rows.sparse_row_count,
    "load_impressions_csv": loading.load_impressions_csv,
    "assign_row_ids": loading.assign_row_ids,
    "load_feature_csv": glm.load_feature_csv,
    "sentinel_to_null": glm.sentinel_to_null,
    "cast_columns": glm.cast_columns,
    "prepare_glm_input": glm.prepare_glm_input,
    "design_matrix": glm.design_matrix,
    "filter_known_hotels": recommender.filter_known_hotels,
    "impute_scores": recommender.impute_scores,
    "zscore_attributes": recommender.zscore_attributes,
    "weighted_rating": recommender.weighted_rating,
    "rating_range": recommender.rating_range,
    "global_mean_rating": recommender.global_mean_rating,
    "bias_baseline_errors": recommender.bias_baseline_errors,
    "average_trainer_factors": recommender.average_trainer_factors,
    "export_factor_model": recommender.export_factor_model,
    "predict_ratings": recommender.predict_ratings,
    "rating_errors": recommender.rating_errors,
    "evaluate_factor_model": recommender.evaluate_factor_model,
    "exclude_seen_items": recommender.exclude_seen_items,
    "candidate_pairs": recommender.candidate_pairs,
    "top_k_scores": recommender.top_k_scores,
    "recommend_top_k": recommender.recommend_top_k,
    "recommend_for_requests": recommender.recommend_for_requests,
    "evaluate_search_ranking": ranking.evaluate_search_ranking,
    "hotel_history_features": ranking.hotel_history_features,
    "recommend_cold_requests": ranking.recommend_cold_requests,
    "price_bargains": prices.price_bargains,
    "rate_newest_month": scaling.rate_newest_month,
    "similar_hotels": similar.similar_hotels,
}

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    columns, expected = duck_rows(data_dir, SQL[name])
    df = JOBS[name](spark, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), columns, expected)


def test_every_library_sql_entry_has_a_job():
    staged = {
        "holdout_complement", "load_sparse_rows_tsv", "overwrite_impressions_table", "append_impression_drops",
        "union_export_parts", "stream_load_impressions", "stream_score_impressions",
        "stream_global_mean_rating", "stream_destination_days", "stream_shown_hotels", "stream_recommend_requests",
    }
    assert set(SQL) - staged == set(JOBS)
