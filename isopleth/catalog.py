"""Registry of jobs, keyed by name. Each runs on a directory of tables as ``job(spark, data_dir)``."""

from isopleth.models import (
    attribution,
    readings,
    retraining,
    serving,
    stations,
    training,
    tuning,
)
from isopleth.plans.archive import deliveries, loading, upkeep
from isopleth.plans.conditions import bulletins, current, labels
from isopleth.plans.features import daily, hourly, preprocessing
from isopleth.plans.forecasts import explanation, published, seasonal, verification
from isopleth.plans.history import climate, heat, relations, requests, rollups
from isopleth.plans.monitoring import drift, gates, profiles, stored_metrics
from isopleth.streaming import days, intake, revisions, summaries

_JOBS = (
    loading.read_daily_csv,
    loading.read_hourly_csv,
    loading.fetch_append_archives,
    loading.ingest_api_responses,
    deliveries.load_landed_days,
    loading.api_response_problems,
    upkeep.clean_daily_archive,
    upkeep.merge_daily_updates,
    upkeep.refresh_daily_archive,
    upkeep.extract_recent_readings,
    climate.recent_weather_stats,
    climate.monthly_temp_range,
    climate.approx_monthly_range,
    climate.history_range,
    heat.heatwave_events,
    heat.hourly_hot_spells,
    relations.scatter_points,
    relations.measure_regressions,
    relations.approx_network_analogues,
    requests.history_listing,
    requests.history_rollup,
    requests.history_stats,
    requests.history_heatwaves,
    requests.explain_day,
    rollups.hourly_to_daily,
    rollups.hourly_calendar_rollup,
    rollups.wind_rose,
    bulletins.parse_wind_text,
    bulletins.classify_conditions,
    bulletins.bulletin_age,
    bulletins.bulletin_cards,
    current.current_conditions,
    current.today_summary,
    labels.daily_weather_bands,
    labels.rain_and_moon_labels,
    labels.comfort_scores,
    daily.calendar_features,
    daily.interpolate_daily,
    daily.temp_lag_features,
    daily.daily_feature_matrix,
    hourly.interpolate_hourly,
    hourly.hourly_window_features,
    hourly.compact_features,
    hourly.horizon_join,
    preprocessing.chronological_split,
    preprocessing.expanding_folds,
    preprocessing.screen_columns,
    preprocessing.encode_categories,
    preprocessing.preprocess_train_test,
    explanation.feature_contributions,
    explanation.top_drivers,
    explanation.forecast_waterfall,
    explanation.forecast_takeaway,
    explanation.analogue_days,
    explanation.forecast_deep_dive,
    explanation.deep_dive_captions,
    explanation.seasonal_deep_dive,
    published.forecast_outlook,
    published.forecast_cards,
    published.forecast_day_lookup,
    published.forecast_labels,
    seasonal.seasonal_forecast,
    seasonal.seasonal_backtest,
    verification.forecast_accuracy,
    verification.model_comparison,
    drift.drift_check,
    drift.monthly_drift,
    gates.quality_gate,
    gates.new_dates,
    gates.retrain_trigger,
    gates.retrain_due,
    profiles.missing_value_profile,
    profiles.distribution_profile,
    profiles.describe_daily,
    profiles.approx_hourly_profile,
    stored_metrics.latest_model_metrics,
    stored_metrics.stored_horizon_metrics,
    readings.train_hourly_models,
    readings.tune_hourly_models,
    readings.boost_with_early_stopping,
    retraining.retrain_on_new_data,
    retraining.retrain_overdue_stations,
    serving.forecast_five_days,
    stations.train_station_models,
    training.train_daily_models,
    training.score_history,
    attribution.explain_model_predictions,
    training.export_model_bundle,
    tuning.tune_daily_models,
    tuning.cross_validate_daily,
    days.stream_upsert_daily,
    intake.stream_ingest_drops,
    intake.stream_drop_repeats,
    revisions.stream_heatwaves,
    revisions.stream_forecast_refresh,
    revisions.stream_model_scoring,
    summaries.stream_hourly_to_daily,
    summaries.stream_current_conditions,
    summaries.stream_quality_gate,
    summaries.stream_drift_monitor,
)

JOBS = {job.__name__: job for job in _JOBS}
