"""Input table schemas, keyed by table name."""

CANDLE = "open_price double, high_price double, low_price double, close_price double"
BARS = f"ticker string, trade_date date, {CANDLE}, volume bigint"
METRICS = "mape double, rmse double, mae double, r2_score double"

INPUT_SCHEMAS = {
    "assets": "ticker string, asset_class string, asset_name string",
    "asset_sectors": "ticker string, sector_name string, valid_from date",
    "price_bars": (
        f"ticker string, trade_date date, {CANDLE}, adj_close double, volume bigint, fetched_at timestamp"
    ),
    "headlines": (
        "headline_id bigint, publish_date int, headline_category string, headline_text string, "
        "received_at timestamp"
    ),
    "headline_labels": "headline_id bigint, reviewer string, sentiment_label string",
    "scorer_weights": "token string, w_positive double, w_negative double, w_neutral double",
    "macro_quotes": "series_name string, quote_date date, quote_value double, fetched_at timestamp",
    "landed_files": "file_path string, file_text string",
    "forecast_log": "ticker string, anchor_date date, member_no int, pred_return double, issued_at timestamp",
    "stored_models": (
        "ticker string, member_no int, lookback int, features array<string>, units_1 int, units_2 int, "
        "weights array<float>, trained_on date"
    ),
    "stored_scalers": "ticker string, feature_name string, feature_no int, center double, spread double",
    "training_logs": "ticker string, member_no int, loss array<double>, val_loss array<double>",
    "run_metrics": f"file_path string, ticker string, {METRICS}",
}
