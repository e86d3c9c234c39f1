"""DuckDB SQL reference queries that reproduce the run reporting jobs' results from the input tables."""


def _finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


CURRENT_RESULTS_FILE = "SELECT max(file_path) FROM run_metrics WHERE string_split(file_path, '/')[-1] ILIKE '%metrics%'"

METRIC_LOOKUP = f"""
SELECT ticker, ({CURRENT_RESULTS_FILE}) AS file_path, recorded.file_path IS NOT NULL AS has_metrics,
    {", ".join(f"{_finite_or_null(name)} AS {name}" for name in ("mape", "rmse", "mae", "r2_score"))}
FROM (SELECT DISTINCT ticker FROM price_bars)
LEFT JOIN (FROM run_metrics WHERE file_path = ({CURRENT_RESULTS_FILE})) AS recorded USING (ticker)
"""

RUN_SUMMARY = f"""
WITH files AS (
    SELECT file_path, count(*) AS n_assets, avg({_finite_or_null("mape")}) AS mean_mape, avg({_finite_or_null("rmse")}) AS mean_rmse,
        avg({_finite_or_null("mae")}) AS mean_mae, avg({_finite_or_null("r2_score")}) AS mean_r2,
        list(ticker ORDER BY mape, ticker) FILTER (isfinite(mape)) AS ranking
    FROM run_metrics GROUP BY file_path
)
SELECT * EXCLUDE (ranking), ranking[1] AS best_ticker, ranking[len(ranking) // 2 + 1] AS median_ticker,
    ranking[-1] AS worst_ticker
FROM files
"""

_N_EPOCHS = "greatest(len(loss), len(val_loss), 0)"

LOSS_HISTORY = f"""
SELECT ticker, member_no, epoch_no, {_finite_or_null("loss[epoch_no + 1]")} AS loss,
    {_finite_or_null("val_loss[epoch_no + 1]")} AS val_loss
FROM (SELECT *, unnest(range({_N_EPOCHS}))::INT AS epoch_no FROM training_logs)
"""

LOSS_CURVES = f"""
WITH picks AS (
    SELECT file_path, unnest(['best', 'median', 'worst']) AS role_name,
        unnest([best_ticker, median_ticker, worst_ticker]) AS ticker
    FROM ({RUN_SUMMARY}) WHERE file_path = ({CURRENT_RESULTS_FILE})
)
SELECT role_name, member_no, epoch_no, ticker, mape, loss, val_loss
FROM picks JOIN run_metrics USING (file_path, ticker) JOIN ({LOSS_HISTORY}) USING (ticker)
"""

EARLY_STOPPING_SUMMARY = f"""
WITH best AS (
    SELECT ticker, member_no, epoch_no AS best_epoch, val_loss AS best_val_loss, val_loss - loss AS loss_gap
    FROM ({LOSS_HISTORY}) WHERE val_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, member_no ORDER BY val_loss, epoch_no) = 1
)
SELECT ticker, member_no, {_N_EPOCHS}::INT AS n_epochs, best_epoch, best_val_loss, loss_gap,
    coalesce(n_epochs > best_epoch + 8, false) AS patience_exhausted,
    coalesce(len([entry FOR entry IN list_concat(loss, val_loss) IF NOT isfinite(entry)]) > 0, false) AS diverged
FROM training_logs LEFT JOIN best USING (ticker, member_no)
"""
