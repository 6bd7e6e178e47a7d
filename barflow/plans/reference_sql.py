"""Reference SQL for the jobs, in DuckDB's dialect over the landed tables
(registered as views under their table names).

Each constant states independently of the Spark code what one job returns;
the test-suite runs both on small data and compares. Shared pieces are common
table expressions composed into the full statements.
"""

# Canonical bars: the latest delivery per session, NaN prices as NULL.
CANONICAL_CTE = """
canonical AS (
  SELECT symbol, trade_date,
         CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close,
         volume, fetched_at, source
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC) AS rn
        FROM daily_bars)
  WHERE rn = 1
)"""

# Indicators over canonical bars, then signal, levels and setup return.
ANALYSIS_STEPS = """,
l1 AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM canonical
),
l2 AS (
  SELECT *,
         close / NULLIF(prev_close, 0) - 1 AS daily_return,
         greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range,
         CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
         CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0.0 END AS loss
  FROM l1
),
l3 AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS sma_21,
    avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 79 PRECEDING AND CURRENT ROW) AS sma_80,
    avg(true_range) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr,
    avg(gain) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
    avg(loss) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss,
    avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS volume_avg_10
  FROM l2
),
l4 AS (
  SELECT *, 100 - 100 / (1 + avg_gain / NULLIF(avg_loss, 0)) AS rsi FROM l3
),
l5 AS (
  SELECT *,
    CASE WHEN coalesce(sma_21 > sma_80 AND close > sma_21 AND volume > volume_avg_10
                       AND close > prev_close AND rsi < 70, false) THEN 'Buy'
         WHEN coalesce(sma_21 < sma_80, false) THEN 'Sell' ELSE 'Hold' END AS signal,
    CASE WHEN coalesce(sma_21 > sma_80 AND close > sma_21 AND volume > volume_avg_10
                       AND printf('%.4f', close) > printf('%.4f', prev_close) AND rsi < 70, false) THEN 'Buy'
         WHEN coalesce(sma_21 < sma_80, false) THEN 'Sell' ELSE 'Hold' END AS signal_text
  FROM l4
),
analysis AS (
  SELECT *,
    close + 2 * atr AS target,
    close - 1.5 * atr AS stop_loss,
    CASE WHEN signal = 'Sell' AND lag(signal) OVER (PARTITION BY symbol ORDER BY trade_date) = 'Buy'
         THEN close / NULLIF(prev_close, 0) - 1 END AS setup_return
  FROM l5
)"""

ANALYSIS_CTE = CANONICAL_CTE + ANALYSIS_STEPS

# Report return from the forward-filled close, over canonical bars.
RETURNS_CTE = """,
filled AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_close,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_filled
  FROM analysis
),
returns AS (
  SELECT *, filled_close / NULLIF(prev_filled, 0) - 1 AS pct_return FROM filled
)"""

MERGE_BARS_UPSERT_SQL = "WITH " + CANONICAL_CTE + """
SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, source FROM canonical"""

ANALYZE_BARS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, low, high, open, close, sma_21, sma_80, signal, daily_return, atr, rsi,
       target, stop_loss, setup_return FROM analysis"""

SMA_21_80_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, close, sma_21, sma_80 FROM analysis"""

DAILY_RETURN_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, close, daily_return FROM analysis"""

ATR_14_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, true_range, atr FROM analysis"""

RSI_14_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, avg_gain, avg_loss, rsi FROM analysis"""

VOLUME_AVERAGE_10_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, volume, volume_avg_10 FROM analysis"""

SIGNALS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, signal FROM analysis"""

SIGNALS_TEXT_COMPARE_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, signal_text AS signal FROM analysis"""

ATR_LEVELS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, close, atr, target, stop_loss FROM analysis"""

SETUP_RETURN_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, signal, setup_return FROM analysis"""

PCT_RETURN_SQL = "WITH " + ANALYSIS_CTE + RETURNS_CTE + """
SELECT symbol, trade_date, close, pct_return FROM returns"""

LATEST_SIGNALS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, close, signal, rsi, atr, target, stop_loss
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM analysis)
WHERE rn = 1"""


def backtest_steps(source: str, key: str = "symbol", tm: str = "10.0", sm: str = "5.0") -> str:
    """Plain (unpruned) first-touch join over every later bar of the series."""
    return f""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY trade_date) AS idx,
         count(*) OVER (PARTITION BY {key}) AS n,
         last_value(trade_date) OVER (PARTITION BY {key} ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_date,
         last_value(close) OVER (PARTITION BY {key} ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close
  FROM {source}
),
entries AS (
  SELECT {key}, trade_date AS entry_date, idx AS entry_idx, close AS entry_price,
         close * (1 + CAST({tm} AS DOUBLE) * atr / NULLIF(close, 0)) AS target,
         close * (1 - CAST({sm} AS DOUBLE) * atr / NULLIF(close, 0)) AS stop,
         last_date, last_close
  FROM numbered WHERE signal = 'Buy' AND idx < n
),
exits AS (
  SELECT e.{key}, e.entry_idx, min(b.idx) AS exit_idx
  FROM entries e JOIN numbered b
    ON b.{key} = e.{key} AND b.idx > e.entry_idx AND (b.high >= e.target OR b.low <= e.stop)
  GROUP BY e.{key}, e.entry_idx
),
trades AS (
  SELECT e.{key}, e.entry_date, e.entry_price, e.target, e.stop,
         coalesce(b.trade_date, e.last_date) AS exit_date,
         CAST(CASE WHEN x.exit_idx IS NULL THEN 0 WHEN b.high >= e.target THEN 1 ELSE -1 END AS INTEGER) AS outcome,
         CASE WHEN x.exit_idx IS NULL THEN (e.last_close - e.entry_price) / NULLIF(e.entry_price, 0)
              WHEN b.high >= e.target THEN (e.target - e.entry_price) / NULLIF(e.entry_price, 0)
              ELSE (e.stop - e.entry_price) / NULLIF(e.entry_price, 0) END AS trade_return
  FROM entries e LEFT JOIN exits x USING ({key}, entry_idx)
  LEFT JOIN numbered b ON b.{key} = e.{key} AND b.idx = x.exit_idx
),
results AS (
  SELECT {key}, exit_date, arg_max_null(outcome, entry_date) AS outcome,
         arg_max_null(trade_return, entry_date) AS trade_return
  FROM trades GROUP BY {key}, exit_date
),
ledger AS (
  SELECT b.{key}, b.trade_date, b.signal, b.close,
         CAST(coalesce(r.outcome, 0) AS INTEGER) AS outcome,
         CASE WHEN r.outcome IS NULL THEN 0.0 ELSE r.trade_return END AS trade_return,
         CASE WHEN b.signal = 'Buy' AND b.idx < b.n THEN b.close ELSE 0.0 END AS entry_price
  FROM numbered b LEFT JOIN results r ON r.{key} = b.{key} AND r.exit_date = b.trade_date
)"""


def backtest_cte(tm: float = 10.0, sm: float = 5.0) -> str:
    """The backtest of every symbol over its whole history."""
    return ANALYSIS_CTE + backtest_steps("analysis", "symbol", repr(tm), repr(sm))


def metrics_select(source: str, keys: str = "symbol") -> str:
    return f"""
SELECT {keys}, total_trades, win_trades, loss_trades, open_trades,
       coalesce(CAST(win_trades AS DOUBLE) / NULLIF(total_trades, 0) * 100, 0.0) AS win_rate,
       avg_win, avg_loss,
       CASE WHEN loss_trades > 0 THEN abs(avg_win * win_trades / NULLIF(avg_loss * loss_trades, 0))
            ELSE 'Infinity'::DOUBLE END AS profit_factor,
       total_return, total_return / NULLIF(total_trades, 0) AS avg_trade_return
FROM (
  SELECT {keys}, CAST(coalesce(sum(abs(outcome)), 0) AS BIGINT) AS total_trades,
         count(*) FILTER (WHERE outcome = 1) AS win_trades,
         count(*) FILTER (WHERE outcome = -1) AS loss_trades,
         count(*) FILTER (WHERE outcome = 0) AS open_trades,
         avg(trade_return) FILTER (WHERE outcome = 1) AS avg_win,
         avg(trade_return) FILTER (WHERE outcome = -1) AS avg_loss,
         coalesce(sum(trade_return), 0.0) AS total_return
  FROM {source} GROUP BY {keys}
)"""


BACKTEST_ENTRIES_SQL = "WITH " + backtest_cte() + """
SELECT symbol, entry_date, entry_price, target, stop FROM entries"""

FIRST_TOUCH_EXITS_SQL = "WITH " + backtest_cte() + """
SELECT symbol, entry_date, exit_date, outcome FROM trades WHERE outcome <> 0"""

BACKTEST_TRADES_SQL = "WITH " + backtest_cte() + """
SELECT * FROM trades"""

BACKTEST_TRADES_TIGHT_SQL = "WITH " + backtest_cte(1.0, 0.5) + """
SELECT * FROM trades"""

BACKTEST_LEDGER_SQL = "WITH " + backtest_cte() + """
SELECT * FROM ledger"""

BACKTEST_METRICS_SQL = "WITH " + backtest_cte() + metrics_select("ledger")

BACKTEST_METRICS_BY_TRADE_SQL = "WITH " + backtest_cte() + metrics_select("trades")

BACKTEST_UNIVERSE_METRICS_SQL = "WITH " + backtest_cte() + """,
pooled AS (SELECT 'all' AS grp, * FROM ledger),
syms AS (SELECT count(DISTINCT symbol) AS symbols FROM ledger),
m AS (""" + metrics_select("pooled", "grp") + """)
SELECT symbols, total_trades, win_trades, loss_trades, open_trades, win_rate, avg_win, avg_loss,
       profit_factor, total_return, avg_trade_return FROM m, syms"""

# Each stored backtest request as a series of its own.
REQUESTED_BACKTESTS_CTE = ANALYSIS_CTE + """,
asked AS (
  SELECT r.request_id, coalesce(r.target_mult, 10.0) AS tm, coalesce(r.stop_mult, 5.0) AS sm, a.*
  FROM report_requests r JOIN analysis a ON a.symbol = upper(trim(r.symbol))
   AND a.trade_date >= coalesce(r.start_date, a.trade_date) AND a.trade_date <= coalesce(r.end_date, a.trade_date)
  WHERE r.section = 'backtest'
)""" + backtest_steps("asked", "request_id", "tm", "sm") + """,
answered AS (""" + metrics_select("ledger", "request_id") + """),
shown AS (
  SELECT request_id, any_value(symbol) AS symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
         100.0 * count(*) FILTER (WHERE signal = 'Buy') / count(*) AS buy_pct,
         100.0 * count(*) FILTER (WHERE signal = 'Sell') / count(*) AS sell_pct,
         100.0 * count(*) FILTER (WHERE signal = 'Hold') / count(*) AS hold_pct
  FROM asked GROUP BY request_id
)"""

SERVE_BACKTEST_REQUESTS_SQL = "WITH " + REQUESTED_BACKTESTS_CTE + """
SELECT request_id, symbol, total_trades, win_trades, loss_trades, win_rate, avg_win, avg_loss,
       profit_factor, total_return, avg_trade_return FROM answered JOIN shown USING (request_id)"""


def percent_sql(value: str, scale: int = 100) -> str:
    return f"coalesce(printf('%.2f', {value} * {scale}) || '%', 'N/A')"


SERVE_BACKTEST_PAGES_SQL = "WITH " + REQUESTED_BACKTESTS_CTE + f"""
SELECT request_id, symbol, first_date, last_date, buy_pct, sell_pct, hold_pct,
       CAST(total_trades AS VARCHAR) AS total_trades_text, {percent_sql("win_rate", 1)} AS win_rate_text,
       {percent_sql("avg_trade_return")} AS avg_trade_return_text, {percent_sql("avg_win")} AS avg_win_text,
       {percent_sql("avg_loss")} AS avg_loss_text, {percent_sql("total_return")} AS total_return_text
FROM answered JOIN shown USING (request_id)"""

BACKTEST_REPORT_TEXT_SQL = "WITH " + backtest_cte() + ", answered AS (" + metrics_select("ledger") + f""")
SELECT symbol, CAST(total_trades AS VARCHAR) AS total_trades_text, {percent_sql("win_rate", 1)} AS win_rate_text,
       {percent_sql("avg_trade_return")} AS avg_trade_return_text, {percent_sql("avg_win")} AS avg_win_text,
       {percent_sql("avg_loss")} AS avg_loss_text, {percent_sql("total_return")} AS total_return_text
FROM answered"""

PER_SYMBOL_CTE = ANALYSIS_CTE + RETURNS_CTE + """,
per_symbol AS (
  SELECT symbol, coalesce(sum(pct_return), 0.0) * 100 AS return_pct,
         stddev_samp(pct_return) * 100 AS volatility_pct,
         count(*) FILTER (WHERE signal = 'Buy') AS buys,
         count(*) AS rows
  FROM returns GROUP BY symbol
)"""

RECORD_COUNT_SQL = "WITH " + CANONICAL_CTE + """
SELECT count(*) AS total_records, count(DISTINCT symbol) AS symbols FROM canonical"""

SYMBOL_PERFORMANCE_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT symbol, return_pct FROM per_symbol"""

SYMBOL_VOLATILITY_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT symbol, volatility_pct FROM per_symbol"""

AVERAGE_VOLATILITY_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT avg(volatility_pct) AS avg_volatility_pct FROM per_symbol"""

BUY_COUNTS_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT symbol, buys FROM per_symbol WHERE buys > 0"""

SIGNAL_DISTRIBUTION_SQL = "WITH " + ANALYSIS_CTE + """
SELECT signal, count(*) AS rows FROM analysis GROUP BY signal ORDER BY rows DESC, signal"""

BEST_PERFORMER_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT symbol, return_pct FROM per_symbol ORDER BY return_pct DESC, symbol LIMIT 1"""

WORST_PERFORMER_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT symbol, return_pct FROM per_symbol ORDER BY return_pct ASC, symbol LIMIT 1"""

MOST_BUYS_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT symbol, buys FROM per_symbol WHERE buys > 0 ORDER BY buys DESC, symbol LIMIT 1"""

RETURN_VOLATILITY_RANKING_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT p.symbol, p.return_pct, p.volatility_pct,
       1 + (SELECT count(*) FROM per_symbol q WHERE q.return_pct > p.return_pct) AS return_rank,
       CASE WHEN p.volatility_pct IS NULL THEN NULL ELSE
         1 + (SELECT count(*) FROM per_symbol q WHERE q.volatility_pct > p.volatility_pct) END AS volatility_rank
FROM per_symbol p"""

OVERVIEW_GAUGE_BOUNDS_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT max(return_pct) * 1.1 AS return_max, min(return_pct) * 1.1 AS return_min,
       max(volatility_pct) * 1.1 AS volatility_max,
       max(buys) FILTER (WHERE buys > 0) * 1.1 AS buys_max
FROM per_symbol"""

MARKET_OVERVIEW_SQL = "WITH " + PER_SYMBOL_CTE + """,
sig AS (SELECT count(*) FILTER (WHERE signal = 'Buy') AS buy_rows,
               count(*) FILTER (WHERE signal = 'Hold') AS hold_rows,
               count(*) FILTER (WHERE signal = 'Sell') AS sell_rows, count(*) AS total_records
        FROM analysis),
b AS (SELECT symbol AS best_symbol, return_pct AS best_return_pct FROM per_symbol ORDER BY return_pct DESC, symbol LIMIT 1),
w AS (SELECT symbol AS worst_symbol, return_pct AS worst_return_pct FROM per_symbol ORDER BY return_pct, symbol LIMIT 1),
m AS (SELECT symbol AS most_buys_symbol, buys AS most_buys FROM per_symbol WHERE buys > 0 ORDER BY buys DESC, symbol LIMIT 1),
v AS (SELECT avg(volatility_pct) AS avg_volatility_pct FROM per_symbol)
SELECT total_records, best_symbol, best_return_pct, worst_symbol, worst_return_pct, avg_volatility_pct,
       most_buys_symbol, most_buys, buy_rows, hold_rows, sell_rows
FROM sig CROSS JOIN b CROSS JOIN w CROSS JOIN v LEFT JOIN m ON true"""

SECTOR_PERFORMANCE_SQL = "WITH " + PER_SYMBOL_CTE + """
SELECT t.sector, count(*) AS symbols, avg(p.return_pct) AS avg_return_pct, sum(p.buys) AS buy_rows
FROM per_symbol p LEFT JOIN tickers t ON t.symbol = p.symbol GROUP BY t.sector"""

HISTORY_DAILY_SQL = "WITH " + ANALYSIS_CTE + RETURNS_CTE + """
SELECT symbol, trade_date, close, sma_21, sma_80, pct_return, signal FROM returns
ORDER BY symbol, trade_date DESC"""


def resample_sql(label_expr: str, label: str, spine: str) -> str:
    """Buckets with per-column latest non-NULL values, summed returns, and an
    explicit calendar spine from the first to the last bucket."""
    return "WITH " + ANALYSIS_CTE + RETURNS_CTE + f""",
labelled AS (SELECT *, {label_expr} AS bucket FROM returns),
agg AS (
  SELECT symbol, bucket,
         arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close,
         arg_max(sma_21, trade_date) FILTER (WHERE sma_21 IS NOT NULL) AS sma_21,
         arg_max(sma_80, trade_date) FILTER (WHERE sma_80 IS NOT NULL) AS sma_80,
         arg_max(signal, trade_date) FILTER (WHERE signal IS NOT NULL) AS signal,
         coalesce(sum(pct_return), 0.0) AS pct_return
  FROM labelled GROUP BY symbol, bucket
),
bounds AS (SELECT symbol, min(bucket) AS lo, max(bucket) AS hi FROM agg GROUP BY symbol),
spine AS ({spine})
SELECT s.symbol, s.bucket AS {label}, a.close, a.sma_21, a.sma_80, coalesce(a.pct_return, 0.0) AS pct_return, a.signal
FROM spine s LEFT JOIN agg a ON a.symbol = s.symbol AND a.bucket = s.bucket
ORDER BY s.symbol, s.bucket DESC"""


HISTORY_WEEKLY_SQL = resample_sql(
    "trade_date + CAST((8 - isodow(trade_date)) % 7 AS INTEGER)", "week_end",
    "SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS bucket FROM bounds")

HISTORY_MONTHLY_SQL = resample_sql(
    "last_day(trade_date)", "month_end",
    "SELECT symbol, last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), "
    "INTERVAL 1 MONTH)) AS DATE)) AS bucket FROM bounds")

PRICE_SERIES_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, 'close' AS indicator, close AS value FROM analysis
UNION ALL SELECT symbol, trade_date, 'sma_21', sma_21 FROM analysis
UNION ALL SELECT symbol, trade_date, 'sma_80', sma_80 FROM analysis"""

SYMBOL_CATALOG_SQL = "WITH " + CANONICAL_CTE + """
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars
FROM canonical GROUP BY symbol"""

# Classified responses and their typed date entries.
PAYLOAD_CTE = """
classified AS (
  SELECT *, upper(trim(symbol)) AS sym,
    CASE WHEN http_status IS NULL THEN 'no_response'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN payload IS NULL OR regexp_full_match(payload, '\\s*') THEN 'empty'
         WHEN NOT json_valid(payload) THEN 'invalid_json'
         WHEN json_type(payload) = 'OBJECT'
              AND json_type(payload, '$."Time Series (Daily)"') = 'OBJECT'
              AND len(json_keys(payload, '$."Time Series (Daily)"')) > 0 THEN NULL
         WHEN json_type(payload) = 'OBJECT' AND (json_exists(payload, '$."Note"')
              OR json_exists(payload, '$."Information"') OR json_exists(payload, '$."Error Message"'))
              THEN 'provider_message'
         ELSE 'no_series' END AS reason
  FROM quote_payloads
),
good AS (SELECT * FROM classified WHERE reason IS NULL),
keyed AS (
  SELECT payload_id, sym AS symbol, requested_at,
         unnest(json_keys(payload, '$."Time Series (Daily)"')) AS date_key, payload
  FROM good
),
raw AS (
  SELECT payload_id, symbol, requested_at, date_key,
    json_extract_string(payload, '$."Time Series (Daily)"."' || date_key || '"."1. open"') AS raw_open,
    json_extract_string(payload, '$."Time Series (Daily)"."' || date_key || '"."2. high"') AS raw_high,
    json_extract_string(payload, '$."Time Series (Daily)"."' || date_key || '"."3. low"') AS raw_low,
    json_extract_string(payload, '$."Time Series (Daily)"."' || date_key || '"."4. close"') AS raw_close,
    json_extract_string(payload, '$."Time Series (Daily)"."' || date_key || '"."5. volume"') AS raw_volume
  FROM keyed
),
typed AS (
  SELECT payload_id, symbol, requested_at, date_key,
    CASE WHEN regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_key AS DATE) END AS trade_date,
    CASE WHEN isfinite(TRY_CAST(raw_open AS DOUBLE)) THEN TRY_CAST(raw_open AS DOUBLE) END AS open,
    CASE WHEN isfinite(TRY_CAST(raw_high AS DOUBLE)) THEN TRY_CAST(raw_high AS DOUBLE) END AS high,
    CASE WHEN isfinite(TRY_CAST(raw_low AS DOUBLE)) THEN TRY_CAST(raw_low AS DOUBLE) END AS low,
    CASE WHEN isfinite(TRY_CAST(raw_close AS DOUBLE)) THEN TRY_CAST(raw_close AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(trim(raw_volume), '[+-]?[0-9]+') THEN TRY_CAST(trim(raw_volume) AS BIGINT)
         WHEN isfinite(TRY_CAST(raw_volume AS DOUBLE)) AND abs(TRY_CAST(raw_volume AS DOUBLE)) < 9.0e18
              AND TRY_CAST(raw_volume AS DOUBLE) = floor(TRY_CAST(raw_volume AS DOUBLE))
              THEN CAST(TRY_CAST(raw_volume AS DOUBLE) AS BIGINT) END AS volume,
    raw_open, raw_high, raw_low, raw_close, raw_volume
  FROM raw
)"""

PARSE_DAILY_SERIES_SQL = "WITH " + PAYLOAD_CTE + """
SELECT payload_id, symbol, date_key, trade_date, open, high, low, close, volume FROM typed"""

INGEST_CTE = PAYLOAD_CTE + """,
ingested AS (
  SELECT symbol, trade_date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY requested_at DESC, payload_id DESC) AS rn
    FROM typed WHERE trade_date IS NOT NULL) WHERE rn = 1
)"""

INGEST_PAYLOADS_SQL = "WITH " + INGEST_CTE + """
SELECT * FROM ingested"""

PAYLOAD_FAILURES_SQL = "WITH " + PAYLOAD_CTE + """
SELECT payload_id, sym AS symbol, requested_at, attempt, reason FROM classified WHERE reason IS NOT NULL"""

QUOTE_VALUE_ERRORS_SQL = "WITH " + PAYLOAD_CTE + """
SELECT payload_id, date_key, 'open' AS field, raw_open AS raw_value FROM typed WHERE open IS NULL
UNION ALL SELECT payload_id, date_key, 'high', raw_high FROM typed WHERE high IS NULL
UNION ALL SELECT payload_id, date_key, 'low', raw_low FROM typed WHERE low IS NULL
UNION ALL SELECT payload_id, date_key, 'close', raw_close FROM typed WHERE close IS NULL
UNION ALL SELECT payload_id, date_key, 'volume', raw_volume FROM typed WHERE volume IS NULL
UNION ALL SELECT payload_id, date_key, 'date', date_key FROM typed WHERE trade_date IS NULL"""

LATEST_PAYLOAD_PER_SYMBOL_SQL = "WITH " + PAYLOAD_CTE + """,
spans AS (SELECT payload_id, count(*) AS entries, min(trade_date) AS first_date, max(trade_date) AS last_date
          FROM typed GROUP BY payload_id),
latest AS (SELECT *, row_number() OVER (PARTITION BY sym ORDER BY requested_at DESC, payload_id DESC) AS rn FROM good)
SELECT l.sym AS symbol, l.payload_id, l.requested_at, l.output_size, s.entries, s.first_date, s.last_date
FROM latest l JOIN spans s USING (payload_id) WHERE rn = 1"""

FETCH_OUTCOMES_SQL = "WITH " + PAYLOAD_CTE + """
SELECT sym AS symbol, count(*) AS attempts,
       count(*) FILTER (WHERE reason IS NULL) AS ok,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS http_failed,
       count(*) FILTER (WHERE http_status = 200 AND reason IS NOT NULL) AS bad_body,
       max(attempt) AS max_attempt,
       max(requested_at) FILTER (WHERE reason IS NULL) AS last_ok_at
FROM classified GROUP BY sym"""

MERGE_PAYLOAD_BARS_SQL = "WITH " + PAYLOAD_CTE + """,
cands AS (
  SELECT symbol, trade_date, open, high, low, close, volume, fetched_at AS delivered_at, 'feed' AS origin,
         1 AS origin_rank, CAST(NULL AS BIGINT) AS payload_id FROM daily_bars
  UNION ALL
  SELECT symbol, trade_date, open, high, low, close, volume, requested_at, 'payload', 0, payload_id
  FROM typed WHERE trade_date IS NOT NULL
)
SELECT symbol, trade_date,
       CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS open,
       CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS high,
       CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS low,
       CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close,
       volume, delivered_at, origin
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
        ORDER BY delivered_at DESC, origin_rank DESC, payload_id DESC NULLS LAST) AS rn FROM cands)
WHERE rn = 1"""

PAYLOAD_BAR_RECONCILE_SQL = "WITH " + INGEST_CTE + "," + CANONICAL_CTE + """
SELECT i.symbol, i.trade_date, i.close AS payload_close, c.close AS feed_close,
       i.volume AS payload_volume, c.volume AS feed_volume
FROM ingested i JOIN canonical c USING (symbol, trade_date)
WHERE (i.close IS NULL) <> (c.close IS NULL)
   OR abs(i.close - c.close) > 1e-9 * greatest(abs(i.close), abs(c.close))
   OR i.volume IS DISTINCT FROM c.volume"""

BLOCKS_CTE = ANALYSIS_CTE + """,
flagged AS (
  SELECT *, coalesce(signal IS DISTINCT FROM lag(signal) OVER (PARTITION BY symbol ORDER BY trade_date), true)
            AND (lag(signal) OVER (PARTITION BY symbol ORDER BY trade_date) IS NOT NULL
                 OR row_number() OVER (PARTITION BY symbol ORDER BY trade_date) = 1) AS signal_change
  FROM analysis
),
blocks AS (
  SELECT *, sum(CAST(signal_change AS BIGINT)) OVER (PARTITION BY symbol ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_num FROM flagged
),
priced AS (
  SELECT *,
    first_value(CASE WHEN signal = 'Buy' THEN close END IGNORE NULLS) OVER (PARTITION BY symbol, block_num
        ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS buy_price,
    last_value(CASE WHEN signal = 'Sell' THEN close END IGNORE NULLS) OVER (PARTITION BY symbol, block_num
        ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sell_price
  FROM blocks
)"""

SIGNAL_BLOCKS_SQL = "WITH " + BLOCKS_CTE + """
SELECT symbol, trade_date, signal, signal_change, block_num, buy_price, sell_price FROM priced"""

SIGNAL_SHARE_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, signal, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY symbol) AS share_pct
FROM analysis GROUP BY symbol, signal"""

SIGNAL_TRANSITIONS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT from_signal, to_signal, count(*) AS transitions FROM (
  SELECT lag(signal) OVER (PARTITION BY symbol ORDER BY trade_date) AS from_signal, signal AS to_signal,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM analysis)
WHERE rn > 1 GROUP BY from_signal, to_signal"""

SIGNAL_RUN_LENGTHS_SQL = "WITH " + BLOCKS_CTE + """
SELECT signal, run_length, count(*) AS runs FROM (
  SELECT symbol, block_num, any_value(signal) AS signal, count(*) AS run_length FROM blocks GROUP BY symbol, block_num)
GROUP BY signal, run_length"""

QUARANTINE_BAD_BARS_SQL = "WITH " + CANONICAL_CTE + """
SELECT symbol, trade_date, rule FROM (
  SELECT symbol, trade_date, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    WHEN high < low THEN 'high_below_low'
    WHEN open > high OR open < low OR close > high OR close < low THEN 'outside_range'
    WHEN volume IS NULL THEN 'missing_volume'
    WHEN volume < 0 THEN 'negative_volume'
    WHEN isodow(trade_date) IN (6, 7) THEN 'weekend'
    WHEN trade_date > CAST(timezone('UTC', fetched_at) AS DATE) THEN 'future_date' END AS rule
  FROM canonical) WHERE rule IS NOT NULL"""

BAR_REVISIONS_SQL = """
WITH versions AS (
  SELECT symbol, trade_date, count(*) AS versions FROM (
    SELECT DISTINCT symbol, trade_date, CAST(open AS VARCHAR) o, CAST(high AS VARCHAR) h, CAST(low AS VARCHAR) l,
           CAST(close AS VARCHAR) c, volume FROM daily_bars) GROUP BY symbol, trade_date
),
ends AS (
  SELECT symbol, trade_date, count(*) AS deliveries, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
         arg_min_null(CAST(close AS VARCHAR), fetched_at) AS c0, arg_max_null(CAST(close AS VARCHAR), fetched_at) AS c1,
         arg_min_null(volume, fetched_at) AS v0, arg_max_null(volume, fetched_at) AS v1
  FROM daily_bars GROUP BY symbol, trade_date
)
SELECT v.symbol, v.trade_date, v.versions, e.deliveries, e.first_fetched_at, e.last_fetched_at,
       e.c0 IS DISTINCT FROM e.c1 AS close_changed, e.v0 IS DISTINCT FROM e.v1 AS volume_changed
FROM versions v JOIN ends e USING (symbol, trade_date) WHERE v.versions > 1"""

LATE_BARS_SQL = """
WITH d AS (SELECT DISTINCT symbol, trade_date, fetched_at, source FROM daily_bars),
m AS (SELECT symbol, trade_date, max(fetched_at) AS latest FROM daily_bars GROUP BY symbol, trade_date)
SELECT d.symbol, d.trade_date, d.fetched_at, d.source,
       (epoch_us(d.fetched_at) - (epoch_us(CAST(d.trade_date AS TIMESTAMP)) + CAST(75600000000 AS BIGINT))) / 86400000000.0 AS lateness_days,
       d.fetched_at = m.latest AS current
FROM d JOIN m USING (symbol, trade_date)
WHERE (epoch_us(d.fetched_at) - (epoch_us(CAST(d.trade_date AS TIMESTAMP)) + CAST(75600000000 AS BIGINT))) / 86400000000.0 > 3"""

UNIVERSE_COVERAGE_SQL = "WITH " + CANONICAL_CTE + """,
held AS (SELECT symbol, count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date
         FROM canonical GROUP BY symbol)
SELECT coalesce(t.symbol, h.symbol) AS symbol, t.tracked, coalesce(h.bars, 0) AS bars, h.first_date, h.last_date
FROM tickers t FULL OUTER JOIN held h ON t.symbol = h.symbol
WHERE t.tracked OR h.symbol IS NOT NULL"""

BAR_GAPS_SQL = "WITH " + CANONICAL_CTE + """,
wk AS (SELECT symbol, trade_date FROM canonical WHERE isodow(trade_date) < 6),
span AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM wk GROUP BY symbol),
days AS (SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
traded AS (SELECT DISTINCT trade_date FROM wk)
SELECT days.symbol, days.d AS missing_date, days.d NOT IN (SELECT trade_date FROM traded) AS market_wide
FROM days
WHERE isodow(days.d) < 6 AND days.d > (SELECT lo FROM span s WHERE s.symbol = days.symbol)
  AND days.d < (SELECT hi FROM span s WHERE s.symbol = days.symbol)
  AND NOT EXISTS (SELECT 1 FROM wk WHERE wk.symbol = days.symbol AND wk.trade_date = days.d)"""

RECENT_CTE = ANALYSIS_CTE + """,
as_of_t AS (SELECT epoch_us(CAST(max(trade_date) + 1 AS TIMESTAMP)) + CAST(43200000000 AS BIGINT) AS as_of_us FROM canonical),
recent AS (
  SELECT trade_date, symbol, close FROM analysis, as_of_t
  WHERE signal = 'Buy' AND epoch_us(CAST(trade_date AS TIMESTAMP)) >= as_of_us - CAST(15 * 86400 AS BIGINT) * 1000000
)"""

RECENT_ENTRIES_SQL = "WITH " + RECENT_CTE + """
SELECT * FROM recent ORDER BY trade_date DESC, symbol LIMIT 10"""

RECENT_ENTRIES_ALL_SQL = "WITH " + RECENT_CTE + """
SELECT * FROM recent ORDER BY trade_date DESC, symbol"""

SERVE_RECENT_REQUESTS_SQL = "WITH " + ANALYSIS_CTE + """,
reqs AS (SELECT request_id, epoch_us(requested_at) - CAST(coalesce(lookback_days, 15) AS BIGINT) * 86400000000 AS cutoff
         FROM report_requests WHERE section = 'recent_entries'),
hits AS (
  SELECT r.request_id, a.trade_date, a.symbol, a.close,
         row_number() OVER (PARTITION BY r.request_id ORDER BY a.trade_date DESC, a.symbol) AS rank
  FROM reqs r JOIN analysis a ON a.signal = 'Buy' AND epoch_us(CAST(a.trade_date AS TIMESTAMP)) >= r.cutoff
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, trade_date, symbol, close FROM hits WHERE rank <= 10"""

REFRESH_TABLES_SQL = "WITH " + INGEST_CTE + "," + ANALYSIS_CTE.replace(
    CANONICAL_CTE + ",", "").replace("FROM canonical", "FROM ingested") + """
SELECT symbol, trade_date, low, high, open, close, sma_21, sma_80, signal, daily_return, atr, rsi,
       target, stop_loss, setup_return FROM analysis"""

STREAM_BUY_ALERTS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, close, atr, target, stop_loss FROM analysis WHERE signal = 'Buy'"""

SIGNAL_POINTS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT symbol, trade_date, close, signal FROM analysis
ORDER BY symbol, trade_date DESC"""

# The analysis steps over bars restated for the current split notices.
ADJUSTED_CTE = "unadjusted AS (WITH " + CANONICAL_CTE + """ SELECT * FROM canonical),
notices AS (
  SELECT symbol, ex_date, ratio FROM splits
  QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY announced_at DESC, split_id DESC) = 1
),
counted AS (
  SELECT n.* FROM notices n JOIN (SELECT symbol, max(trade_date) AS last_bar FROM unadjusted GROUP BY symbol) b
    ON n.symbol = b.symbol AND n.ex_date <= b.last_bar
  WHERE isfinite(n.ratio) AND n.ratio > 0
),
factors AS (
  SELECT u.symbol, u.trade_date,
         coalesce(product(c.ratio) FILTER (WHERE c.ex_date > u.trade_date), 1) AS factor,
         max(c.ratio) FILTER (WHERE c.ex_date = u.trade_date) AS today
  FROM unadjusted u LEFT JOIN counted c ON c.symbol = u.symbol
  GROUP BY u.symbol, u.trade_date
),
canonical AS (
  SELECT symbol, trade_date, factor, open / factor / coalesce(today, 1) AS open, low / factor AS low, close / factor AS close,
         CASE WHEN today IS NULL THEN high / factor
              WHEN high / today < close THEN close / factor ELSE high / factor / today END AS high,
         volume * factor AS volume
  FROM unadjusted JOIN factors USING (symbol, trade_date)
)""" + ANALYSIS_STEPS + """,
priced AS (
  SELECT *, last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
              PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM analysis
)"""

SPLIT_ADJUSTED_ANALYSIS_SQL = "WITH " + ADJUSTED_CTE + """
SELECT symbol, trade_date, low, high, open, close, sma_21, sma_80, signal, daily_return, atr, rsi,
       target, stop_loss, setup_return, factor FROM analysis"""

SYMBOL_DRAWDOWN_SQL = "WITH " + ADJUSTED_CTE + """,
pairs AS (
  SELECT a.symbol, a.trade_date AS peak_date, b.trade_date AS trough_date, 1 - b.price / a.price AS fall
  FROM priced a JOIN priced b ON a.symbol = b.symbol AND a.trade_date < b.trade_date AND b.price < a.price * (1 - 1e-9)
),
deepest AS (SELECT symbol, max(fall) AS fall FROM pairs GROUP BY symbol),
first_pair AS (
  SELECT p.symbol, p.peak_date, p.trough_date FROM pairs p JOIN deepest d ON p.symbol = d.symbol AND p.fall >= d.fall * (1 - 1e-9)
  QUALIFY row_number() OVER (PARTITION BY p.symbol ORDER BY p.trough_date, p.peak_date) = 1
)
SELECT s.symbol, CASE WHEN s.prices > 0 THEN 100 * coalesce(d.fall, 0) END AS drawdown_pct, f.peak_date, f.trough_date
FROM (SELECT symbol, count(price) AS prices FROM priced GROUP BY symbol) s
LEFT JOIN deepest d USING (symbol) LEFT JOIN first_pair f USING (symbol)"""

SIGNAL_FORWARD_RETURNS_SQL = "WITH " + ADJUSTED_CTE + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n FROM priced),
changes AS (
  SELECT a.signal, h.horizon, b.price / a.price - 1 AS change
  FROM numbered a CROSS JOIN (VALUES (1), (5), (21), (80)) h(horizon)
  JOIN numbered b ON b.symbol = a.symbol AND b.n = a.n + h.horizon
  WHERE a.price IS NOT NULL
)
SELECT coalesce(signal, 'All') AS signal, horizon, count(*) AS observations, avg(change) AS mean_return,
       100.0 * count(*) FILTER (WHERE change > 1e-9) / count(*) AS up_pct
FROM changes GROUP BY GROUPING SETS ((signal, horizon), (horizon))"""

FETCH_PLAN_SQL = "WITH held AS (" + INGEST_PAYLOADS_SQL + """),
last_held AS (SELECT symbol, max(trade_date) AS last_date FROM held GROUP BY symbol),
behind AS (
  SELECT t.symbol, h.last_date,
         (SELECT count(DISTINCT b.trade_date) FROM daily_bars b
          WHERE isodow(b.trade_date) <= 5 AND b.trade_date <= coalesce(t.delisted_on, DATE '9999-12-31')
            AND b.trade_date >= coalesce(h.last_date + 1, t.listed_on)) AS sessions_behind
  FROM tickers t LEFT JOIN last_held h USING (symbol) WHERE t.tracked
)
SELECT *, CASE WHEN sessions_behind = 0 THEN 'none'
               WHEN last_date IS NOT NULL AND sessions_behind <= 100 THEN 'compact' ELSE 'full' END AS output_size
FROM behind"""


def setting_sql(fast: int, slow: int, limit: int) -> str:
    """One row of the comparison of signal settings."""
    above = lambda a, b: f"{a} - {b} > 1e-9 * greatest(abs({a}), abs({b}))"
    steps = ANALYSIS_CTE.replace("BETWEEN 20 PRECEDING", f"BETWEEN {fast - 1} PRECEDING").replace("BETWEEN 79 PRECEDING", f"BETWEEN {slow - 1} PRECEDING")
    for a, b in [("sma_21", "sma_80"), ("close", "sma_21"), ("volume", "volume_avg_10"), ("close", "prev_close")]:
        steps = steps.replace(f"{a} > {b}", above(a, b))
    steps = steps.replace("sma_21 < sma_80", above("sma_80", "sma_21")).replace("rsi < 70", above(str(limit), "rsi"))
    return "SELECT * FROM (WITH " + steps + backtest_steps("analysis") + f""",
pooled AS (SELECT 'all' AS grp, * FROM ledger),
m AS (""" + metrics_select("pooled", "grp") + f""")
SELECT {fast} AS fast, {slow} AS slow, {limit} AS rsi_limit,
       (SELECT count(*) FROM analysis WHERE signal = 'Buy') AS buy_rows,
       (SELECT count(*) FROM analysis WHERE signal = 'Sell') AS sell_rows,
       total_trades, win_trades, loss_trades, open_trades, win_rate, avg_win, avg_loss, profit_factor,
       total_return, avg_trade_return FROM m)"""


SIGNAL_SETTING_COMPARISON_SQL = " UNION ALL ".join(
    setting_sql(fast, slow, limit) for fast in (10, 21, 50) for slow in (80, 200) for limit in (60, 70, 80))

STRATEGY_EQUITY_CURVE_SQL = "WITH " + ADJUSTED_CTE + backtest_steps("priced") + """,
moves AS (SELECT symbol, trade_date, price, lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS before FROM priced),
days AS (SELECT DISTINCT trade_date FROM priced),
spans AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM priced GROUP BY symbol),
portfolio AS (
  SELECT d.trade_date, count(*) AS held,
         avg(coalesce(CASE WHEN m.trade_date = t.exit_date AND t.outcome = 1 THEN t.target
                           WHEN m.trade_date = t.exit_date AND t.outcome = -1 THEN t.stop ELSE m.price END / m.before - 1, 0)) AS r
  FROM days d JOIN trades t ON t.entry_price > 0 AND t.entry_date < d.trade_date AND d.trade_date <= t.exit_date
  LEFT JOIN moves m ON m.symbol = t.symbol AND m.trade_date = d.trade_date GROUP BY d.trade_date
),
market AS (
  SELECT d.trade_date, avg(coalesce(m.price / m.before - 1, 0)) AS r
  FROM days d JOIN spans s ON s.lo < d.trade_date AND d.trade_date <= s.hi
  LEFT JOIN moves m ON m.symbol = s.symbol AND m.trade_date = d.trade_date GROUP BY d.trade_date
),
daily AS (
  SELECT trade_date, coalesce(held, 0) AS held, coalesce(p.r, 0) AS strategy_return, coalesce(k.r, 0) AS market_return
  FROM days LEFT JOIN portfolio p USING (trade_date) LEFT JOIN market k USING (trade_date)
)
SELECT *, product(1 + strategy_return) OVER (ORDER BY trade_date) AS strategy_equity,
       product(1 + market_return) OVER (ORDER BY trade_date) AS market_equity FROM daily"""

REFRESH_CHANGED_SYMBOLS_SQL = "WITH " + CANONICAL_CTE + """,
earlier AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC) AS rn FROM daily_bars
                 WHERE fetched_at < (SELECT max(trade_date) - 7 FROM daily_bars))
  WHERE rn = 1
),
compared AS (
  SELECT c.symbol, c.trade_date, e.symbol IS NULL AS added,
         (c.open, c.high, c.low, c.close, c.volume) IS DISTINCT FROM
         (CASE WHEN NOT isnan(e.open) THEN e.open END, CASE WHEN NOT isnan(e.high) THEN e.high END,
          CASE WHEN NOT isnan(e.low) THEN e.low END, CASE WHEN NOT isnan(e.close) THEN e.close END, e.volume) AS differs
  FROM canonical c LEFT JOIN earlier e ON e.symbol = c.symbol AND e.trade_date = c.trade_date
)
SELECT symbol, count(*) FILTER (WHERE added) AS bars_added, count(*) FILTER (WHERE NOT added) AS bars_revised,
       min(trade_date) AS first_date
FROM compared WHERE added OR differs GROUP BY symbol"""

VALUED_TRADES_CTE = ADJUSTED_CTE + backtest_steps("priced") + """,
last_prices AS (SELECT symbol, arg_max(close, trade_date) FILTER (WHERE close > 0) AS last_price FROM priced GROUP BY symbol),
valued AS (
  SELECT t.symbol, t.entry_date, t.exit_date, t.outcome,
         CASE WHEN t.outcome = 0 THEN p.last_price / t.entry_price - 1 ELSE t.trade_return END AS trade_return
  FROM trades t JOIN last_prices p USING (symbol) WHERE t.entry_price > 0
)"""

ACCOUNT_SIMULATION_SQL = "WITH RECURSIVE " + VALUED_TRADES_CTE + """,
following AS (
  SELECT t.symbol, t.entry_date, min(u.entry_date) AS next_date
  FROM valued t JOIN valued u ON u.symbol = t.symbol AND u.entry_date >= t.exit_date GROUP BY t.symbol, t.entry_date
),
taken AS (
  SELECT symbol, min(entry_date) AS entry_date FROM valued GROUP BY symbol
  UNION ALL
  SELECT f.symbol, f.next_date FROM taken k JOIN following f ON f.symbol = k.symbol AND f.entry_date = k.entry_date
),
accounts AS (
  SELECT symbol, count(*) AS taken, count(*) FILTER (WHERE outcome = 1) AS wins, product(greatest(1 + trade_return, 0)) AS account
  FROM taken JOIN valued USING (symbol, entry_date) GROUP BY symbol
),
invested AS (
  SELECT b.symbol, count(*) AS bars FROM priced b JOIN (SELECT * FROM taken JOIN valued USING (symbol, entry_date)) t
    ON t.symbol = b.symbol AND t.entry_date < b.trade_date AND b.trade_date <= t.exit_date GROUP BY b.symbol
)
SELECT b.symbol, coalesce(any_value(a.taken), 0) AS taken,
       (SELECT count(*) FROM valued v WHERE v.symbol = b.symbol) - coalesce(any_value(a.taken), 0) AS skipped,
       coalesce(any_value(a.wins), 0) AS wins, coalesce(any_value(a.account), 1) AS account,
       arg_max(b.close, b.trade_date) FILTER (WHERE b.close > 0) / arg_min(b.close, b.trade_date) FILTER (WHERE b.close > 0) AS holding,
       100.0 * coalesce(any_value(i.bars), 0) / count(*) AS invested_pct
FROM priced b LEFT JOIN accounts a USING (symbol) LEFT JOIN invested i USING (symbol) GROUP BY b.symbol"""

TOP_TEN_BACKTEST_SQL = "WITH " + VALUED_TRADES_CTE + """,
ranked AS (
  SELECT symbol, year(trade_date) AS y, row_number() OVER (PARTITION BY year(trade_date) ORDER BY sum(close * volume) DESC, symbol) AS place
  FROM unadjusted WHERE close > 0 AND volume > 0 GROUP BY symbol, year(trade_date)
),
chosen AS (
  SELECT DISTINCT year(trade_date) AS year, u.universe,
         CASE u.universe WHEN 'then' THEN year(trade_date) - 1 ELSE (SELECT max(year(trade_date)) FROM unadjusted) END AS y
  FROM unadjusted, (VALUES ('then'), ('now')) u(universe)
)
SELECT c.year, c.universe, count(DISTINCT r.symbol) AS symbols, count(v.symbol) AS trades,
       100.0 * count(*) FILTER (WHERE v.outcome = 1) / nullif(count(*) FILTER (WHERE v.outcome <> 0), 0) AS win_rate,
       avg(v.trade_return) AS mean_return
FROM chosen c LEFT JOIN ranked r ON r.y = c.y AND r.place <= 10
LEFT JOIN valued v ON v.symbol = r.symbol AND year(v.entry_date) = c.year GROUP BY c.year, c.universe"""
