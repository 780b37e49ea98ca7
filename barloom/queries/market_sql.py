"""DuckDB SQL equivalents of the queries in `barloom.queries.market`."""

from barloom.queries.layers_sql import (
    TICKER_WINDOW,
    GOLD,
    RETURNS,
    SILVER,
    exact_ratio,
    last,
)

MARKET_BREADTH = f"""
WITH {GOLD}
SELECT dt, count(*) AS ticker_count, count(*) FILTER (ret_1d > 0) AS advancers,
    count(*) FILTER (ret_1d < 0) AS decliners, count(*) FILTER (close > ma_200) AS above_ma_200,
    count(*) FILTER (rsi_14 > 70) AS overbought, count(*) FILTER (vol_zscore > 2) AS anomalies,
    sum(volume)::BIGINT AS total_volume, avg(ret_1d) AS mean_ret,
    (sum(advancers - decliners) OVER (ORDER BY dt))::BIGINT AS advance_line
FROM gold GROUP BY dt
"""

DAILY_TOP_MOVERS = f"""
WITH {RETURNS}
SELECT dt, if(r > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (
        PARTITION BY dt, r > 0
        ORDER BY -sign(r) * {exact_ratio("close", "prev_close")}, ticker
    ))::INTEGER AS place,
    ticker, r AS ret_1d, close, volume
FROM returns WHERE r != 0 QUALIFY place <= 10
"""

_FEATURE_VALUES = f"""{GOLD},
keyed AS (
    SELECT *, {exact_ratio("close", "lag(close, 1) OVER w")} AS key_1,
        {exact_ratio("close", "lag(close, 5) OVER w")} AS key_5,
        {exact_ratio("close", "lag(close, 20) OVER w")} AS key_20,
        {exact_ratio("lead(close) OVER w", "close")} AS next_key
    FROM gold {TICKER_WINDOW}
),
feature_values AS (
    SELECT dt, ticker, next_key,
        unnest(['ret_1d', 'ret_5d', 'ret_20d', 'vol_20d', 'vol_zscore', 'rsi_14']) AS feature,
        unnest([ret_1d, ret_5d, ret_20d, vol_20d, vol_zscore, rsi_14]) AS x,
        unnest([key_1, key_5, key_20, 0, 0, 0]) AS exact
    FROM keyed
)"""

DAILY_FEATURE_RANKS = f"""
WITH {_FEATURE_VALUES}
SELECT dt, ticker, feature, x AS feature_value,
    percent_rank() OVER (peers ORDER BY exact, x) AS pct_rank,
    CASE WHEN min(x) OVER peers < max(x) OVER peers
        THEN (x - avg(x) OVER peers) / stddev_samp(x) OVER peers END AS zscore
FROM feature_values WHERE feature IN ('ret_20d', 'vol_20d', 'rsi_14') AND x IS NOT NULL
WINDOW peers AS (PARTITION BY dt, feature)
"""

FEATURE_PREDICTIVE_POWER = f"""
WITH {_FEATURE_VALUES},
centred_ranks AS (
    SELECT dt, feature,
        rank() OVER (peers ORDER BY exact, x) - rank() OVER (peers ORDER BY -exact, -x) AS a,
        rank() OVER (peers ORDER BY next_key) - rank() OVER (peers ORDER BY -next_key) AS b
    FROM feature_values WHERE x IS NOT NULL AND next_key IS NOT NULL
    WINDOW peers AS (PARTITION BY dt, feature)
)
SELECT dt, feature, count(*) AS ticker_count,
    sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0) AS rank_corr
FROM centred_ranks GROUP BY dt, feature HAVING count(*) >= 3
"""

ROLLING_BETA = f"""
WITH {RETURNS}
SELECT ticker, dt, market_ret, (count(*) {last(60)})::INTEGER AS pair_count,
    CASE WHEN pair_count >= 20 AND min(market_ret) {last(60)} < max(market_ret) {last(60)}
        THEN regr_slope(r, market_ret) {last(60)} END AS beta
FROM (SELECT *, avg(r) OVER (PARTITION BY dt) AS market_ret FROM returns) {TICKER_WINDOW}
"""

WATCHLIST_CORRELATIONS = f"""
WITH {RETURNS},
listed AS (SELECT * FROM (SELECT DISTINCT * FROM watchlists) JOIN returns USING (ticker))
SELECT list_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*)::INTEGER AS common_days,
    covar_samp(a.r, b.r) AS covariance,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM listed a JOIN listed b USING (list_id, dt)
WHERE a.ticker < b.ticker GROUP BY ALL HAVING count(*) >= 60
"""

SIMILAR_PAIRS = f"""
WITH {RETURNS},
unit AS (
    SELECT ticker, dt, (r - avg(r) OVER own) / sqrt(var_pop(r) OVER own * count(*) OVER own) AS x
    FROM returns WINDOW own AS (PARTITION BY ticker)
    QUALIFY count(*) OVER own >= 60 AND min(r) OVER own < max(r) OVER own
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, sum(a.x * b.x) AS similarity
FROM unit a JOIN unit b USING (dt) GROUP BY ALL HAVING similarity >= 0.8
"""

COMOVING_GROUPS = f"""
WITH RECURSIVE links AS ({SIMILAR_PAIRS}),
reach AS (
    SELECT ticker_a AS ticker, ticker_b AS other FROM links
    UNION SELECT ticker, ticker_b FROM reach JOIN links ON ticker_a = other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
"""

WATCHLIST_VALUE_AT_RISK = f"""
WITH {RETURNS},
days AS (
    SELECT list_id, dt, count(*)::INTEGER AS member_count, avg(r) AS ret
    FROM (SELECT DISTINCT * FROM watchlists) JOIN returns USING (ticker) GROUP BY ALL
),
framed AS (
    SELECT *, list_sort(list(ret) OVER (
        PARTITION BY list_id ORDER BY dt ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)) AS frame
    FROM days
)
SELECT * EXCLUDE (frame), len(frame)::INTEGER AS frame_days,
    -frame[(frame_days + 19) // 20] AS var_95,
    -list_avg(frame[:(frame_days + 19) // 20]) AS shortfall_95, ret + var_95 < -1e-9 AS breached
FROM framed WHERE len(frame) >= 20
"""

MOMENTUM_BACKTEST = f"""
WITH {SILVER},
month_ends AS (SELECT max(dt) AS formed_dt FROM silver GROUP BY date_trunc('month', dt)),
days AS (FROM (SELECT DISTINCT dt FROM silver) ASOF JOIN month_ends ON dt > formed_dt),
signals AS (
    SELECT ticker, dt AS formed_dt, close AS cost,
        {exact_ratio("close", "lag(close, 20) OVER w")} AS signal
    FROM silver {TICKER_WINDOW}
),
members AS (
    SELECT *, 1 + 5 * (row_number() OVER (PARTITION BY formed_dt ORDER BY signal, ticker) - 1)
        // count(*) OVER (PARTITION BY formed_dt) AS portfolio
    FROM signals SEMI JOIN month_ends USING (formed_dt) WHERE signal IS NOT NULL
),
held AS (
    SELECT portfolio, m.dt, count(*) AS member_count, avg(close::DOUBLE / cost::DOUBLE) AS growth
    FROM (FROM members JOIN days USING (formed_dt)) m
    ASOF JOIN silver s ON s.ticker = m.ticker AND m.dt >= s.dt
    GROUP BY ALL
),
steps AS (
    SELECT portfolio::INTEGER AS portfolio, dt, formed_dt,
        coalesce(member_count, 0) AS member_count,
        coalesce(growth / lag(growth, 1, 1) OVER (PARTITION BY portfolio, formed_dt ORDER BY dt), 1)
            AS step
    FROM (SELECT *, unnest(range(1, 6)) AS portfolio FROM days) LEFT JOIN held USING (portfolio, dt)
)
SELECT * EXCLUDE (step), product(step) OVER (PARTITION BY portfolio ORDER BY dt) AS worth,
    step - 1 AS ret
FROM steps
"""
