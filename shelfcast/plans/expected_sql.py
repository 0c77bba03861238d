"""DuckDB SQL stating the expected result of the catalog's queries.

The raw tables are registered as views under their file names (daily_sales, stores, products,
holiday_events, store_traffic, oil_prices). The statements are written from the definitions
of the results, not from the Spark code, and serve as its independent check. Queries whose
result is random (samples, the forest) or needs a solver (ridge) have no statement.
"""

from __future__ import annotations

from shelfcast import schemas

# Readable rows of the feed, once per delivered row; copies are exact, so DISTINCT removes them.
_CLEAN = r"""
clean AS (
    SELECT DISTINCT id, date, store_nbr, item_nbr,
           CASE WHEN unit_sales < 0 THEN 0.0 ELSE unit_sales END AS unit_sales,
           CAST(CASE WHEN p IN ('true', '1', '1.0') THEN 1 ELSE 0 END AS INTEGER) AS onpromotion
    FROM (SELECT *, lower(regexp_replace(coalesce(onpromotion, ''), '^\s+|\s+$', '', 'g')) AS p FROM daily_sales) s
    WHERE p IN ('', 'true', '1', '1.0', 'false', '0', '0.0')
)"""

_FLAGS = """
flags AS (
    SELECT date,
           CAST(MAX(CASE WHEN locale = 'National' AND NOT transferred THEN 1 ELSE 0 END) AS INTEGER) AS is_national_holiday,
           CAST(MAX(CASE WHEN locale IN ('Local', 'Regional') AND NOT transferred THEN 1 ELSE 0 END) AS INTEGER) AS is_local_holiday,
           CAST(MAX(CASE WHEN transferred THEN 1 ELSE 0 END) AS INTEGER) AS is_transferred,
           CAST(MAX(CASE WHEN type = 'Bridge' THEN 1 ELSE 0 END) AS INTEGER) AS is_bridge
    FROM holiday_events
    GROUP BY date
    HAVING MAX(CASE WHEN (locale = 'National' AND NOT transferred) OR (locale IN ('Local', 'Regional') AND NOT transferred)
                         OR transferred OR type = 'Bridge' THEN 1 ELSE 0 END) = 1
)"""

# Straight-line fill by row position between the nearest known prices (as-of joins on position).
_OIL = """
oil_pos AS (SELECT date, dcoilwtico AS price, row_number() OVER (ORDER BY date) AS pos FROM oil_prices),
oil_known AS (SELECT pos, price FROM oil_pos WHERE price IS NOT NULL),
oil_prev AS (SELECT o.pos, k.pos AS a, k.price AS pa FROM oil_pos o ASOF LEFT JOIN oil_known k ON o.pos >= k.pos),
oil_next AS (SELECT o.pos, k.pos AS b, k.price AS pb FROM oil_pos o ASOF LEFT JOIN oil_known k ON o.pos <= k.pos),
oil AS (
    SELECT o.date,
           CASE WHEN o.price IS NOT NULL THEN o.price
                WHEN p.a IS NULL THEN n.pb
                WHEN n.b IS NULL THEN p.pa
                ELSE p.pa + (n.pb - p.pa) * (o.pos - p.a) / (n.b - p.a) END AS oil_price
    FROM oil_pos o JOIN oil_prev p USING (pos) JOIN oil_next n USING (pos)
)"""

# Oil price per sales date: own price, else the latest earlier sales date's, else the next one's.
_DATE_OIL = """
sales_dates AS (SELECT DISTINCT date FROM clean),
own_oil AS (SELECT d.date, oil.oil_price FROM sales_dates d LEFT JOIN oil ON oil.date = d.date),
priced AS (SELECT date AS pdate, oil_price AS price FROM own_oil WHERE oil_price IS NOT NULL),
before_oil AS (SELECT o.date, p.price AS before_price FROM own_oil o ASOF LEFT JOIN priced p ON o.date >= p.pdate),
after_oil AS (SELECT o.date, p.price AS after_price FROM own_oil o ASOF LEFT JOIN priced p ON o.date <= p.pdate),
date_oil AS (
    SELECT o.date, coalesce(o.oil_price, b.before_price, a.after_price) AS oil_price
    FROM own_oil o JOIN before_oil b USING (date) JOIN after_oil a USING (date)
)"""

_ENRICHED_BODY = """
enriched AS (
    SELECT c.date, c.store_nbr, c.item_nbr, c.unit_sales, c.onpromotion,
           s.city, s.state, s.type, s.cluster, p.family, p.perishable,
           coalesce(f.is_national_holiday, 0) AS is_national_holiday,
           coalesce(f.is_local_holiday, 0) AS is_local_holiday,
           coalesce(f.is_transferred, 0) AS is_transferred,
           coalesce(f.is_bridge, 0) AS is_bridge,
           coalesce(t.transactions, 0) AS transactions,
           d.oil_price
    FROM clean c
    LEFT JOIN stores s ON s.store_nbr = c.store_nbr
    LEFT JOIN products p ON p.item_nbr = c.item_nbr
    LEFT JOIN flags f ON f.date = c.date
    LEFT JOIN store_traffic t ON t.date = c.date AND t.store_nbr = c.store_nbr
    LEFT JOIN date_oil d ON d.date = c.date
)"""

_ENRICHED = ",".join([_CLEAN, _FLAGS, _OIL, _DATE_OIL, _ENRICHED_BODY])

_DAILY = """
daily AS (
    SELECT date, family, cluster, SUM(unit_sales) AS total_demand, AVG(onpromotion) AS promo_rate,
           ln(SUM(unit_sales)) AS log_demand
    FROM enriched
    WHERE family IS NOT NULL AND cluster IS NOT NULL
    GROUP BY date, family, cluster
    HAVING SUM(unit_sales) > 0
)"""

_ELASTICITY = """
elasticity AS (
    SELECT family, cluster,
           CASE WHEN min(promo_rate) = max(promo_rate) OR min(log_demand) = max(log_demand) THEN 0.0
                ELSE round(regr_slope(log_demand, promo_rate), 4) + 0.0 END AS elasticity,
           count(*) AS n_obs,
           CASE WHEN min(promo_rate) = max(promo_rate) THEN 0.0
                WHEN min(log_demand) = max(log_demand) THEN 1.0
                ELSE round(regr_r2(log_demand, promo_rate), 4) + 0.0 END AS r_squared
    FROM daily
    GROUP BY family, cluster
    HAVING count(*) >= 30 AND count(*) FILTER (WHERE promo_rate > 0) >= 5
)"""

_CANDIDATES = "[0.05::DOUBLE, 0.10::DOUBLE, 0.15::DOUBLE, 0.20::DOUBLE, 0.25::DOUBLE, 0.30::DOUBLE]"

# Revenue of every segment at every candidate discount (price 100, demand 1000, promo change 0.5).
_SCENARIOS = f"""
scenarios AS (
    SELECT family, cluster, elasticity, d AS discount_pct, m,
           100.0::DOUBLE * 1000.0::DOUBLE AS base,
           (100.0::DOUBLE * (1.0::DOUBLE - d)) * (1000.0::DOUBLE * m) AS promo
    FROM (SELECT *, exp(elasticity * 0.5::DOUBLE) AS m FROM elasticity) e, unnest({_CANDIDATES}) AS g(d)
)"""

_RECOMMEND = """
chosen AS (
    SELECT family, cluster, max(discount_pct) FILTER (WHERE promo >= base AND round(m, 4) >= 1.05::DOUBLE) AS d
    FROM scenarios GROUP BY family, cluster
),
recommend AS (
    SELECT e.family, e.cluster, e.elasticity,
           c.d IS NOT NULL AS promote,
           CASE WHEN c.d IS NULL THEN 0.0 ELSE round(c.d * 100.0::DOUBLE, 1) + 0.0 END AS recommended_discount_pct,
           round(exp(e.elasticity * 0.5::DOUBLE), 4) + 0.0 AS demand_lift_x,
           CASE WHEN c.d IS NULL THEN 0.0
                ELSE round(((100.0::DOUBLE * (1.0::DOUBLE - c.d)) * (1000.0::DOUBLE * exp(e.elasticity * 0.5::DOUBLE))
                            - 100000.0::DOUBLE) / 100000.0::DOUBLE * 100.0::DOUBLE, 2) + 0.0 END AS revenue_delta_pct
    FROM elasticity e JOIN chosen c ON c.family = e.family AND c.cluster = e.cluster
)"""


# Elasticities of the days up to eight weeks before the latest sales, and of those after them.
_LAST_TRAINING_DAY = "(SELECT max(date) FROM enriched) - INTERVAL 56 DAY"
_BACKTEST = ",".join(
    [
        _DAILY.replace("daily AS", "all_days AS"),
        f"later_days AS (SELECT * FROM all_days WHERE date > {_LAST_TRAINING_DAY})",
        _ELASTICITY.replace("daily", "later_days").replace("elasticity AS (", "later_elasticity AS ("),
        f"daily AS (SELECT * FROM all_days WHERE date <= {_LAST_TRAINING_DAY})",
        _ELASTICITY,
        _SCENARIOS,
        _RECOMMEND,
    ]
)


def _one_decimal(expr: str) -> str:
    # One decimal from whole hundredths, half away from zero, keeping a minus sign.
    h = f"CAST(round({expr}) AS BIGINT)"
    t = f"((abs({h}) + 5) // 10)"
    return f"(CASE WHEN {h} < 0 THEN '-' ELSE '' END || CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR))"


_TEXT = f"""
texts AS (
    SELECT *,
           CASE WHEN promote THEN
                'A ' || CAST(CAST(round(recommended_discount_pct) AS BIGINT) AS VARCHAR)
                || '% discount is projected to lift demand by ' || {_one_decimal("(demand_lift_x - 1.0::DOUBLE) * 10000.0::DOUBLE")}
                || '% and grow revenue by ' || {_one_decimal("revenue_delta_pct * 100.0::DOUBLE")} || '%.'
           ELSE 'No tested discount rate produces a revenue gain for this segment. Promotion not recommended.' END AS reasoning
    FROM recommend
),
recs AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue_delta_pct DESC, family ASC, cluster ASC) AS INTEGER) AS rank,
           family, cluster, elasticity, promote, recommended_discount_pct, demand_lift_x, revenue_delta_pct, reasoning
    FROM texts
)"""

_PRICING = ",".join([_ENRICHED, _DAILY, _ELASTICITY, _SCENARIOS, _RECOMMEND, _TEXT])

_SPLIT = """
split AS (
    SELECT *, CASE WHEN date <= (SELECT max(date) FROM enriched) - INTERVAL 56 DAY THEN 'train' ELSE 'validation' END AS split
    FROM enriched
)"""

_CODES = """
codes AS (
    SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT col, value FROM (
            SELECT 'family' AS col, family AS value FROM enriched UNION ALL
            SELECT 'city', city FROM enriched UNION ALL
            SELECT 'state', state FROM enriched UNION ALL
            SELECT 'type', type FROM enriched) u
          WHERE value IS NOT NULL) d
)"""

_SERIES = "OVER (PARTITION BY store_nbr, item_nbr ORDER BY date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
_LAG = "OVER (PARTITION BY store_nbr, item_nbr ORDER BY date)"

_FEATURES = f"""
features AS (
    SELECT e.*,
           CAST(isodow(e.date) - 1 AS INTEGER) AS day_of_week,
           CAST(month(e.date) AS INTEGER) AS month,
           CAST(year(e.date) AS INTEGER) AS year,
           CAST(weekofyear(e.date) AS INTEGER) AS week_of_year,
           CAST(CASE WHEN isodow(e.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
           CAST(day(e.date) AS INTEGER) AS day_of_month,
           CAST(quarter(e.date) AS INTEGER) AS quarter,
           coalesce(lag(unit_sales, 1) {_LAG}, 0.0) AS lag_1,
           coalesce(lag(unit_sales, 7) {_LAG}, 0.0) AS lag_7,
           coalesce(lag(unit_sales, 14) {_LAG}, 0.0) AS lag_14,
           coalesce(lag(unit_sales, 28) {_LAG}, 0.0) AS lag_28,
           coalesce(avg(unit_sales) {_SERIES.format(n=7)}, 0.0) AS rolling_mean_7,
           coalesce(avg(unit_sales) {_SERIES.format(n=28)}, 0.0) AS rolling_mean_28,
           coalesce(stddev_samp(unit_sales) {_SERIES.format(n=7)}, 0.0) AS rolling_std_7,
           CAST(coalesce(max(onpromotion) {_SERIES.format(n=7)}, 0) AS INTEGER) AS promo_lag_7,
           coalesce(cf.code, -1) AS family_code, coalesce(cc.code, -1) AS city_code,
           coalesce(cs.code, -1) AS state_code, coalesce(ct.code, -1) AS type_code
    FROM enriched e
    LEFT JOIN codes cf ON cf.col = 'family' AND cf.value = e.family
    LEFT JOIN codes cc ON cc.col = 'city' AND cc.value = e.city
    LEFT JOIN codes cs ON cs.col = 'state' AND cs.value = e.state
    LEFT JOIN codes ct ON ct.col = 'type' AND ct.value = e.type
)"""

_FEATURE_SPLIT = """
fsplit AS (
    SELECT *, CASE WHEN date <= (SELECT max(date) FROM features) - INTERVAL 56 DAY THEN 'train' ELSE 'validation' END AS split
    FROM features
)"""

FEATURE_NAMES = list(schemas.CORE_FEATURES) + list(schemas.OPTIONAL_FEATURES)
_FEATURE_TABLE = ",".join([_ENRICHED, _CODES, _FEATURES])
_FEATURE_LIST = ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURE_NAMES)
_FILLED_LIST = ", ".join(f"coalesce(CAST({f} AS DOUBLE), 0.0)" for f in FEATURE_NAMES)


def _histogram(values: str, column: str, bins: int, count_name: str) -> str:
    # Bins by their defining inequalities: lower <= v < upper, the top value in the last bin.
    return f"""
WITH vals AS ({values}),
rng AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM vals WHERE v IS NOT NULL HAVING count(v) > 0),
edges AS (SELECT CAST(i AS INTEGER) AS bin, lo + CAST(i AS DOUBLE) * ((hi - lo) / {bins}) AS lower,
                 lo + CAST(i + 1 AS DOUBLE) * ((hi - lo) / {bins}) AS upper
          FROM rng, range({bins}) AS r(i))
SELECT e.bin, e.lower, e.upper, count(v.v) AS {count_name}
FROM edges e LEFT JOIN vals v ON v.v >= e.lower AND (v.v < e.upper OR e.bin = {bins - 1})
GROUP BY e.bin, e.lower, e.upper
ORDER BY e.bin"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


_RAW_FEED = "SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion, ingested_at FROM daily_sales"
_DELAY = "floor((epoch(ingested_at) - epoch(CAST(date AS TIMESTAMP))) / 86400)"
_BAD = r"""(onpromotion IS NOT NULL AND lower(regexp_replace(onpromotion, '^\s+|\s+$', '', 'g')) NOT IN ('', 'true', '1', '1.0', 'false', '0', '0.0'))"""

EXPECTED_SQL: dict[str, str] = {
    "read_sales_feed": _RAW_FEED,
    "read_stores": "SELECT store_nbr, city, state, type, cluster FROM stores",
    "read_products": "SELECT item_nbr, family, class, perishable FROM products",
    "read_store_traffic": "SELECT date, store_nbr, transactions FROM store_traffic",
    "read_holidays": "SELECT date, type, locale, locale_name, description, transferred FROM holiday_events",
    "read_oil_prices": "SELECT date, dcoilwtico AS oil_price FROM oil_prices",
    "clean_sales": _with(_CLEAN, "SELECT * FROM clean"),
    "quarantine_bad_sales": f"""
        SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion, 'unreadable onpromotion' AS reason
        FROM daily_sales WHERE {_BAD}""",
    "sales_quality_report": rf"""
        WITH once AS (SELECT DISTINCT * FROM daily_sales)
        SELECT (SELECT count(*) FROM daily_sales) AS rows,
               count(*) AS distinct_ids,
               (SELECT count(*) FROM daily_sales) - count(*) AS repeated_rows,
               count(*) FILTER (WHERE unit_sales < 0) AS negative_sales,
               count(*) FILTER (WHERE unit_sales IS NULL) AS null_sales,
               count(*) FILTER (WHERE onpromotion IS NULL OR regexp_replace(onpromotion, '^\s+|\s+$', '', 'g') = '') AS missing_promo,
               count(*) FILTER (WHERE {_BAD}) AS unreadable_promo,
               count(*) FILTER (WHERE item_nbr NOT IN (SELECT item_nbr FROM products WHERE item_nbr IS NOT NULL)) AS unknown_items,
               count(*) FILTER (WHERE store_nbr NOT IN (SELECT store_nbr FROM stores WHERE store_nbr IS NOT NULL)) AS unknown_stores,
               count(*) FILTER (WHERE epoch(ingested_at) >= epoch(CAST(date AS TIMESTAMP)) + 3 * 86400) AS late_rows,
               min(date) AS min_date, max(date) AS max_date
        FROM once""",
    "late_arrival_audit": f"""
        WITH once AS (SELECT DISTINCT id, store_nbr, CAST({_DELAY} AS INTEGER) AS delay FROM daily_sales)
        SELECT store_nbr, count(*) AS rows, count(*) FILTER (WHERE delay >= 3) AS late_rows,
               count(*) FILTER (WHERE delay >= 3) / count(*) AS late_share, max(delay) AS max_delay_days
        FROM once GROUP BY store_nbr""",
    "join_stores": _with(
        _CLEAN,
        """SELECT c.*, s.city, s.state, s.type, s.cluster FROM clean c LEFT JOIN stores s ON s.store_nbr = c.store_nbr""",
    ),
    "join_products": _with(
        _CLEAN, """SELECT c.*, p.family, p.perishable FROM clean c LEFT JOIN products p ON p.item_nbr = c.item_nbr"""
    ),
    "holiday_flags": _with(_FLAGS, "SELECT * FROM flags"),
    "join_holidays": _with(
        ",".join([_CLEAN, _FLAGS]),
        """SELECT c.*, coalesce(f.is_national_holiday, 0) AS is_national_holiday, coalesce(f.is_local_holiday, 0) AS is_local_holiday,
                  coalesce(f.is_transferred, 0) AS is_transferred, coalesce(f.is_bridge, 0) AS is_bridge
           FROM clean c LEFT JOIN flags f ON f.date = c.date""",
    ),
    "join_store_traffic": _with(
        _CLEAN,
        """SELECT c.*, coalesce(t.transactions, 0) AS transactions
           FROM clean c LEFT JOIN store_traffic t ON t.date = c.date AND t.store_nbr = c.store_nbr""",
    ),
    "interpolate_oil": _with(_OIL, "SELECT date, oil_price FROM oil"),
    "join_oil_asof": _with(
        ",".join([_CLEAN, _OIL, _DATE_OIL]), "SELECT c.*, d.oil_price FROM clean c LEFT JOIN date_oil d ON d.date = c.date"
    ),
    "enrich_sales": _with(_ENRICHED, "SELECT * FROM enriched"),
    "load_and_enrich": _with(_ENRICHED, "SELECT * FROM enriched"),
    "cached_enriched": _with(_ENRICHED, "SELECT * FROM enriched"),
    "enriched_upsert": _with(_ENRICHED, "SELECT * EXCLUDE (oil_price) FROM enriched"),
    "calendar_features": _with(
        _ENRICHED,
        """SELECT date, store_nbr, item_nbr, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
                  CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
                  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
                  CAST(day(date) AS INTEGER) AS day_of_month, CAST(quarter(date) AS INTEGER) AS quarter
           FROM enriched""",
    ),
    "lag_features": _with(_FEATURE_TABLE, "SELECT date, store_nbr, item_nbr, lag_1, lag_7, lag_14, lag_28 FROM features"),
    "rolling_means": _with(_FEATURE_TABLE, "SELECT date, store_nbr, item_nbr, rolling_mean_7, rolling_mean_28 FROM features"),
    "rolling_std": _with(_FEATURE_TABLE, "SELECT date, store_nbr, item_nbr, rolling_std_7 FROM features"),
    "recent_promo": _with(_FEATURE_TABLE, "SELECT date, store_nbr, item_nbr, promo_lag_7 FROM features"),
    "encode_categoricals": _with(
        _FEATURE_TABLE,
        """SELECT date, store_nbr, item_nbr, family, city, state, type, family_code, city_code, state_code, type_code FROM features""",
    ),
    "build_feature_table": _with(_FEATURE_TABLE, "SELECT * FROM features"),
    "select_features": "SELECT CAST(position AS INTEGER) AS position, feature FROM (VALUES "
    + ", ".join(f"({i}, '{f}')" for i, f in enumerate(FEATURE_NAMES, start=1))
    + ") AS t(position, feature)",
    "feature_matrix": _with(
        _FEATURE_TABLE,
        f"""SELECT date, store_nbr, item_nbr, [{_FEATURE_LIST}] AS features, unit_sales AS label FROM features
            WHERE {" AND ".join(f"{f} IS NOT NULL" for f in FEATURE_NAMES)} AND unit_sales IS NOT NULL""",
    ),
    "temporal_split": _with(",".join([_FEATURE_TABLE, _FEATURE_SPLIT]), "SELECT date, store_nbr, item_nbr, split FROM fsplit"),
    "split_summary": _with(
        ",".join([_FEATURE_TABLE, _FEATURE_SPLIT]),
        "SELECT split, min(date) AS min_date, max(date) AS max_date, count(*) AS rows FROM fsplit GROUP BY split",
    ),
    "baseline_fit": _with(
        ",".join([_ENRICHED, _SPLIT]),
        """SELECT store_nbr, item_nbr, avg(unit_sales) AS mean_sales, count(*) AS rows
           FROM split WHERE split = 'train' AND unit_sales IS NOT NULL GROUP BY store_nbr, item_nbr
           UNION ALL
           SELECT NULL, NULL, avg(unit_sales), count(*) FROM split WHERE split = 'train' AND unit_sales IS NOT NULL
           HAVING count(*) > 0""",
    ),
    "baseline_predict": _with(
        ",".join([_ENRICHED, _SPLIT]),
        """SELECT v.date, v.store_nbr, v.item_nbr, v.unit_sales AS actual,
                  coalesce(m.mean_sales, (SELECT avg(unit_sales) FROM split WHERE split = 'train')) AS prediction
           FROM split v
           LEFT JOIN (SELECT store_nbr, item_nbr, avg(unit_sales) AS mean_sales FROM split
                      WHERE split = 'train' AND unit_sales IS NOT NULL GROUP BY store_nbr, item_nbr) m
                  ON m.store_nbr = v.store_nbr AND m.item_nbr = v.item_nbr
           WHERE v.split = 'validation'""",
    ),
    "prepare_model_input": _with(
        ",".join([_FEATURE_TABLE, _FEATURE_SPLIT]),
        f"SELECT date, store_nbr, item_nbr, split, [{_FILLED_LIST}] AS features, unit_sales AS label FROM fsplit",
    ),
    "daily_promo": _with(",".join([_ENRICHED, _DAILY]), "SELECT * FROM daily"),
    "segment_eligibility": _with(
        ",".join([_ENRICHED, _DAILY]),
        """SELECT family, cluster, count(*) AS days, count(*) FILTER (WHERE promo_rate > 0) AS promo_days,
                  count(*) >= 30 AND count(*) FILTER (WHERE promo_rate > 0) >= 5 AS eligible
           FROM daily GROUP BY family, cluster""",
    ),
    "seasonal_elasticity": _with(
        ",".join([_ENRICHED, _DAILY]),
        """, months AS (SELECT DISTINCT d.family, d.cluster, CAST(date_trunc('month', d.date) + to_months(k) AS DATE) AS month
                       FROM daily d, (VALUES (0), (1), (2)) AS later(k)),
           fits AS (SELECT m.family, m.cluster, m.month, count(*) AS n_obs, count(*) FILTER (WHERE promo_rate > 0) AS promoted,
                           min(promo_rate) = max(promo_rate) AS flat_x, min(log_demand) = max(log_demand) AS flat_y,
                           regr_slope(log_demand, promo_rate) AS slope, regr_r2(log_demand, promo_rate) AS r2
                    FROM months m JOIN daily d ON d.family = m.family AND d.cluster = m.cluster
                         AND d.date >= m.month - INTERVAL 2 MONTH AND d.date < m.month + INTERVAL 1 MONTH
                    WHERE m.month <= (SELECT max(date) FROM daily) GROUP BY ALL)
           SELECT family, cluster, month, CASE WHEN flat_x OR flat_y THEN 0.0 ELSE round(slope, 4) + 0.0 END AS elasticity, n_obs,
                  CASE WHEN flat_x THEN 0.0 WHEN flat_y THEN 1.0 ELSE round(r2, 4) + 0.0 END AS r_squared
           FROM fits WHERE n_obs >= 30 AND promoted >= 5""",
    ),
    "stockout_gaps": _with(
        _CLEAN,
        """, opened AS (SELECT store_nbr, date FROM clean UNION SELECT store_nbr, date FROM store_traffic),
           pairs AS (SELECT store_nbr, item_nbr, min(date) AS a, max(date) AS b, count(*) AS days, avg(unit_sales) AS mean FROM clean GROUP BY 1, 2),
           grid AS (SELECT p.*, o.date, c.date IS NOT NULL AS sold
                    FROM pairs p JOIN opened o ON o.store_nbr = p.store_nbr AND o.date BETWEEN p.a AND p.b
                         LEFT JOIN clean c ON c.store_nbr = p.store_nbr AND c.item_nbr = p.item_nbr AND c.date = o.date),
           runs AS (SELECT *, count(*) FILTER (WHERE sold) OVER (PARTITION BY store_nbr, item_nbr ORDER BY date) AS run,
                           days / count(*) OVER (PARTITION BY store_nbr, item_nbr) AS rate FROM grid),
           gaps AS (SELECT store_nbr, item_nbr, min(date) AS first_day, max(date) AS last_day, count(*) AS gap_days,
                           any_value(days) * pow(1 - any_value(rate), count(*)) AS expected_gaps,
                           count(*) * any_value(rate) * any_value(mean) AS missed_units
                    FROM runs WHERE NOT sold GROUP BY store_nbr, item_nbr, run)
           SELECT store_nbr, item_nbr, first_day, last_day, gap_days, expected_gaps, expected_gaps < 0.01 AS suspicious, missed_units FROM gaps""",
    ),
    "holiday_window_effect": _with(
        _CLEAN,
        """, totals AS (SELECT store_nbr, date, sum(unit_sales) AS total FROM clean WHERE unit_sales IS NOT NULL GROUP BY 1, 2),
           ratios AS (SELECT store_nbr, date, total / nullif(median(total) OVER (PARTITION BY store_nbr, dayofweek(date)), 0) AS ratio FROM totals)
           SELECT h.type, h.locale, CAST(r.date - h.date AS INTEGER) AS days_from_event, count(*) AS store_days, median(ratio) AS median_ratio
           FROM holiday_events h JOIN stores s ON h.locale = 'National' OR (h.locale = 'Regional' AND s.state = h.locale_name)
                                                  OR (h.locale = 'Local' AND s.city = h.locale_name)
                JOIN ratios r ON r.store_nbr = s.store_nbr AND r.date BETWEEN h.date - 7 AND h.date + 7
           WHERE NOT h.transferred AND ratio IS NOT NULL GROUP BY ALL""",
    ),
    "segment_elasticity": _with(",".join([_ENRICHED, _DAILY, _ELASTICITY]), "SELECT * FROM elasticity"),
    "demand_lift": _with(
        ",".join([_ENRICHED, _DAILY, _ELASTICITY]),
        "SELECT family, cluster, elasticity, exp(elasticity * 0.5::DOUBLE) AS demand_lift FROM elasticity",
    ),
    "discount_scenarios": _with(
        ",".join([_ENRICHED, _DAILY, _ELASTICITY, _SCENARIOS]),
        """SELECT family, cluster, elasticity, discount_pct, round(base, 2) + 0.0 AS base_revenue,
                  round(promo, 2) + 0.0 AS promo_revenue, round(m, 4) + 0.0 AS demand_lift_x,
                  round((promo - base) / base * 100.0::DOUBLE, 2) + 0.0 AS revenue_delta_pct, promo >= base AS is_profitable
           FROM scenarios""",
    ),
    "revenue_impact": _with(
        ",".join([_ENRICHED, _DAILY, _ELASTICITY]),
        """SELECT family, cluster, elasticity, round(base, 2) + 0.0 AS base_revenue, round(promo, 2) + 0.0 AS promo_revenue,
                  round(m, 4) + 0.0 AS demand_lift_x, round((promo - base) / base * 100.0::DOUBLE, 2) + 0.0 AS revenue_delta_pct,
                  promo >= base AS is_profitable
           FROM (SELECT *, 100.0::DOUBLE * 1000.0::DOUBLE AS base,
                        (100.0::DOUBLE * (1.0::DOUBLE - 0.2::DOUBLE)) * (1000.0::DOUBLE * m) AS promo
                 FROM (SELECT *, exp(elasticity * 0.5::DOUBLE) AS m FROM elasticity) e) x""",
    ),
    "recommend_discount": _with(",".join([_ENRICHED, _DAILY, _ELASTICITY, _SCENARIOS, _RECOMMEND]), "SELECT * FROM recommend"),
    "recommendation_text": _with(_PRICING, "SELECT family, cluster, reasoning FROM texts"),
    "pricing_recommendations": _with(_PRICING, "SELECT * FROM recs"),
    "segment_promotion_plan": _with(_PRICING, "SELECT * FROM recs"),
    "pricing_job": _with(_PRICING, "SELECT * FROM recs"),
    "elasticity_job": _with(
        ",".join([_ENRICHED, _DAILY, _ELASTICITY]), "SELECT * FROM elasticity ORDER BY elasticity DESC, family, cluster"
    ),
    "promotion_backtest": _with(
        ",".join([_ENRICHED, _BACKTEST]),
        """SELECT r.family, r.cluster, r.elasticity, r.promote, r.recommended_discount_pct, r.revenue_delta_pct,
                  l.elasticity AS later_elasticity,
                  CASE WHEN l.elasticity IS NULL THEN NULL WHEN NOT r.promote THEN 0.0
                       ELSE round(((1 - r.recommended_discount_pct / 100) * exp(l.elasticity * 0.5) - 1) * 100, 2) END
                      AS later_revenue_delta_pct
           FROM recommend r LEFT JOIN later_elasticity l ON l.family = r.family AND l.cluster = r.cluster""",
    ),
    "top_revenue_segments": _with(
        _PRICING,
        """SELECT CAST(row_number() OVER (ORDER BY revenue_delta_pct DESC, family, cluster) AS INTEGER) AS rank,
                  family, cluster, elasticity, recommended_discount_pct, revenue_delta_pct
           FROM recs WHERE promote
           QUALIFY rank <= 10""",
    ),
    "pricing_summary": _with(
        _PRICING,
        """SELECT count(*) AS segments, count(*) FILTER (WHERE promote) AS promoted, count(*) FILTER (WHERE NOT promote) AS not_promoted,
                  CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE promote) AS DOUBLE) / count(*) * 100.0 END AS pct_promoted,
                  CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE NOT promote) AS DOUBLE) / count(*) * 100.0 END AS pct_not_promoted,
                  avg(demand_lift_x) FILTER (WHERE promote) AS avg_lift,
                  avg(revenue_delta_pct) FILTER (WHERE promote) AS avg_revenue_delta_pct,
                  avg(recommended_discount_pct) FILTER (WHERE promote) AS avg_discount_pct
           FROM recs""",
    ),
    "discount_distribution": _with(
        _PRICING,
        "SELECT recommended_discount_pct, count(*) AS segments FROM recs WHERE promote GROUP BY 1 ORDER BY 1",
    ),
    "elasticity_vs_uplift": _with(_PRICING, "SELECT family, cluster, elasticity, revenue_delta_pct FROM recs WHERE promote"),
    "dataset_profile": _with(
        _ENRICHED,
        """SELECT count(*) AS rows, min(date) AS min_date, max(date) AS max_date, count(DISTINCT store_nbr) AS stores,
                  count(DISTINCT item_nbr) AS items, avg(onpromotion) AS promo_rate,
                  count(*) FILTER (WHERE unit_sales = 0) / count(*) AS zero_sales_share
           FROM enriched""",
    ),
    "sales_skewness": _with(
        _ENRICHED,
        """SELECT count(unit_sales) AS n,
                  CASE WHEN count(unit_sales) < 3 OR var_pop(unit_sales) = 0 THEN NULL ELSE skewness(unit_sales) END AS skewness
           FROM enriched""",
    ),
    "daily_trend": _with(
        _ENRICHED,
        """SELECT date, coalesce(sum(unit_sales), 0.0) AS total_sales, avg(onpromotion) AS promo_rate, count(*) AS rows
           FROM enriched GROUP BY date ORDER BY date""",
    ),
    "weekday_seasonality": _with(
        _ENRICHED,
        """SELECT CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, avg(unit_sales) AS mean_sales, count(unit_sales) AS rows
           FROM enriched GROUP BY 1 ORDER BY 1""",
    ),
    "month_seasonality": _with(
        _ENRICHED,
        """SELECT CAST(month(date) AS INTEGER) AS month, avg(unit_sales) AS mean_sales, count(unit_sales) AS rows
           FROM enriched GROUP BY 1 ORDER BY 1""",
    ),
    "promo_effect": _with(
        _ENRICHED,
        """SELECT onpromotion, CASE onpromotion WHEN 0 THEN 'No promotion' WHEN 1 THEN 'On promotion' END AS label,
                  avg(unit_sales) AS mean_sales, median(unit_sales) AS median_sales, count(*) AS rows
           FROM enriched WHERE unit_sales IS NOT NULL GROUP BY onpromotion""",
    ),
    "promo_lift": _with(
        _ENRICHED,
        """SELECT CASE WHEN off IS NULL OR off = 0 OR on_ IS NULL THEN NULL ELSE (on_ / off - 1.0) * 100.0 END AS promo_lift_pct
           FROM (SELECT avg(unit_sales) FILTER (WHERE onpromotion = 1) AS on_, avg(unit_sales) FILTER (WHERE onpromotion = 0) AS off
                 FROM enriched WHERE unit_sales IS NOT NULL) x""",
    ),
    "holiday_effect": _with(
        _ENRICHED,
        """SELECT is_national_holiday, CASE is_national_holiday WHEN 0 THEN 'Regular day' WHEN 1 THEN 'National holiday' END AS label,
                  avg(unit_sales) AS mean_sales, count(*) AS rows
           FROM enriched WHERE unit_sales IS NOT NULL GROUP BY is_national_holiday""",
    ),
    "elasticity_summary": _with(
        ",".join([_ENRICHED, _DAILY, _ELASTICITY]),
        """SELECT count(*) AS segments, count(*) FILTER (WHERE elasticity > 0) AS positive,
                  count(*) FILTER (WHERE elasticity < 0) AS negative, avg(elasticity) AS mean, stddev_samp(elasticity) AS std,
                  min(elasticity) AS min, quantile_cont(elasticity, 0.25) AS q25, quantile_cont(elasticity, 0.5) AS median,
                  quantile_cont(elasticity, 0.75) AS q75, max(elasticity) AS max
           FROM elasticity""",
    ),
    "elasticity_by_family": _with(
        ",".join([_ENRICHED, _DAILY, _ELASTICITY]),
        """SELECT CAST(row_number() OVER (ORDER BY avg(elasticity) DESC, family) AS INTEGER) AS rank, family,
                  avg(elasticity) AS mean_elasticity, count(*) AS segments
           FROM elasticity GROUP BY family""",
    ),
    "most_elastic_segments": _with(
        ",".join([_ENRICHED, _DAILY, _ELASTICITY]),
        """SELECT CAST(row_number() OVER (ORDER BY elasticity DESC, family, cluster) AS INTEGER) AS rank,
                  family, cluster, elasticity, r_squared, n_obs
           FROM elasticity QUALIFY rank <= 10""",
    ),
    "least_elastic_segments": _with(
        ",".join([_ENRICHED, _DAILY, _ELASTICITY]),
        """SELECT CAST(row_number() OVER (ORDER BY elasticity DESC, family, cluster) AS INTEGER) AS rank,
                  family, cluster, elasticity, r_squared, n_obs
           FROM (SELECT * FROM elasticity ORDER BY elasticity ASC, family DESC, cluster DESC LIMIT 5) t""",
    ),
}

EXPECTED_SQL["promo_overlap"] = _with(
    ",".join([_ENRICHED, _DAILY]),
    """SELECT date, family, count(*) AS clusters, count(*) FILTER (WHERE promo_rate > 0) AS promo_clusters
    FROM daily GROUP BY date, family""",
)
EXPECTED_SQL["promo_calendar"] = _with(
    ",".join([_ENRICHED, _DAILY]),
    """SELECT family, CAST(month(date) AS INTEGER) AS month, count(*) AS segment_days,
              count(*) FILTER (WHERE promo_rate > 0) / count(*) AS promo_day_share, avg(promo_rate) AS mean_promo_rate
       FROM daily GROUP BY 1, 2 ORDER BY 1, 2""",
)
EXPECTED_SQL["series_profile"] = _with(
    _ENRICHED,
    """SELECT store_nbr, item_nbr, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
              avg(unit_sales) AS mean_sales, avg(onpromotion) AS promo_share
       FROM enriched GROUP BY store_nbr, item_nbr""",
)

EXPECTED_SQL["store_opening_effect"] = _with(
    _ENRICHED,
    """, daily_store AS (SELECT store_nbr, date, coalesce(sum(unit_sales), 0.0) AS sales FROM enriched GROUP BY 1, 2),
       firsts AS (SELECT store_nbr, min(date) AS first_date FROM daily_store GROUP BY 1)
       SELECT d.store_nbr, f.first_date, f.first_date > (SELECT min(date) FROM enriched) AS opened_in_period,
              count(*) FILTER (WHERE d.date - f.first_date < 28) AS opening_days,
              avg(d.sales) FILTER (WHERE d.date - f.first_date < 28) AS opening_daily_sales,
              count(*) FILTER (WHERE d.date - f.first_date >= 28) AS later_days,
              avg(d.sales) FILTER (WHERE d.date - f.first_date >= 28) AS later_daily_sales,
              CASE WHEN avg(d.sales) FILTER (WHERE d.date - f.first_date >= 28) = 0 THEN NULL
                   ELSE avg(d.sales) FILTER (WHERE d.date - f.first_date < 28) / avg(d.sales) FILTER (WHERE d.date - f.first_date >= 28) END
                   AS opening_ratio
       FROM daily_store d JOIN firsts f USING (store_nbr)
       GROUP BY d.store_nbr, f.first_date""",
)

EXPECTED_SQL["campaign_review"] = _with(
    _CLEAN,
    """, promoted AS (SELECT DISTINCT item_nbr, date FROM clean WHERE onpromotion = 1),
       starts AS (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY item_nbr ORDER BY date) <= 7 THEN 0 ELSE 1 END AS new FROM promoted),
       numbered AS (SELECT *, sum(new) OVER (PARTITION BY item_nbr ORDER BY date) AS campaign FROM starts),
       spans AS (SELECT item_nbr, min(date) AS first_day, max(date) AS last_day, count(*) AS promo_days FROM numbered GROUP BY item_nbr, campaign)
       SELECT s.item_nbr, s.first_day, s.last_day, s.promo_days,
              count(DISTINCT c.store_nbr) FILTER (WHERE c.onpromotion = 1) AS stores,
              CASE WHEN s.first_day - 7 >= (SELECT min(date) FROM clean)
                   THEN coalesce(sum(c.unit_sales) FILTER (WHERE c.date < s.first_day), 0.0) / 7 END AS units_before,
              coalesce(sum(c.unit_sales) FILTER (WHERE c.date BETWEEN s.first_day AND s.last_day), 0.0) / (s.last_day - s.first_day + 1) AS units_during,
              CASE WHEN s.last_day + 7 <= (SELECT max(date) FROM clean)
                   THEN coalesce(sum(c.unit_sales) FILTER (WHERE c.date > s.last_day), 0.0) / 7 END AS units_after
       FROM spans s JOIN clean c ON c.item_nbr = s.item_nbr AND c.date BETWEEN s.first_day - 7 AND s.last_day + 7
       GROUP BY s.item_nbr, s.first_day, s.last_day, s.promo_days""",
)
EXPECTED_SQL["feature_drift"] = _with(
    ",".join([_FEATURE_TABLE, _FEATURE_SPLIT]),
    f""", cells AS (SELECT split, unnest({FEATURE_NAMES}) AS feature, round(unnest([{_FILLED_LIST}]), 6) AS v FROM fsplit),
       counts AS (SELECT feature, v, count(*) FILTER (WHERE split = 'train') AS t, count(*) FILTER (WHERE split = 'validation') AS w
                  FROM cells GROUP BY feature, v),
       shares AS (SELECT *, sum(t) OVER upto / sum(t) OVER whole - sum(w) OVER upto / sum(w) OVER whole AS gap FROM counts
                  WINDOW upto AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature))
       SELECT feature, sum(v * t) / sum(t) AS train_mean, sum(v * w) / sum(w) AS validation_mean, max(abs(gap)) AS drift
       FROM shares GROUP BY feature""",
)

# Histograms need the data range first, so they are written as full statements.
_ENRICHED_VIEW = f"WITH {_ENRICHED} SELECT * FROM enriched"
EXPECTED_SQL["sales_histogram"] = _histogram(
    f"SELECT least(greatest(unit_sales, 0.0), 100.0) AS v FROM ({_ENRICHED_VIEW}) e WHERE unit_sales IS NOT NULL",
    "v",
    60,
    "rows",
)
EXPECTED_SQL["log_sales_histogram"] = _histogram(
    f"SELECT ln(1 + unit_sales) AS v FROM ({_ENRICHED_VIEW}) e WHERE unit_sales IS NOT NULL", "v", 60, "rows"
)
EXPECTED_SQL["elasticity_histogram"] = _histogram(
    f"WITH {_ENRICHED}, {_DAILY}, {_ELASTICITY} SELECT elasticity AS v FROM elasticity", "v", 40, "segments"
)
