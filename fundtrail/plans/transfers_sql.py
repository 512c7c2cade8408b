"""DuckDB reference queries for the transfer-level jobs."""

from fundtrail.plans.ingest_sql import VALID_TRANSFERS

# Exact for amounts in [0.0001, 1e16), which DuckDB formats without scientific notation.
AMOUNT_TEXT = "CAST(txn_amt AS VARCHAR)"
DIGITS = {
    name: f"try_cast(regexp_extract({AMOUNT_TEXT}[{index}], '[0-9]') AS INT)"
    for name, index in (("first", 1), ("second", 2), ("third", 3), ("last", -1))
}


def account_in_table(account_col: str, table: str) -> str:
    return f"({account_col} IN (SELECT acct FROM {table} WHERE acct IS NOT NULL))"


ENRICHED_TRANSFERS = """
    SELECT txn_id, DATE '2024-01-01' + txn_date AS txn_day, txn_day + clock AS txn_ts,
           CAST(isodow(txn_day) - 1 AS INT) AS weekday,
           CAST(hour(clock) AS INT) AS txn_hour, CAST(minute(clock) AS INT) AS txn_minute,
           txn_hour = 23 OR txn_hour < 6 AS is_night,
           ln(1 + amount) AS log_amt, amount % 1000 = 0 AS is_round, amount > 30000 AS is_large,
           currency_type IS DISTINCT FROM 'TWD' AS is_foreign, if(is_self_txn = 'Y', 1, 0) AS self_flag
    FROM (SELECT *, if(isfinite(txn_amt) AND txn_amt >= 0, txn_amt, NULL) AS amount,
                 if(regexp_full_match(txn_time, '([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){2}'),
                    CAST(try_strptime(txn_time, '%H:%M:%S') AS TIME), NULL) AS clock
          FROM transfers)"""

AMOUNT_DIGITS = f"""
    SELECT txn_id, {AMOUNT_TEXT} AS amount_text, {", ".join(f"{sql} AS {name}_digit" for name, sql in DIGITS.items())}
    FROM (SELECT txn_id, if(isfinite(txn_amt), txn_amt, NULL) AS txn_amt FROM transfers)"""

FIRST_DIGIT_HISTOGRAM = f"""
    SELECT {DIGITS["first"]} AS first_digit, count(*) AS n_transfers, count(*) / sum(count(*)) OVER () AS share
    FROM {VALID_TRANSFERS} GROUP BY 1"""

FORWARD_RATES = f"""
    WITH days AS (
        SELECT DISTINCT currency_type, txn_date FROM {VALID_TRANSFERS} WHERE currency_type != 'TWD'
    ), closes AS (
        SELECT txn_date, base_ccy, quote_ccy, rate_date, rate
        FROM (SELECT DISTINCT txn_date FROM days) JOIN fx_rates
          ON rate_date - DATE '2024-01-01' BETWEEN txn_date AND txn_date + 1399
        WHERE isfinite(rate) AND rate > 0
        QUALIFY row_number() OVER (PARTITION BY txn_date, base_ccy, quote_ccy ORDER BY rate_date, rate DESC) = 1
    ), priced AS (
        SELECT base_ccy AS currency_type, txn_date, rate, rate_date, NULL::DATE AS usd_leg_date
        FROM closes WHERE quote_ccy = 'TWD' AND base_ccy != 'MXN'
        UNION ALL
        SELECT 'MXN', txn_date, home.rate * leg.rate, home.rate_date, leg.rate_date
        FROM closes home JOIN closes leg USING (txn_date)
        WHERE home.base_ccy = 'USD' AND home.quote_ccy = 'TWD' AND leg.base_ccy = 'MXN' AND leg.quote_ccy = 'USD'
    )
    SELECT * FROM days LEFT JOIN priced USING (currency_type, txn_date)"""

CONVERTED_TRANSFERS = f"""(
    SELECT v.*, if(currency_type = 'TWD', 1, r.rate) AS rate,
           if(currency_type = 'TWD', txn_amt, floor(txn_amt * r.rate * 100 + 0.5) / 100) AS amt_twd
    FROM {VALID_TRANSFERS} v LEFT JOIN ({FORWARD_RATES}) r USING (currency_type, txn_date))"""

HOME_AMOUNTS = (
    f"SELECT txn_id, currency_type, txn_amt, rate, amt_twd FROM {CONVERTED_TRANSFERS}"
)

DAILY_CURRENCY_VOLUME = f"""
    SELECT txn_date, currency_type, count(*) AS n_transfers, count(*) - count(amt_twd) AS n_unpriced,
           sum(txn_amt) AS amt_sum, coalesce(sum(amt_twd), 0) AS twd_sum, count(*) FILTER (amt_twd > 30000) AS n_large
    FROM {CONVERTED_TRANSFERS} GROUP BY txn_date, currency_type"""

LARGE_NIGHT_TRANSFERS = f"""
    SELECT txn_id, from_acct, to_acct, txn_ts, amt_twd, amt_twd % 1000 = 0 AS is_round,
           {account_in_table("from_acct", "alert_accts")} AS from_alert, {account_in_table("to_acct", "alert_accts")} AS to_alert
    FROM {CONVERTED_TRANSFERS} WHERE amt_twd > 30000 AND (hh >= 22 OR hh < 6)"""
