r"""Reference SQL for DuckDB, one constant per query, used to test the Spark plans.

Each statement reads the views wallet_cdc, balance_snapshots and daily_rates
(the stored tables) and returns the same rows as the query of the same name,
with money as DOUBLE. They state the rules in plain SQL and are meant to be
easy to check by eye, not to be fast. Times are compared in UTC.
"""

from __future__ import annotations

# Clean events: the ingestion rule for event_time and amount.
CLEAN_EVENTS_CTE = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              AND substr(event_time, 12, 2) <= '23' AND substr(event_time, 15, 2) <= '59'
              AND substr(event_time, 18, 2) <= '59'
         THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                            ELSE event_time || 'Z' END AS TIMESTAMPTZ) END AS ts,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(amount) AS DECIMAL(38,18)) END AS amt
  FROM wallet_cdc
), clean AS (
  SELECT ts AS event_time, user_id, account_id, amt AS amount, transaction_type, cdc_operation,
         cdc_sequence_num, source_system,
         DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS event_date,
         ingested_at
  FROM parsed
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND amt IS NOT NULL
)"""

# Balance days: net change, counts, running balance and previous-row outflow.
BALANCE_DAYS_CTE = r"""
, daily AS (
  SELECT user_id, event_date AS date, SUM(amount) AS net_change, COUNT(*) AS events,
         COUNT(*) FILTER (WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT')) AS outflow_events
  FROM clean GROUP BY user_id, event_date
), days AS (
  SELECT *, outflow_events > 0 AS has_outflow,
         SUM(net_change) OVER (PARTITION BY user_id ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance,
         LAG(outflow_events > 0) OVER (PARTITION BY user_id ORDER BY date) AS prev_outflow
  FROM daily
)"""

# Cleaned rates: one row per valid date (the data has no conflicting dates).
RATES_CTE = r"""
, rate_rows AS (
  SELECT TRY_CAST(CAST(date AS VARCHAR) AS DATE) AS d,
         CASE WHEN regexp_full_match(trim(rate), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(rate) AS DECIMAL(38,18)) END AS r
  FROM daily_rates
  WHERE regexp_full_match(CAST(date AS VARCHAR), '\d{4}-\d{2}-\d{2}')
), rates AS (
  SELECT d AS date, MIN(r) AS rate FROM rate_rows WHERE d IS NOT NULL AND r IS NOT NULL GROUP BY d
)"""

# Payouts with the published rates (or 0.001 on days without one).
PAYOUTS_CTE = r"""
, payouts AS (
  SELECT d.user_id, d.date, d.balance, COALESCE(r.rate, 0.001) AS rate, r.rate IS NULL AS rate_is_default,
         CAST(d.balance AS DECIMAL(24,6)) * CAST(COALESCE(r.rate, 0.001) AS DECIMAL(12,10)) AS interest_amount
  FROM days d LEFT JOIN rates r ON d.date = r.date
  WHERE d.balance > 100 AND NOT COALESCE(d.prev_outflow, FALSE)
), ledger AS (
  SELECT user_id, event_date AS date, amount AS interest_amount, 'event' AS entry_type FROM clean
  UNION ALL
  SELECT user_id, date, interest_amount, 'interest' FROM payouts
)"""

BASE = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + RATES_CTE + PAYOUTS_CTE

CLEAN_EVENTS = CLEAN_EVENTS_CTE + r"""
SELECT event_time, user_id, account_id, CAST(amount AS DOUBLE) AS amount, transaction_type, cdc_operation,
       cdc_sequence_num, source_system, event_date
FROM clean"""

WALLET_HISTORY = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
SELECT user_id, date, CAST(balance AS DOUBLE) AS balance FROM days"""

FLAT_RATE_LEDGER = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
SELECT user_id, event_date AS date, CAST(amount AS DOUBLE) AS interest_amount FROM clean
UNION ALL
SELECT user_id, date, CAST(CAST(balance AS DECIMAL(24,6)) * 0.001 AS DOUBLE)
FROM days WHERE balance > 100 AND NOT COALESCE(prev_outflow, FALSE)"""

LEDGER = BASE + r"""
SELECT user_id, date, CAST(interest_amount AS DOUBLE) AS interest_amount FROM ledger"""

TYPED_LEDGER = BASE + r"""
SELECT user_id, date, CAST(interest_amount AS DOUBLE) AS interest_amount, entry_type FROM ledger"""

INTEREST_PAYOUTS = BASE + r"""
SELECT user_id, date, CAST(balance AS DOUBLE) AS balance, CAST(rate AS DOUBLE) AS rate, rate_is_default,
       CAST(interest_amount AS DOUBLE) AS interest_amount
FROM payouts"""

ELIGIBILITY_REPORT = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
SELECT user_id, date, CAST(balance AS DOUBLE) AS balance, has_outflow, prev_outflow,
       balance > 100 AS above_threshold, balance > 100 AND NOT COALESCE(prev_outflow, FALSE) AS eligible
FROM days"""

HIGH_VALUE_TRANSACTIONS = BASE + r"""
SELECT user_id, date, CAST(interest_amount AS DOUBLE) AS interest_amount FROM ledger WHERE interest_amount > 100"""

STABLE_BALANCES = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
SELECT a.user_id, CAST(a.balance AS DOUBLE) AS balance, a.date
FROM days a
WHERE a.balance > 100 AND NOT EXISTS (
  SELECT 1 FROM days b
  WHERE b.user_id = a.user_id AND b.date = a.date + 1 AND b.balance <> a.balance)"""

NEGATIVE_BALANCES = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
SELECT user_id, date, CAST(balance AS DOUBLE) AS balance FROM days WHERE balance < 0"""

DAILY_RATES = CLEAN_EVENTS_CTE + RATES_CTE + r"""
SELECT date, CAST(rate AS DOUBLE) AS rate FROM rates"""

RATE_VALIDATION = r"""
WITH parsed AS (
  SELECT date, rate, published_at,
         CASE WHEN regexp_full_match(CAST(date AS VARCHAR), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(CAST(date AS VARCHAR) AS DATE) END AS d,
         CASE WHEN regexp_full_match(trim(rate), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(rate) AS DECIMAL(38,18)) END AS r
  FROM daily_rates
), ranges AS (
  SELECT d, MIN(r) AS lo, MAX(r) AS hi FROM parsed WHERE d IS NOT NULL AND r IS NOT NULL GROUP BY d
)
SELECT p.date, p.rate, p.published_at,
       CASE WHEN p.d IS NULL THEN 'bad_date' WHEN p.r IS NULL THEN 'bad_rate' ELSE 'conflict' END AS reason
FROM parsed p LEFT JOIN ranges g ON p.d = g.d
WHERE p.d IS NULL OR p.r IS NULL OR g.lo <> g.hi"""

RATE_SCHEDULE = CLEAN_EVENTS_CTE + RATES_CTE + r"""
, cal AS (
  SELECT CAST(unnest(generate_series(MIN(event_date)::TIMESTAMP, MAX(event_date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM clean
)
SELECT c.date, CAST(COALESCE(r.rate, 0.001) AS DOUBLE) AS rate, r.rate IS NULL AS is_default
FROM cal c LEFT JOIN rates r ON c.date = r.date"""

REPLAY_FREE_HISTORY = CLEAN_EVENTS_CTE + r"""
, once AS (SELECT DISTINCT ON (cdc_sequence_num) * FROM clean)
SELECT user_id, date, CAST(SUM(net) OVER (PARTITION BY user_id ORDER BY date) AS DOUBLE) AS balance
FROM (SELECT user_id, event_date AS date, SUM(amount) AS net FROM once GROUP BY ALL)"""

SIGNED_AMOUNTS = CLEAN_EVENTS_CTE + r"""
SELECT event_time, user_id, account_id,
       CAST(CASE WHEN transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT') THEN -abs(amount) ELSE amount END AS DOUBLE)
         AS amount,
       transaction_type, cdc_operation, cdc_sequence_num, source_system, event_date
FROM clean"""

SIGNED_WALLET_HISTORY = CLEAN_EVENTS_CTE + r"""
, signed AS (
  SELECT user_id, event_date,
         CASE WHEN transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT') THEN -abs(amount) ELSE amount END AS amount
  FROM clean)
SELECT user_id, date, CAST(SUM(net) OVER (PARTITION BY user_id ORDER BY date) AS DOUBLE) AS balance
FROM (SELECT user_id, event_date AS date, SUM(amount) AS net FROM signed GROUP BY ALL)"""

BUSIEST_WALLETS = CLEAN_EVENTS_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
       events / (SELECT COUNT(*) FROM clean) AS share
FROM (SELECT user_id, COUNT(*) AS events FROM clean GROUP BY user_id)
ORDER BY events DESC, user_id LIMIT 20"""

UNSIGNED_OUTFLOWS_BY_SOURCE = CLEAN_EVENTS_CTE + r"""
SELECT source_system, COUNT(*) AS outflows, COUNT(*) FILTER (WHERE amount > 0) AS positive,
       COUNT(*) FILTER (WHERE amount = 0) AS zero,
       COUNT(*) FILTER (WHERE amount > 0) / COUNT(*) AS positive_share
FROM clean
WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT') AND source_system IS NOT NULL
GROUP BY source_system"""

QUARANTINE_CTE = r"""
, validated AS (
  SELECT event_time, user_id, account_id, amount, transaction_type, cdc_operation, cdc_sequence_num,
         source_system, ingested_at, memo,
         list_filter([
           CASE WHEN ts IS NULL THEN 'bad_event_time' END,
           CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
           CASE WHEN amt IS NULL THEN 'bad_amount' END,
           CASE WHEN transaction_type IS NULL
                  OR transaction_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER_IN', 'TRANSFER_OUT', 'REFUND')
                THEN 'bad_transaction_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM parsed
)"""

CDC_QUARANTINE = CLEAN_EVENTS_CTE + QUARANTINE_CTE + r"""
SELECT * FROM validated WHERE len(reasons) > 0"""

QUALITY_METRICS = CLEAN_EVENTS_CTE + QUARANTINE_CTE + r"""
SELECT 'rows_read' AS metric, COUNT(*) AS rows FROM validated
UNION ALL SELECT 'rows_valid', COUNT(*) FILTER (WHERE len(reasons) = 0) FROM validated
UNION ALL SELECT 'rows_rejected', COUNT(*) FILTER (WHERE len(reasons) > 0) FROM validated
UNION ALL SELECT 'bad_event_time', COUNT(*) FILTER (WHERE list_contains(reasons, 'bad_event_time')) FROM validated
UNION ALL SELECT 'missing_user_id', COUNT(*) FILTER (WHERE list_contains(reasons, 'missing_user_id')) FROM validated
UNION ALL SELECT 'bad_amount', COUNT(*) FILTER (WHERE list_contains(reasons, 'bad_amount')) FROM validated
UNION ALL SELECT 'bad_transaction_type', COUNT(*) FILTER (WHERE list_contains(reasons, 'bad_transaction_type')) FROM validated"""

LATE_ARRIVALS = CLEAN_EVENTS_CTE + r"""
SELECT user_id, MIN(event_date) AS first_affected_date, COUNT(*) AS late_events
FROM clean
WHERE ingested_at >= TIMESTAMPTZ '2025-05-20 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-05-20 00:00:00+00'
GROUP BY user_id"""

WALLET_STATE_AS_OF = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
SELECT user_id, date AS last_date, CAST(balance AS DOUBLE) AS balance, has_outflow AS last_day_outflow
FROM days
WHERE date <= DATE '2025-05-31'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC) = 1"""

DAILY_LEDGER_TOTALS = BASE + r"""
SELECT date,
       COUNT(*) FILTER (WHERE entry_type = 'event') AS event_rows,
       CAST(COALESCE(SUM(interest_amount) FILTER (WHERE entry_type = 'event'), 0) AS DOUBLE) AS event_amount,
       COUNT(*) FILTER (WHERE entry_type = 'interest') AS payout_rows,
       CAST(COALESCE(SUM(interest_amount) FILTER (WHERE entry_type = 'interest'), 0) AS DOUBLE) AS interest_paid
FROM ledger GROUP BY date"""

LEDGER_TOTALS = BASE + r"""
SELECT COUNT(*) AS ledger_rows, CAST(COALESCE(SUM(interest_amount), 0) AS DOUBLE) AS ledger_total,
       COUNT(*) FILTER (WHERE entry_type = 'event') AS event_rows,
       CAST(COALESCE(SUM(interest_amount) FILTER (WHERE entry_type = 'event'), 0) AS DOUBLE) AS principal_total,
       COUNT(*) FILTER (WHERE entry_type = 'interest') AS payout_rows,
       CAST(COALESCE(SUM(interest_amount) FILTER (WHERE entry_type = 'interest'), 0) AS DOUBLE) AS interest_total
FROM ledger"""

MONTHLY_USER_INTEREST = BASE + r"""
SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS payouts,
       CAST(SUM(interest_amount) AS DOUBLE) AS interest, CAST(AVG(balance) AS DOUBLE) AS avg_balance
FROM payouts GROUP BY ALL"""

TOP_INTEREST_EARNERS = BASE + r"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(total AS DOUBLE) AS total_interest, payouts
FROM (SELECT user_id, SUM(interest_amount) AS total, COUNT(*) AS payouts FROM payouts GROUP BY user_id)
ORDER BY total DESC, user_id LIMIT 10"""

WALLET_DAILY_STATEMENT = BASE + r"""
SELECT d.user_id, d.date, CAST(d.balance - d.net_change AS DOUBLE) AS opening_balance,
       CAST(d.net_change AS DOUBLE) AS net_change, CAST(d.balance AS DOUBLE) AS closing_balance, d.events,
       d.has_outflow, CAST(COALESCE(p.interest_amount, 0) AS DOUBLE) AS interest
FROM days d LEFT JOIN payouts p USING (user_id, date)"""

WALLET_ACTIVITY_SUMMARY = BASE + r"""
SELECT d.user_id, MIN(d.date) AS first_date, MAX(d.date) AS last_date, COUNT(*) AS active_days,
       CAST(SUM(d.events) AS BIGINT) AS events, CAST(SUM(d.outflow_events) AS BIGINT) AS outflow_events,
       CAST(SUM(d.net_change) AS DOUBLE) AS final_balance,
       CAST(COALESCE(SUM(p.interest_amount), 0) AS DOUBLE) AS interest_total
FROM days d LEFT JOIN payouts p USING (user_id, date)
GROUP BY d.user_id"""

CALENDAR_CTE = r"""
, end_day AS (SELECT MAX(event_date) AS e FROM clean)
, spans AS (
  SELECT user_id, date, balance, has_outflow,
         COALESCE(LEAD(date) OVER (PARTITION BY user_id ORDER BY date) - 1, (SELECT e FROM end_day)) AS span_end
  FROM days
), cal_days AS (
  SELECT s.user_id, CAST(g.day AS DATE) AS date, s.balance
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.date::TIMESTAMP, s.span_end::TIMESTAMP, INTERVAL 1 DAY)) AS day) g
), outflow_days AS (SELECT user_id, date FROM days WHERE has_outflow)
, cal_payouts AS (
  SELECT c.user_id, c.date, c.balance,
         CAST(c.balance AS DECIMAL(24,6)) * CAST(COALESCE(r.rate, 0.001) AS DECIMAL(12,10)) AS interest_amount
  FROM cal_days c LEFT JOIN rates r ON c.date = r.date
  WHERE c.balance > 100
    AND NOT EXISTS (SELECT 1 FROM outflow_days o WHERE o.user_id = c.user_id AND o.date = c.date - 1)
)"""

CALENDAR_INTEREST = BASE + CALENDAR_CTE + r"""
SELECT user_id, date, CAST(balance AS DOUBLE) AS balance, CAST(interest_amount AS DOUBLE) AS interest_amount
FROM cal_payouts"""

CALENDAR_INTEREST_GAP = BASE + CALENDAR_CTE + r"""
, r AS (SELECT user_id, SUM(interest_amount) AS v FROM payouts GROUP BY user_id)
, c AS (SELECT user_id, SUM(interest_amount) AS v FROM cal_payouts GROUP BY user_id)
SELECT COALESCE(r.user_id, c.user_id) AS user_id, CAST(COALESCE(r.v, 0) AS DOUBLE) AS row_interest,
       CAST(COALESCE(c.v, 0) AS DOUBLE) AS calendar_interest,
       CAST(COALESCE(c.v, 0) - COALESCE(r.v, 0) AS DOUBLE) AS difference
FROM r FULL OUTER JOIN c ON r.user_id = c.user_id"""

PROFILE_ROW_COUNT = "SELECT COUNT(*) AS rows FROM wallet_cdc"

PROFILE_TRANSACTION_TYPES = r"""
SELECT transaction_type, COUNT(*) AS rows FROM wallet_cdc WHERE transaction_type IS NOT NULL GROUP BY 1"""

PROFILE_CDC_OPERATIONS = r"""
SELECT cdc_operation, COUNT(*) AS rows FROM wallet_cdc WHERE cdc_operation IS NOT NULL GROUP BY 1"""

PROFILE_SOURCE_SYSTEMS = r"""
SELECT source_system, COUNT(*) AS rows FROM wallet_cdc WHERE source_system IS NOT NULL GROUP BY 1"""

PROFILE_NULLS = r"""
UNPIVOT (
  SELECT COUNT(*) FILTER (WHERE event_time IS NULL) AS event_time,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS user_id,
         COUNT(*) FILTER (WHERE account_id IS NULL) AS account_id,
         COUNT(*) FILTER (WHERE amount IS NULL) AS amount,
         COUNT(*) FILTER (WHERE transaction_type IS NULL) AS transaction_type,
         COUNT(*) FILTER (WHERE cdc_operation IS NULL) AS cdc_operation,
         COUNT(*) FILTER (WHERE cdc_sequence_num IS NULL) AS cdc_sequence_num,
         COUNT(*) FILTER (WHERE source_system IS NULL) AS source_system,
         COUNT(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at,
         COUNT(*) FILTER (WHERE memo IS NULL) AS memo
  FROM wallet_cdc
) ON COLUMNS(*) INTO NAME column_name VALUE nulls"""

PROFILE_DAILY_VOLUME = CLEAN_EVENTS_CTE + r"""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS event_date, COUNT(*) AS rows
FROM parsed WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

PROFILE_SOURCE_DAILY_VOLUME = CLEAN_EVENTS_CTE + r"""
SELECT source_system, DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS event_date,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE amt IS NULL) AS invalid_amounts
FROM parsed WHERE ts IS NOT NULL AND source_system IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_EVENTS = r"""
SELECT event_time, user_id, account_id, amount, transaction_type, cdc_operation, cdc_sequence_num,
       source_system, ingested_at, memo, COUNT(*) AS copies
FROM wallet_cdc GROUP BY ALL HAVING COUNT(*) > 1"""

INCREMENTAL_EXPORT = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
, old AS (SELECT DISTINCT user_id, date, balance FROM balance_snapshots)
, new AS (SELECT user_id, date, CAST(balance AS DOUBLE) AS balance FROM days)
SELECT COALESCE(n.user_id, o.user_id) AS user_id, COALESCE(n.date, o.date) AS date,
       CASE WHEN o.user_id IS NULL THEN 'insert' WHEN n.user_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.balance AS old_balance, n.balance AS new_balance
FROM old o FULL OUTER JOIN new n ON o.user_id = n.user_id AND o.date = n.date
WHERE o.user_id IS NULL OR n.user_id IS NULL OR o.balance IS DISTINCT FROM n.balance"""

SNAPSHOT_RECONCILIATION = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
, old AS (
  SELECT user_id, date, COUNT(*) AS n, COUNT(DISTINCT balance) AS distinct_values,
         COUNT(balance) AS filled, MIN(balance) AS balance
  FROM balance_snapshots GROUP BY user_id, date
), new AS (SELECT user_id, date, CAST(balance AS DOUBLE) AS balance FROM days)
, keys AS (
  SELECT COALESCE(o.date, n.date) AS date, o.user_id IS NOT NULL AS in_old, n.user_id IS NOT NULL AS in_new,
         o.user_id IS NOT NULL AND (o.distinct_values > 1 OR (o.filled > 0 AND o.filled < o.n)) AS conflict,
         o.balance AS old_balance, n.balance AS new_balance
  FROM old o FULL OUTER JOIN new n ON o.user_id = n.user_id AND o.date = n.date
)
SELECT date,
       COUNT(*) FILTER (WHERE in_old) AS snapshot_keys,
       COUNT(*) FILTER (WHERE in_new) AS history_keys,
       COUNT(*) FILTER (WHERE in_old AND in_new AND NOT conflict
                        AND old_balance IS NOT DISTINCT FROM new_balance) AS equal,
       COUNT(*) FILTER (WHERE in_old AND in_new AND NOT conflict
                        AND old_balance IS DISTINCT FROM new_balance) AS different,
       COUNT(*) FILTER (WHERE in_old AND NOT in_new AND NOT conflict) AS snapshot_only,
       COUNT(*) FILTER (WHERE in_new AND NOT in_old) AS history_only,
       COUNT(*) FILTER (WHERE conflict) AS conflicting_keys,
       MAX(abs(old_balance - new_balance)) FILTER (WHERE in_old AND in_new AND NOT conflict
                                                  AND NOT isnan(old_balance)) AS max_abs_difference
FROM keys GROUP BY date"""

STREAMING_WALLET_BALANCES = CLEAN_EVENTS_CTE + r"""
SELECT user_id, CAST(SUM(amount) AS DOUBLE) AS balance, MAX(event_date) AS last_event_date, COUNT(*) AS events
FROM clean GROUP BY user_id"""

STREAMING_DAILY_VOLUME = CLEAN_EVENTS_CTE + r"""
SELECT event_date, COUNT(*) AS events, CAST(SUM(amount) AS DOUBLE) AS amount_total FROM clean GROUP BY event_date"""

BACKFILL_HISTORY_WITH_INTEREST = BASE + r"""
SELECT d.user_id, d.date, CAST(d.balance AS DOUBLE) AS balance, CAST(p.interest_amount AS DOUBLE) AS interest_amount
FROM days d LEFT JOIN payouts p USING (user_id, date)"""

DAILY_PAYOUT_2025_05_15 = BACKFILL_HISTORY_WITH_INTEREST + r"""
WHERE d.date = DATE '2025-05-15'"""


INTEREST_LEDGER_OVER_SNAPSHOTS = CLEAN_EVENTS_CTE + RATES_CTE + r"""
, history AS (SELECT DISTINCT user_id, date, balance FROM balance_snapshots)
, outflow_days AS (
  SELECT DISTINCT user_id, event_date AS date FROM clean WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT')
), flagged AS (
  SELECT h.user_id, h.date, h.balance,
         LAG(o.user_id IS NOT NULL) OVER (PARTITION BY h.user_id ORDER BY h.date) AS prev_outflow
  FROM history h LEFT JOIN outflow_days o ON h.user_id = o.user_id AND h.date = o.date
)
SELECT user_id, event_date AS date, CAST(amount AS DOUBLE) AS interest_amount FROM clean
UNION ALL
SELECT f.user_id, f.date,
       CAST(CAST(f.balance AS DECIMAL(24,6)) * CAST(COALESCE(r.rate, 0.001) AS DECIMAL(12,10)) AS DOUBLE)
FROM flagged f LEFT JOIN rates r ON f.date = r.date
WHERE f.balance > 100 AND NOT isnan(f.balance) AND NOT COALESCE(f.prev_outflow, FALSE)"""


ACCOUNT_BALANCES = CLEAN_EVENTS_CTE + r"""
SELECT user_id, account_id, date,
       CAST(SUM(net) OVER (PARTITION BY user_id, account_id ORDER BY date) AS DOUBLE) AS balance
FROM (SELECT user_id, account_id, event_date AS date, SUM(amount) AS net FROM clean GROUP BY ALL)"""

ACCOUNT_STATEMENT = CLEAN_EVENTS_CTE + r"""
, account_daily AS (
  SELECT user_id, account_id, event_date AS date, SUM(amount) AS net, COUNT(*) AS events
  FROM clean GROUP BY ALL
), running AS (
  SELECT *, SUM(net) OVER (PARTITION BY user_id, account_id ORDER BY date) AS closing FROM account_daily
)
SELECT user_id, account_id, date, CAST(closing - net AS DOUBLE) AS opening_balance, CAST(net AS DOUBLE) AS net_change,
       CAST(closing AS DOUBLE) AS closing_balance, events
FROM running"""

INTEREST_WITHHELD = BASE + r"""
SELECT d.user_id, CAST(date_trunc('month', d.date) AS DATE) AS month, COUNT(*) AS blocked_days,
       CAST(SUM(CAST(d.balance AS DECIMAL(24,6)) * CAST(COALESCE(r.rate, 0.001) AS DECIMAL(12,10))) AS DOUBLE)
         AS interest_withheld
FROM days d LEFT JOIN rates r ON d.date = r.date
WHERE d.balance > 100 AND COALESCE(d.prev_outflow, FALSE)
GROUP BY ALL"""


LATE_EVENT_CORRECTIONS = BASE + r"""
, late AS (
  SELECT user_id, MIN(event_date) AS first_day
  FROM clean
  WHERE ingested_at >= TIMESTAMPTZ '2025-05-20 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-05-20 00:00:00+00'
  GROUP BY user_id
)
SELECT d.user_id, d.date, CAST(d.balance AS DOUBLE) AS balance, CAST(p.interest_amount AS DOUBLE) AS interest_amount
FROM days d JOIN late l ON d.user_id = l.user_id AND d.date >= l.first_day
LEFT JOIN payouts p ON p.user_id = d.user_id AND p.date = d.date"""


HISTORY_SUMMARY = f"SELECT COUNT(*) AS history_rows, COUNT(DISTINCT user_id) AS users FROM ({WALLET_HISTORY})"

TRANSACTION_STATEMENT = CLEAN_EVENTS_CTE + r"""
SELECT user_id, ROW_NUMBER() OVER upto AS line, event_time, account_id, transaction_type, CAST(amount AS DOUBLE) AS amount,
       cdc_sequence_num, CAST(SUM(amount) OVER upto AS DOUBLE) AS balance
FROM clean
WINDOW upto AS (PARTITION BY user_id ORDER BY event_time, cdc_sequence_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

DAILY_WALLET_LIABILITIES = CLEAN_EVENTS_CTE + BALANCE_DAYS_CTE + r"""
, dates AS (
  SELECT CAST(UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date FROM days
), held AS (
  SELECT t.date, d.balance
  FROM dates t JOIN days d ON d.date <= t.date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY t.date, d.user_id ORDER BY d.date DESC) = 1
)
SELECT date, COUNT(*) AS wallets, CAST(SUM(GREATEST(balance, 0)) AS DOUBLE) AS owed,
       CAST(SUM(LEAST(balance, 0)) AS DOUBLE) AS overdrawn, COUNT(*) FILTER (WHERE balance > 100) AS above_threshold
FROM held GROUP BY date"""

# Units of money are numbered per user in the order they come in and go out; equal numbers meet.
MONEY_RETENTION = CLEAN_EVENTS_CTE + r"""
, moves AS (
  SELECT user_id, event_date AS date, amount > 0 AS inward, SUM(ABS(amount)) AS moved
  FROM clean WHERE amount <> 0 GROUP BY ALL
), units AS (
  SELECT *, SUM(moved) OVER (PARTITION BY user_id, inward ORDER BY date) AS upto FROM moves
), met AS (
  SELECT i.user_id, i.date AS in_date, GREATEST(i.date, o.date) AS out_date,
         LEAST(i.upto, o.upto) - GREATEST(i.upto - i.moved, o.upto - o.moved) AS amount
  FROM units i JOIN units o ON i.user_id = o.user_id AND i.inward AND NOT o.inward
    AND i.upto > o.upto - o.moved AND o.upto > i.upto - i.moved
), kept AS (
  SELECT i.user_id, i.date AS in_date, NULL AS out_date, LEAST(i.moved, i.upto - COALESCE(o.total, 0)) AS amount
  FROM units i LEFT JOIN (SELECT user_id, MAX(upto) AS total FROM units WHERE NOT inward GROUP BY user_id) o USING (user_id)
  WHERE i.inward AND i.upto > COALESCE(o.total, 0)
)
SELECT in_date, out_date, CAST(SUM(amount) AS DOUBLE) AS amount, COUNT(DISTINCT user_id) AS wallets
FROM (FROM met UNION ALL FROM kept) GROUP BY in_date, out_date"""

ACCOUNT_INTEREST_SPLIT = BASE + r"""
, split AS (
  SELECT p.user_id, c.account_id, p.date, SUM(c.amount) AS account_balance, ANY_VALUE(p.balance) AS balance,
         ANY_VALUE(p.interest_amount) AS interest
  FROM payouts p JOIN clean c ON c.user_id = p.user_id AND c.event_date <= p.date
  GROUP BY p.user_id, c.account_id, p.date
)
SELECT user_id, account_id, date, CAST(account_balance AS DOUBLE) AS account_balance,
       CAST(account_balance AS DOUBLE) / CAST(balance AS DOUBLE) AS share,
       CAST(interest AS DOUBLE) * (CAST(account_balance AS DOUBLE) / CAST(balance AS DOUBLE)) AS interest_amount
FROM split"""

# Every day's run computed alone, over the records that had landed by 23:59.
NIGHTLY_RUN_ACCURACY = BASE + r"""
, runs AS (SELECT DISTINCT event_date AS run FROM clean
), seen AS (
  SELECT run, clean.* FROM clean JOIN runs ON event_date <= run
   AND epoch_us(ingested_at) <= epoch_us(CAST(run AS TIMESTAMP) + INTERVAL '23 hours 59 minutes')
), seen_daily AS (
  SELECT run, user_id, event_date AS date, SUM(amount) AS net_change, COUNT(*) AS events,
         BOOL_OR(COALESCE(transaction_type IN ('WITHDRAWAL', 'TRANSFER_OUT'), FALSE)) AS has_outflow
  FROM seen GROUP BY run, user_id, event_date
), seen_days AS (
  SELECT *, SUM(net_change) OVER w AS balance, LAG(has_outflow) OVER w AS prev_outflow FROM seen_daily
  WINDOW w AS (PARTITION BY run, user_id ORDER BY date)
), paid AS (
  SELECT user_id, d.date, balance,
         CAST(balance AS DECIMAL(24,6)) * CAST(COALESCE(r.rate, 0.001) AS DECIMAL(12,10)) AS interest_amount
  FROM seen_days d LEFT JOIN rates r ON d.date = r.date
  WHERE d.date = run AND balance > 100 AND NOT COALESCE(prev_outflow, FALSE)
), compared AS (
  SELECT COALESCE(a.date, b.date) AS date, a.interest_amount AS paid, b.interest_amount AS due,
         a.balance IS DISTINCT FROM b.balance AS wrong
  FROM paid a FULL JOIN payouts b ON a.user_id = b.user_id AND a.date = b.date
), sums AS (SELECT date, SUM(paid) AS paid, SUM(due) AS due, COUNT(*) FILTER (WHERE wrong) AS wrong FROM compared GROUP BY date
), counts AS (SELECT event_date, COUNT(*) AS events FROM clean GROUP BY event_date
), seen_counts AS (SELECT run, SUM(events) AS events_seen FROM seen_daily WHERE date = run GROUP BY run)
SELECT event_date, events, CAST(COALESCE(events_seen, 0) AS BIGINT) AS events_seen, CAST(COALESCE(paid, 0) AS DOUBLE) AS interest_paid,
       CAST(COALESCE(due, 0) AS DOUBLE) AS interest_due, COALESCE(wrong, 0) AS users_to_correct
FROM counts LEFT JOIN sums ON date = event_date LEFT JOIN seen_counts ON run = event_date"""

# The ledger over the records landed before 2025-05-20, against the ledger over all.
_LEDGER_BEFORE = LEDGER.replace("FROM wallet_cdc", "FROM wallet_cdc WHERE ingested_at < TIMESTAMPTZ '2025-05-20 00:00:00+00'")
LEDGER_CHANGES = f"""
SELECT *, 'insert' AS change FROM (({LEDGER}) EXCEPT ALL ({_LEDGER_BEFORE}))
UNION ALL
SELECT *, 'delete' FROM (({_LEDGER_BEFORE}) EXCEPT ALL ({LEDGER}))"""

SQL_EXAMPLES = f"""
SELECT 'high_value_transactions' AS query, COUNT(*) AS rows FROM ({HIGH_VALUE_TRANSACTIONS})
UNION ALL SELECT 'stable_balances', COUNT(*) FROM ({STABLE_BALANCES})
UNION ALL SELECT 'all_transactions', LEAST(COUNT(*), 10) FROM ({LEDGER})"""


def by_query() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "cdc_ingest": CLEAN_EVENTS,
        "history_summary": HISTORY_SUMMARY,
        "flat_rate_ledger": FLAT_RATE_LEDGER,
        "typed_ledger": TYPED_LEDGER,
        "interest_payouts": INTEREST_PAYOUTS,
        "eligibility_report": ELIGIBILITY_REPORT,
        "high_value_transactions": HIGH_VALUE_TRANSACTIONS,
        "stable_balances": STABLE_BALANCES,
        "negative_balances": NEGATIVE_BALANCES,
        "daily_rates": DAILY_RATES,
        "rate_schedule": RATE_SCHEDULE,
        "rate_validation": RATE_VALIDATION,
        "replay_free_history": REPLAY_FREE_HISTORY,
        "signed_amounts": SIGNED_AMOUNTS,
        "signed_wallet_history": SIGNED_WALLET_HISTORY,
        "busiest_wallets": BUSIEST_WALLETS,
        "unsigned_outflows_by_source": UNSIGNED_OUTFLOWS_BY_SOURCE,
        "cdc_quarantine": CDC_QUARANTINE,
        "quality_metrics": QUALITY_METRICS,
        "late_arrivals": LATE_ARRIVALS,
        "wallet_state_as_of": WALLET_STATE_AS_OF,
        "daily_ledger_totals": DAILY_LEDGER_TOTALS,
        "ledger_totals": LEDGER_TOTALS,
        "monthly_user_interest": MONTHLY_USER_INTEREST,
        "top_interest_earners": TOP_INTEREST_EARNERS,
        "wallet_daily_statement": WALLET_DAILY_STATEMENT,
        "wallet_activity_summary": WALLET_ACTIVITY_SUMMARY,
        "calendar_interest": CALENDAR_INTEREST,
        "calendar_interest_gap": CALENDAR_INTEREST_GAP,
        "profile_row_count": PROFILE_ROW_COUNT,
        "profile_transaction_types": PROFILE_TRANSACTION_TYPES,
        "profile_cdc_operations": PROFILE_CDC_OPERATIONS,
        "profile_source_systems": PROFILE_SOURCE_SYSTEMS,
        "profile_nulls": PROFILE_NULLS,
        "profile_daily_volume": PROFILE_DAILY_VOLUME,
        "profile_source_daily_volume": PROFILE_SOURCE_DAILY_VOLUME,
        "duplicate_events": DUPLICATE_EVENTS,
        "account_balances": ACCOUNT_BALANCES,
        "account_statement": ACCOUNT_STATEMENT,
        "interest_withheld": INTEREST_WITHHELD,
        "late_event_corrections": LATE_EVENT_CORRECTIONS,
        "streaming_wallet_balances": STREAMING_WALLET_BALANCES,
        "streaming_daily_volume": STREAMING_DAILY_VOLUME,
        "transaction_statement": TRANSACTION_STATEMENT,
        "daily_wallet_liabilities": DAILY_WALLET_LIABILITIES,
        "money_retention": MONEY_RETENTION,
        "account_interest_split": ACCOUNT_INTEREST_SPLIT,
        "nightly_run_accuracy": NIGHTLY_RUN_ACCURACY,
    }
