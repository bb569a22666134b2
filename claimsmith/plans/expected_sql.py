"""DuckDB SQL stating the expected rows of jobs, over the feed tables as views.

Each constant is a complete query over views named ``claim_feed``,
``member_feed`` and ``provider_feed``.  The tests run them in DuckDB and
compare the rows with the Spark jobs.  The default run time of the jobs
(the newest landing time) is computed in SQL the same way.  DuckDB's
``round`` on doubles differs from Spark's at halves, so rounding goes
through decimals, and money sums go through ``decimal(38,2)``.
"""

from __future__ import annotations

# Accepted text shapes (the same as the Spark parsers).
_INT_RE = r"[+-]?[0-9]+"
_DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DT_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_D_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _int(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{_INT_RE}') THEN TRY_CAST({t} AS INTEGER) END)"


def _amount(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DEC_RE}') THEN "
        f"CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 2) AS DOUBLE) END)"
    )


def _ts(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_DT_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '{_D_RE}') THEN try_strptime({c}, '%Y-%m-%d') END)"
    )


_RAW = ("claim_id", "member_id", "provider_id", "diagnosis", "claim_date", "amount", "paid_amt", "status",
        "adjudicated_date", "source_ts", "src_file", "landed_ts")
_RAW_ORDER = ", ".join(f"r_{c} DESC NULLS LAST" for c in _RAW)

# Normalized and parsed claim rows with raw copies, and the run time.
_PREPARED = f"""
run AS (SELECT max(landed_ts)::TIMESTAMP AS run_ts FROM claim_feed),
prepared AS (
  SELECT
    trim(claim_id, ' ') AS claim_id,
    {_int('member_id')} AS member_id,
    {_int('provider_id')} AS provider_id,
    upper(trim(diagnosis, ' ')) AS diagnosis,
    claim_date,
    {_amount('amount')} AS amount,
    {_amount('paid_amt')} AS paid_amt,
    upper(trim(status, ' ')) AS status,
    adjudicated_date,
    source_ts::TIMESTAMP AS source_ts,
    src_file,
    landed_ts::TIMESTAMP AS landed_ts,
    {_ts('claim_date')} AS claim_ts,
    {_ts('adjudicated_date')} AS adjudicated_ts,
    {", ".join(f"{c} AS r_{c}" for c in _RAW)}
  FROM claim_feed
)"""

_LATEST = f"""{_PREPARED},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
      ORDER BY source_ts DESC NULLS LAST, landed_ts DESC NULLS LAST, {_RAW_ORDER}) AS rn
    FROM prepared WHERE claim_id IS NOT NULL AND member_id IS NOT NULL
  ) WHERE rn = 1
),
clean AS (
  SELECT claim_id, member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status, adjudicated_ts,
    CASE WHEN amount > 0 AND paid_amt IS NOT NULL THEN paid_amt / amount END AS reimbursement_ratio,
    CAST(date_diff('day', CAST(claim_ts AS DATE), CAST(adjudicated_ts AS DATE)) AS INTEGER) AS turnaround_days,
    CASE WHEN amount >= 50000 THEN 1 ELSE 0 END AS high_value_flag,
    (SELECT run_ts FROM run) AS ingestion_ts,
    CAST(year(claim_ts) AS INTEGER) AS year, CAST(month(claim_ts) AS INTEGER) AS month,
    claim_date, adjudicated_date
  FROM latest
),
fact AS (
  SELECT claim_id, member_id, provider_id, claim_ts, amount, paid_amt,
    CASE WHEN amount <> 0 AND paid_amt IS NOT NULL THEN
      CAST(round(CAST(CAST(paid_amt / amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END
      AS reimbursement_ratio,
    turnaround_days,
    CASE WHEN amount >= 50000 THEN 'HIGH' ELSE 'NORMAL' END AS claim_value_bucket,
    CASE WHEN amount >= 50000 THEN '1' ELSE '0' END AS high_value_flag,
    status, ingestion_ts
  FROM clean
)"""


def _money(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,2))) AS DOUBLE)"


NORMALIZED_CLAIMS_SQL = f"""WITH {_PREPARED}
SELECT claim_id, member_id, provider_id, diagnosis, claim_date, amount, paid_amt, status, adjudicated_date,
  source_ts, src_file, landed_ts FROM prepared"""

CLAIM_TIMESTAMPS_SQL = f"""WITH {_PREPARED}
SELECT claim_id, claim_date, claim_ts, adjudicated_date, adjudicated_ts, source_ts, landed_ts FROM prepared"""

CLAIMS_MISSING_KEYS_SQL = f"""WITH {_PREPARED}
SELECT r_claim_id AS claim_id, r_member_id AS member_id, r_provider_id AS provider_id, r_diagnosis AS diagnosis,
  r_claim_date AS claim_date, r_amount AS amount, r_paid_amt AS paid_amt, r_status AS status,
  r_adjudicated_date AS adjudicated_date, source_ts, src_file, landed_ts,
  CASE WHEN claim_id IS NULL THEN 'missing_claim_id' ELSE 'missing_member_id' END AS reason
FROM prepared WHERE claim_id IS NULL OR member_id IS NULL"""

CLAIM_MEASURES_SQL = f"""WITH {_PREPARED}
SELECT claim_id, amount, paid_amt, claim_ts, adjudicated_ts,
  CASE WHEN amount > 0 AND paid_amt IS NOT NULL THEN paid_amt / amount END AS reimbursement_ratio,
  CASE WHEN amount >= 50000 THEN 1 ELSE 0 END AS high_value_flag,
  CAST(date_diff('day', CAST(claim_ts AS DATE), CAST(adjudicated_ts AS DATE)) AS INTEGER) AS turnaround_days
FROM prepared"""

LATEST_CLAIM_VERSIONS_SQL = f"""WITH {_LATEST}
SELECT claim_id, member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status, adjudicated_ts,
  claim_date, adjudicated_date, source_ts, src_file, landed_ts FROM latest"""

CLEAN_CLAIMS_SQL = f"""WITH {_LATEST}
SELECT * FROM clean"""

CLAIM_PARTITION_COUNTS_SQL = f"""WITH {_LATEST}
SELECT year, month, count(*)::BIGINT AS claims FROM clean GROUP BY year, month"""

BAD_AMOUNT_SAMPLE_SQL = f"""WITH {_LATEST}
SELECT claim_id FROM (SELECT DISTINCT claim_id FROM clean WHERE amount <= 0) ORDER BY claim_id LIMIT 10"""

FCT_CLAIMS_SQL = f"""WITH {_LATEST}
SELECT * FROM fact"""

HIGH_VALUE_CLAIMS_SQL = f"""WITH {_LATEST}
SELECT claim_id, member_id, provider_id, claim_ts, amount, paid_amt, status FROM fact
WHERE claim_value_bucket = 'HIGH'"""

COST_BY_STATUS_SQL = f"""WITH {_LATEST},
g AS (SELECT status, count(*)::BIGINT AS claims, {_money('amount')} AS billed, {_money('paid_amt')} AS paid
      FROM fact GROUP BY status)
SELECT *, CASE WHEN billed <> 0 THEN paid / billed END AS payment_ratio FROM g"""

COST_BY_BUCKET_SQL = f"""WITH {_LATEST},
g AS (SELECT claim_value_bucket, count(*)::BIGINT AS claims, {_money('amount')} AS billed,
        {_money('paid_amt')} AS paid FROM fact GROUP BY claim_value_bucket)
SELECT *, CASE WHEN billed <> 0 THEN paid / billed END AS payment_ratio FROM g"""

MEMBER_CLAIMS_DAILY_SQL = f"""WITH {_LATEST}
SELECT member_id, CAST(claim_ts AS DATE) AS claim_date, count(*)::BIGINT AS total_claims,
  {_money('amount')} AS total_claimed_amount, {_money('paid_amt')} AS total_paid_amount,
  CAST(sum(CAST(reimbursement_ratio AS DECIMAL(38,2))) AS DOUBLE) / count(reimbursement_ratio)
    AS avg_reimbursement_ratio
FROM fact GROUP BY member_id, CAST(claim_ts AS DATE)"""

DIAGNOSIS_COST_SQL = f"""WITH {_LATEST}
SELECT diagnosis, count(*)::BIGINT AS claims, {_money('amount')} AS billed, {_money('paid_amt')} AS paid,
  avg(turnaround_days) AS avg_turnaround_days,
  count(*) FILTER (WHERE amount >= 50000)::BIGINT AS high_value_claims
FROM clean GROUP BY diagnosis"""

PROVIDER_DENIAL_RATES_SQL = f"""WITH {_LATEST}
SELECT provider_id, count(*)::BIGINT AS claims,
  count(*) FILTER (WHERE status IN ('DENIED', 'REJECTED'))::BIGINT AS denied,
  count(*) FILTER (WHERE status IN ('DENIED', 'REJECTED')) / count(*) AS denial_rate
FROM fact WHERE provider_id IS NOT NULL GROUP BY provider_id"""

MONTHLY_TREND_SQL = f"""WITH {_LATEST},
m AS (SELECT CAST(date_trunc('month', claim_ts) AS DATE) AS month, count(*)::BIGINT AS claims,
        {_money('amount')} AS billed, {_money('paid_amt')} AS paid
      FROM fact WHERE claim_ts IS NOT NULL GROUP BY 1)
SELECT a.month, a.claims, a.billed, a.paid, b.billed AS prev_billed,
  CASE WHEN b.billed IS NOT NULL AND b.billed <> 0 THEN (a.billed - b.billed) / b.billed END AS billed_change
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

QUALITY_REPORT_SQL = f"""WITH {_LATEST},
c AS (
  SELECT 'not_null_claim_id' AS check_name, count(*) FILTER (WHERE claim_id IS NULL) AS failures FROM fact
  UNION ALL SELECT 'not_null_member_id', count(*) FILTER (WHERE member_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null_amount', count(*) FILTER (WHERE amount IS NULL) FROM fact
  UNION ALL SELECT 'unique_claim_id', count(*) FROM (SELECT claim_id FROM fact WHERE claim_id IS NOT NULL
                                                      GROUP BY claim_id HAVING count(*) > 1)
  UNION ALL SELECT 'paid_within_amount', count(*) FILTER (WHERE paid_amt > amount) FROM fact
  UNION ALL SELECT 'high_value_flagged',
    count(*) FILTER (WHERE amount >= 50000 AND coalesce(high_value_flag = '1', false) = false) FROM fact
)
SELECT check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM c"""

CHECK_PAID_WITHIN_AMOUNT_SQL = f"""WITH {_LATEST}
SELECT claim_id, amount, paid_amt FROM fact WHERE paid_amt > amount"""

CHECK_ACCEPTED_STATUSES_SQL = f"""WITH {_LATEST}
SELECT status, count(*)::BIGINT AS rows FROM fact
WHERE status IS NOT NULL AND status NOT IN ('PAID', 'DENIED', 'PENDING', 'REJECTED') GROUP BY status"""

RAW_DUPLICATE_CLAIMS_SQL = """SELECT trim(claim_id, ' ') AS claim_id, count(*)::BIGINT AS rows,
  count(DISTINCT source_ts)::BIGINT AS versions, count(DISTINCT src_file)::BIGINT AS files,
  min(landed_ts)::TIMESTAMP AS first_landed_ts, max(landed_ts)::TIMESTAMP AS last_landed_ts
FROM claim_feed WHERE claim_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

UNPARSED_CLAIM_DATES_SQL = f"""WITH {_PREPARED}
SELECT claim_id, claim_date, src_file, landed_ts FROM prepared
WHERE claim_date IS NOT NULL AND claim_date <> '' AND claim_ts IS NULL"""


STAGED_CLAIMS_SQL = f"""WITH {_LATEST}
SELECT claim_id, member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status, reimbursement_ratio,
  turnaround_days, CASE WHEN amount >= 50000 THEN 'HIGH' ELSE 'NORMAL' END AS claim_value_bucket,
  high_value_flag, ingestion_ts, year, month FROM clean"""

MEMBER_MONTHLY_SQL = f"""WITH {_LATEST}
SELECT member_id, CAST(date_trunc('month', claim_ts) AS DATE) AS month, count(*)::BIGINT AS claims,
  {_money('amount')} AS billed, {_money('paid_amt')} AS paid, count(DISTINCT provider_id)::BIGINT AS providers
FROM fact WHERE claim_ts IS NOT NULL GROUP BY 1, 2"""

PROVIDER_MONTHLY_TURNAROUND_SQL = f"""WITH {_LATEST}
SELECT provider_id, CAST(date_trunc('month', claim_ts) AS DATE) AS month, count(*)::BIGINT AS claims,
  count(turnaround_days)::BIGINT AS adjudicated, avg(turnaround_days) AS avg_turnaround_days
FROM fact WHERE provider_id IS NOT NULL AND claim_ts IS NOT NULL GROUP BY 1, 2"""

PENDING_AGING_SQL = f"""WITH {_LATEST}
SELECT claim_id, member_id, provider_id, claim_ts, amount,
  CAST(date_diff('day', CAST(claim_ts AS DATE), CAST((SELECT run_ts FROM run) AS DATE)) AS INTEGER) AS age_days
FROM fact WHERE status = 'PENDING'"""

CHECK_NOT_NULL_SQL = f"""WITH {_LATEST}
SELECT 'claim_id' AS column_name, claim_id FROM fact WHERE claim_id IS NULL
UNION ALL SELECT 'member_id', claim_id FROM fact WHERE member_id IS NULL
UNION ALL SELECT 'amount', claim_id FROM fact WHERE amount IS NULL"""

CHECK_UNIQUE_SQL = f"""WITH {_LATEST}
SELECT claim_id, count(*)::BIGINT AS occurrences FROM fact WHERE claim_id IS NOT NULL
GROUP BY claim_id HAVING count(*) > 1"""

CHECK_HIGH_VALUE_FLAG_SQL = f"""WITH {_LATEST}
SELECT claim_id, amount, high_value_flag FROM fact
WHERE amount >= 50000 AND coalesce(high_value_flag = '1', false) = false"""

FRESHNESS_SQL = """SELECT max(landed_ts)::TIMESTAMP AS newest_landed_ts, max(landed_ts)::TIMESTAMP AS as_of,
  0.0::DOUBLE AS age_hours, true AS fresh FROM claim_feed"""

CHECK_MEMBER_RELATIONSHIP_SQL = f"""WITH {_LATEST},
parents AS (SELECT DISTINCT {_int('member_id')} AS member_id FROM member_feed)
SELECT claim_id, member_id FROM fact
WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM parents WHERE member_id IS NOT NULL)"""

CHECK_PROVIDER_RELATIONSHIP_SQL = f"""WITH {_LATEST},
parents AS (SELECT DISTINCT {_int('provider_id')} AS provider_id FROM provider_feed)
SELECT claim_id, provider_id FROM fact
WHERE provider_id IS NOT NULL
  AND provider_id NOT IN (SELECT provider_id FROM parents WHERE provider_id IS NOT NULL)"""

_SAME_ROW = ", ".join(f"r_{c}" for c in _RAW)
CLAIM_FILE_RECONCILIATION_SQL = f"""WITH {_PREPARED},
placed AS (
  SELECT *, claim_id IS NOT NULL AND member_id IS NOT NULL AS usable,
    row_number() OVER (PARTITION BY claim_id, member_id IS NOT NULL
      ORDER BY landed_ts DESC, source_ts DESC, {_RAW_ORDER}) AS place,
    row_number() OVER (PARTITION BY {_SAME_ROW}) AS copy
  FROM prepared
),
-- Of equal rows any may count as the first, so the copies are told apart by number.
counted AS (
  SELECT src_file, landed_ts, usable, place = 1 AS newest, {_SAME_ROW}, count(*) AS copies, bool_or(usable AND place = 1) AS wins
  FROM placed GROUP BY ALL
)
SELECT src_file, landed_ts, sum(n)::BIGINT AS rows, sum(CASE WHEN NOT usable THEN n ELSE 0 END)::BIGINT AS quarantined,
  sum(CASE WHEN usable THEN n - 1 ELSE 0 END)::BIGINT AS repeated,
  sum(CASE WHEN usable AND NOT wins THEN 1 ELSE 0 END)::BIGINT AS superseded,
  sum(CASE WHEN usable AND wins THEN 1 ELSE 0 END)::BIGINT AS in_fact
FROM (SELECT src_file, landed_ts, usable, {_SAME_ROW}, sum(copies) AS n, bool_or(wins) AS wins FROM counted GROUP BY ALL)
GROUP BY src_file, landed_ts"""

# Job name -> DuckDB SQL of its expected rows.
ORACLE_SQL = {
    "normalized_claims": NORMALIZED_CLAIMS_SQL,
    "claim_timestamps": CLAIM_TIMESTAMPS_SQL,
    "claims_missing_keys": CLAIMS_MISSING_KEYS_SQL,
    "claim_measures": CLAIM_MEASURES_SQL,
    "latest_claim_versions": LATEST_CLAIM_VERSIONS_SQL,
    "claim_partition_counts": CLAIM_PARTITION_COUNTS_SQL,
    "clean_claims_zone": CLEAN_CLAIMS_SQL,
    "clean_claims_roundtrip": CLEAN_CLAIMS_SQL,
}
