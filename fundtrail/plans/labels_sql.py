"""DuckDB SQL equivalents of the account list and submission jobs."""

from fundtrail.plans.accounts_sql import ACCOUNT_UNIVERSE
from fundtrail.plans.transfers_sql import account_in_table

F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

CLASS_BALANCE = f"""
    SELECT * EXCLUDE (alert_ids, safe_ids), alert_ids - n_alert AS n_alert_inactive,
           safe_ids - n_safe - n_both AS n_safe_inactive, n_alert - least(10, n_alert) AS train_positive,
           n_unlisted + n_safe - least(10, n_safe) AS train_other,
           train_other / nullif(train_positive, 0) AS positive_weight
    FROM (SELECT count(*) AS n_accounts, count(*) FILTER (is_alert) AS n_alert,
                 count(*) FILTER (is_safe AND NOT is_alert) AS n_safe,
                 count(*) FILTER (NOT is_safe AND NOT is_alert) AS n_unlisted,
                 count(*) FILTER (is_safe AND is_alert) AS n_both,
                 (SELECT count(DISTINCT acct) FROM alert_accts) AS alert_ids,
                 (SELECT count(DISTINCT acct) FROM safe_accts) AS safe_ids
          FROM ({ACCOUNT_UNIVERSE}))"""

SEED_SET = f"""
    SELECT acct, if(is_alert, 1, 0) AS label, is_alert AND is_safe AS on_both
    FROM ({ACCOUNT_UNIVERSE}) WHERE is_alert OR is_safe"""

UPDATED_SAFE_LIST = """
    SELECT acct, bool_and(submission_id IS NOT NULL) AS is_new, count(DISTINCT submission_id) AS zero_submissions,
           min(submitted_at) AS first_flagged_at
    FROM (SELECT acct, submission_id, submitted_at FROM submission_rows JOIN submissions USING (submission_id)
          WHERE label = 1 AND public_f1 = 0
          UNION ALL SELECT acct, NULL, NULL FROM safe_accts)
    WHERE acct IS NOT NULL GROUP BY acct"""

SUBMISSION_QUALITY = f"""
    SELECT submission_id, public_f1, count(acct) AS n_accounts, count(*) FILTER (flagged AND positive) AS tp,
           count(*) FILTER (flagged AND NOT positive) AS fp, count(*) FILTER (positive AND NOT flagged) AS fn,
           {F1} AS f1
    FROM submissions LEFT JOIN (
        SELECT submission_id, acct, count(*) FILTER (label = 1) > 0 AS flagged,
               {account_in_table("acct", "alert_accts")} AS positive
        FROM submission_rows WHERE acct IS NOT NULL GROUP BY submission_id, acct) USING (submission_id)
    GROUP BY submission_id, public_f1"""
