"""DuckDB reference queries for the score-log jobs."""

from fundtrail.plans.labels_sql import F1
from fundtrail.plans.transfers_sql import account_in_table

SCORES = f"""(
    SELECT *, {account_in_table("acct", "alert_accts")} AS positive
    FROM (SELECT DISTINCT * FROM round_scores WHERE score BETWEEN 0 AND 1))"""

THRESHOLDS = f"""
    SELECT run_id, round_no, count(*) AS n_scored, max_score, min_score, upper_cut, lower_cut,
           count(*) FILTER (score > upper_cut) AS n_above, count(*) FILTER (score < lower_cut) AS n_below
    FROM (SELECT *, CASE WHEN max_score > 0.95 THEN 0.95 WHEN max_score > 0.8 THEN max_score ELSE 1 END AS upper_cut,
                 CASE WHEN min_score < 0.05 THEN 0.05 WHEN min_score < 0.2 THEN min_score ELSE 0 END AS lower_cut
          FROM (SELECT *, max(score) OVER same_round AS max_score, min(score) OVER same_round AS min_score
                FROM {SCORES} WHERE NOT held_out WINDOW same_round AS (PARTITION BY run_id, round_no)))
    GROUP BY ALL"""

PSEUDO_LABELS = f"""
    SELECT run_id, acct, label, if(is_listed, 0, round_no) AS added_round
    FROM (SELECT *, CASE WHEN is_listed THEN if(positive, 1, 0) WHEN score > upper_cut THEN 1
                         WHEN score < lower_cut THEN 0 END AS label
          FROM (SELECT *, positive OR {account_in_table("acct", "safe_accts")} AS is_listed FROM {SCORES} WHERE NOT held_out)
          JOIN ({THRESHOLDS}) USING (run_id, round_no))
    WHERE label IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_id, acct ORDER BY round_no) = 1"""

DISTINCT_TRAINING_SET = f"""
    SELECT run_id, acct, label, added_round, count(*) OVER same AS n_merged,
           count(*) OVER same - count(*) OVER (PARTITION BY run_id, embedding, label) AS n_conflicts
    FROM ({PSEUDO_LABELS}) JOIN acct_embeddings USING (acct)
    WINDOW same AS (PARTITION BY run_id, embedding)
    QUALIFY row_number() OVER (PARTITION BY run_id, embedding ORDER BY added_round, label DESC, acct) = 1"""

HOLDOUT_F1 = f"""
    SELECT run_id, round_no, upper_cut,
           count(*) FILTER (score > upper_cut AND positive) AS tp,
           count(*) FILTER (score > upper_cut AND NOT positive) AS fp,
           count(*) FILTER (score <= upper_cut AND positive) AS fn,
           count(*) FILTER (score <= upper_cut AND NOT positive) AS tn, {F1} AS f1
    FROM ({THRESHOLDS}) LEFT JOIN (FROM {SCORES} WHERE held_out) USING (run_id, round_no)
    GROUP BY run_id, round_no, upper_cut"""

CONVERGENCE = f"""
    WITH labels AS ({PSEUDO_LABELS}), sized AS (
        SELECT run_id, round_no,
               (SELECT count(*) FROM labels WHERE labels.run_id = f.run_id AND added_round < f.round_no) AS train_size,
               f1
        FROM ({HOLDOUT_F1}) f
    ), judged AS (
        SELECT *, row_number() OVER ten > 10 AND count(DISTINCT train_size) OVER ten = 1
                  AND stddev_pop(f1) OVER ten < 0.01 AS converged
        FROM sized WINDOW ten AS (PARTITION BY run_id ORDER BY round_no ROWS 9 PRECEDING)
    )
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY converged DESC,
           if(converged, round_no, -round_no)) = 1 AS is_stop
    FROM judged"""

FOCAL_LOSS = f"""
    SELECT run_id, round_no, held_out, count(*) AS n_scored, count(*) FILTER (positive) AS n_positive,
           avg(-ln(q)) AS mean_log_loss, avg(-if(positive, 0.25, 0.75) * (1 - q) * (1 - q) * ln(q)) AS mean_focal_loss
    FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p, if(positive, p, 1 - p) AS q FROM {SCORES})
    GROUP BY run_id, round_no, held_out"""

THRESHOLD_CURVE = f"""
    WITH counted AS (
        SELECT DISTINCT run_id, round_no, score AS cut, count(*) FILTER (positive) OVER above AS tp,
               count(*) FILTER (NOT positive) OVER above AS fp,
               count(*) FILTER (positive) OVER (PARTITION BY run_id, round_no ORDER BY score) AS fn
        FROM {SCORES} WHERE held_out
        WINDOW above AS (PARTITION BY run_id, round_no ORDER BY score DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    )
    SELECT *, row_number() OVER (PARTITION BY run_id, round_no ORDER BY f1 DESC, cut DESC) = 1 AS is_best
    FROM (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_value,
                 coalesce(tp / nullif(tp + fn, 0), 0) AS recall_value, {F1} AS f1 FROM counted)"""

LOGGED_VERDICTS = f"""
    SELECT request_pos, acct, score, if(score > 0.9999995, 1, 0) AS label
    FROM predict_requests
    LEFT JOIN (FROM {SCORES} QUALIFY run_id = max(run_id) OVER () AND round_no = 2) USING (acct)"""
