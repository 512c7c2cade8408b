"""DuckDB SQL equivalents of the model input jobs."""

from fundtrail.plans.accounts_sql import ACCOUNT_FEATURES


def zero_vector_sql(length: int) -> str:
    return f"repeat([0::DOUBLE], {length})"


TRAINING_TABLE = f"""
    SELECT acct, features, is_alert, CAST(embedding AS DOUBLE[]) AS embedding
    FROM ({ACCOUNT_FEATURES}) FULL JOIN acct_embeddings USING (acct)"""

FEATURE_MATRIX = f"""
    SELECT acct, coalesce(features, {zero_vector_sql(102)}) || coalesce(embedding, {zero_vector_sql(128)}) AS inputs,
           if(features IS NULL, 102, 0) + if(embedding IS NULL, 128, 0) AS n_filled
    FROM ({TRAINING_TABLE})"""

ALIGNED_REQUESTS = f"""
    SELECT request_pos, acct, features, embedding FROM predict_requests LEFT JOIN ({TRAINING_TABLE}) USING (acct)"""

INCOMPLETE_REQUESTS = f"""
    SELECT request_pos, acct, if(features IS NULL, 102, 0) AS missing_features,
           if(embedding IS NULL, 128, 0) AS missing_embedding
    FROM ({ALIGNED_REQUESTS}) WHERE features IS NULL OR embedding IS NULL"""
