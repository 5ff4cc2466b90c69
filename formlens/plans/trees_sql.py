"""DuckDB SQL reference query for the Gini and entropy gain of every candidate decision tree split."""

from formlens.plans.common_sql import labelled, plain_values

SPLIT_GAINS = f"""
    WITH answers AS MATERIALIZED (
        SELECT idx, value, label FROM {plain_values("responses")} JOIN {labelled("responses")} USING (row_id)
    ),
    thresholds AS (
        SELECT idx, value AS threshold FROM answers GROUP BY idx, value
        QUALIFY value < max(value) OVER (PARTITION BY idx)
    ),
    shares AS (
        SELECT idx, threshold, value <= threshold AS is_left, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY idx, threshold, is_left) AS p
        FROM answers JOIN thresholds USING (idx) GROUP BY idx, threshold, label, ROLLUP (is_left)
    ),
    sides AS (
        SELECT idx, threshold, is_left, sum(n) AS size, if(is_left IS NULL, 1, -1) * sum(n) AS signed_size,
            1 - sum(p * p) AS gini, -sum(p * log2(p)) AS entropy
        FROM shares GROUP BY idx, threshold, is_left
    )
    SELECT idx, threshold, (max(size) FILTER (is_left))::BIGINT AS n_left,
        (max(size) FILTER (NOT is_left))::BIGINT AS n_right,
        sum(signed_size * gini) / max(size) AS gini_gain, sum(signed_size * entropy) / max(size) AS entropy_gain
    FROM sides GROUP BY idx, threshold"""
