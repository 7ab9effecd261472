-- uses: issue_measures
WITH outcomes AS (
    SELECT type_name AS issue_type, greatest(if(is_open, raw_age, raw_resolve), 0)::INT AS duration_days,
        count(*) FILTER (NOT is_open) AS resolved, count(*) FILTER (is_open) AS censored
    FROM issue_measures
    WHERE if(is_open, raw_age, raw_resolve) IS NOT NULL
    GROUP BY ALL
), exposed AS (
    SELECT *, sum(resolved + censored) OVER (PARTITION BY issue_type ORDER BY duration_days DESC)::BIGINT AS at_risk
    FROM outcomes
)
SELECT issue_type, duration_days, at_risk, resolved, censored,
    product(1 - resolved / at_risk) OVER (PARTITION BY issue_type ORDER BY duration_days) AS unresolved_share
FROM exposed
