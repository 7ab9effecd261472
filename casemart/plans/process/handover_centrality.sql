-- uses: handover_network
WITH RECURSIVE users AS MATERIALIZED (
    SELECT user_id, sum(received)::BIGINT AS handovers_in, sum(given)::BIGINT AS handovers_out, count(*) OVER () AS n
    FROM (
        SELECT to_user_id AS user_id, handovers AS received, 0 AS given FROM handover_network
        UNION ALL
        SELECT from_user_id, 0, handovers FROM handover_network
    )
    GROUP BY user_id
), scores AS (
    SELECT 0 AS step, *, 1 / n AS centrality FROM users
    UNION ALL
    SELECT step + 1, user_id, handovers_in, handovers_out, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(handovers_out = 0, centrality, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT to_user_id, sum(centrality * handovers / handovers_out) AS inflow
        FROM scores JOIN handover_network ON user_id = from_user_id
        GROUP BY to_user_id
    ) ON user_id = to_user_id
    WHERE step < 20
)
SELECT user_id, handovers_in, handovers_out, centrality FROM scores WHERE step = 20
