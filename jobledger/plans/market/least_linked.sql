-- For each `node` of the caller's relation `links` (node, link): the least node that it can reach.
WITH RECURSIVE spokes AS (
    SELECT node, min(node) OVER (PARTITION BY link) AS hub FROM links WHERE link IS NOT NULL
), edges AS MATERIALIZED (
    SELECT node, hub AS neighbour FROM spokes UNION SELECT hub, node FROM spokes
), reached AS (
    SELECT node, node AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (node) WHERE origin < neighbour
)
SELECT node, min(origin) AS root FROM reached GROUP BY node
