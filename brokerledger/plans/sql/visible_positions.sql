-- Positions each user may see per period: own holdings, holdings of the
-- holders of positions granted with a live POS grant, and everything with a
-- live ALL grant.
WITH holders AS (
    SELECT DISTINCT period_id, ancestor_position AS position, holder_user AS holder
    FROM position_links
    WHERE ancestor_position = descendant_position AND holder_user IS NOT NULL
), live AS (
    SELECT * FROM access_grants WHERE removed_at > TIMESTAMP '2025-01-01 00:00:00'
), via AS (
    SELECT period_id, holder AS user_name, holder AS via FROM holders
    UNION
    SELECT h.period_id, g.user_name, h.holder AS via
    FROM live g JOIN holders h ON g.grant_value = CAST(h.position AS VARCHAR)
    WHERE g.grant_type = 'POS'
)
SELECT DISTINCT v.user_name, l.period_id, l.descendant_position AS position
FROM via v
JOIN holders h ON h.period_id = v.period_id AND h.holder = v.via
JOIN position_links l ON l.period_id = h.period_id AND l.ancestor_position = h.position
UNION
SELECT DISTINCT g.user_name, l.period_id, l.descendant_position AS position
FROM (SELECT DISTINCT user_name FROM live WHERE grant_type = 'ALL') g, position_links l
WHERE l.period_id IS NOT NULL AND l.descendant_position IS NOT NULL
