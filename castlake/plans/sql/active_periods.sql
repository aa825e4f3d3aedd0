WITH told AS (
    SELECT subscription_id, changed_at, COALESCE(subscription_status = 'Active', FALSE) AS active
    FROM subscription_changes WHERE changed_at IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY subscription_id, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT * FROM told
    QUALIFY active <> COALESCE(LAG(active) OVER (PARTITION BY subscription_id ORDER BY changed_at), FALSE)),
ended AS (
    SELECT *, LEAD(changed_at) OVER (PARTITION BY subscription_id ORDER BY changed_at) AS active_until FROM turns)
SELECT subscription_id, changed_at AS active_from, active_until FROM ended WHERE active
