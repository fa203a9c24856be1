"""What the reports on shop events return, as SQL over the ``events`` table."""

from __future__ import annotations

_SESSIONS = """known AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts FROM known
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
),
sessions AS (
    SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS events,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
    FROM numbered GROUP BY user_id, visit
)"""

USER_SESSIONS_SQL = f"WITH {_SESSIONS} SELECT * FROM sessions"

PEAK_CONCURRENT_VISITS_SQL = f"""WITH {_SESSIONS},
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(started_at)), date_trunc('hour', max(started_at)), INTERVAL 1 HOUR)) AS hour
    FROM sessions
),
moments AS (
    SELECT hour, hour AS at FROM hours
    UNION SELECT date_trunc('hour', started_at), started_at FROM sessions
),
counted AS (
    SELECT m.hour, m.at, count(s.user_id) AS open
    FROM moments m LEFT JOIN sessions s ON s.started_at <= m.at AND m.at < s.ended_at + INTERVAL 30 MINUTE
    GROUP BY m.hour, m.at
)
SELECT hour, (SELECT count(*) FROM sessions s WHERE date_trunc('hour', s.started_at) = c.hour) AS started, max(open) AS peak
FROM counted c GROUP BY hour"""

PURCHASE_FUNNEL_SQL = """WITH views AS (
    SELECT DISTINCT user_id, ts FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL
),
clicked AS (
    SELECT v.user_id, v.ts, min(c.ts) AS click FROM views v
    LEFT JOIN events c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
    GROUP BY v.user_id, v.ts
),
journeys AS (
    SELECT v.user_id, v.ts, any_value(v.click) AS click, min(p.ts) AS purchase FROM clicked v
    LEFT JOIN events p ON p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > v.click AND p.ts <= v.ts + INTERVAL 24 HOUR
    GROUP BY v.user_id, v.ts
),
steps AS (
    SELECT 1 AS step, 'view' AS event_type, count(*) AS journeys, count(DISTINCT user_id) AS users FROM journeys
    UNION ALL SELECT 2, 'click', count(*), count(DISTINCT user_id) FROM journeys WHERE click IS NOT NULL
    UNION ALL SELECT 3, 'purchase', count(*), count(DISTINCT user_id) FROM journeys WHERE purchase IS NOT NULL
)
SELECT *, journeys / nullif((SELECT count(*) FROM journeys), 0) AS share FROM steps"""

STREAM_SIGNUP_PURCHASES_SQL = """WITH seen AS (SELECT DISTINCT * FROM events)
SELECT s.user_id, s.event_id AS signup_id, s.ts AS signup_at, p.event_id AS purchase_id, p.ts AS purchase_at, p.value
FROM seen s JOIN seen p ON s.user_id = p.user_id AND p.ts >= s.ts AND p.ts <= s.ts + INTERVAL 24 HOUR
WHERE s.event_type = 'signup' AND p.event_type = 'purchase'"""
