-- Visits per local day of their beginning, and those that got to a view, a click after it and a purchase after that.
WITH marked AS (
    SELECT user_id, ts, event_type,
           max(ts) OVER earlier AS before, max(CASE WHEN event_type = 'purchase' THEN ts END) OVER earlier AS bought_before
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
), starts AS (
    SELECT DISTINCT user_id, ts AS began FROM marked
    WHERE before IS NULL OR ts > before + INTERVAL 24 HOURS OR bought_before = before
), visits AS (
    SELECT e.user_id, s.began, e.ts, e.event_type
    FROM marked e ASOF JOIN starts s ON e.user_id = s.user_id AND e.ts >= s.began
), views AS (
    SELECT user_id, began, min(CASE WHEN event_type = 'view' THEN ts END) AS viewed FROM visits GROUP BY ALL
), clicks AS (
    SELECT v.user_id, v.began, v.viewed, min(CASE WHEN event_type = 'click' AND ts >= viewed THEN ts END) AS clicked
    FROM views v JOIN visits USING (user_id, began) GROUP BY ALL
), purchases AS (
    SELECT c.user_id, c.began, c.viewed, c.clicked, min(CASE WHEN event_type = 'purchase' AND ts >= clicked THEN ts END) AS purchased
    FROM clicks c JOIN visits USING (user_id, began) GROUP BY ALL
)
SELECT timezone('America/Sao_Paulo', timezone('UTC', began))::date AS day, count(*) AS visits, count(viewed) AS viewed,
       count(clicked) AS clicked, count(purchased) AS purchased, count(purchased) / count(*) AS conversion_rate
FROM purchases GROUP BY 1
