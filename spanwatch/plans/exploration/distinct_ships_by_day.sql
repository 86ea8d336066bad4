-- uses: timed_log
SELECT 'all' AS scope, count(DISTINCT ship_id) AS ships, count(*) AS reports FROM timed_log
UNION ALL
SELECT coalesce(strftime(instant, '%Y-%m-%d'), 'unknown'), count(DISTINCT ship_id), count(*)
FROM timed_log
GROUP BY ALL
