SELECT device.category AS value, count(*) AS rows
FROM web_events
WHERE device.category IS NOT NULL AND device.category NOT IN ('desktop', 'mobile', 'tablet')
GROUP BY device.category
