SELECT operating_system,
       CASE
         WHEN o IS NULL THEN NULL
         WHEN o LIKE '%android%' THEN 'android'
         WHEN o LIKE '%ios%' OR o LIKE '%ipados%' OR o LIKE '%iphone%' THEN 'ios'
         WHEN o LIKE '%windows%' THEN 'windows'
         WHEN o LIKE '%mac%' OR o LIKE '%os x%' THEN 'macos'
         WHEN o LIKE '%chrome os%' OR o LIKE '%chromeos%' THEN 'chromeos'
         WHEN o LIKE '%linux%' THEN 'linux'
         ELSE o
       END AS os_family,
       events
FROM (
  SELECT device_operating_system AS operating_system, lower(trim(device_operating_system)) AS o, count(*) AS events
  FROM {{staged_events}}
  GROUP BY device_operating_system
)
