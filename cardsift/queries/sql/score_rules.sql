-- The scoring rules, in the order in which their reasons are listed.
SELECT *
FROM (VALUES
    (1, 'Rapid repeated transaction', 3),
    (2, 'Repeated anonymized feature pattern', 2),
    (3, 'Extreme amount bucket', 2),
    (4, 'Amount outlier', 1),
    (5, 'Night-time context paired with extreme amount', 1),
    (6, 'Rapid repeat during business hours', 1)
) AS rules (place, reason, points)
