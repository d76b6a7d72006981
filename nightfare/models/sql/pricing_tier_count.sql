SELECT 3 AS k
