SELECT unnest([2, 3, 4, 5, 6]) AS k
