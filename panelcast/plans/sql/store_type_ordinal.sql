-- Store format code to ordinal; only exact A, B, C map to 0, 1, 2.
SELECT Store, Type,
       CAST(CASE Type WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 ELSE -1 END AS INTEGER) AS TypeOrdinal
FROM stores
