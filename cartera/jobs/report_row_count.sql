-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH dated AS (
  SELECT CASE WHEN regexp_full_match(fecha_cierre_venta, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_cierre_venta, '%Y-%m-%d') AS DATE) END AS fecha_contrato
  FROM venta WHERE status_venta IN (7, 8)
)
SELECT COUNT(*) AS report_rows, COUNT(*) = 0 AS is_empty
FROM dated
WHERE CASE WHEN month(fecha_contrato) BETWEEN 1 AND 3 THEN 1 WHEN month(fecha_contrato) BETWEEN 4 AND 6 THEN 2 WHEN month(fecha_contrato) BETWEEN 7 AND 9 THEN 3 ELSE 4 END
    = CASE WHEN month(current_date) BETWEEN 1 AND 3 THEN 1 WHEN month(current_date) BETWEEN 4 AND 6 THEN 2 WHEN month(current_date) BETWEEN 7 AND 9 THEN 3 ELSE 4 END
