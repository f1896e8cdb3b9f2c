-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
WITH standing AS (
  SELECT origen, id_venta, numero_pago, CAST(fecha_pago AS DATE) AS vence, saldo_pago_total <> 0 AS unpaid
  FROM tabla_pagos
  WHERE numero_pago IS NOT NULL AND fecha_pago IS NOT NULL AND saldo_pago_total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY origen, id_venta, numero_pago ORDER BY fecha_pago DESC, saldo_pago_total DESC) = 1
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY origen, id_venta ORDER BY vence, numero_pago) AS place,
         row_number() OVER (PARTITION BY origen, id_venta, unpaid ORDER BY vence, numero_pago) AS place_of_kind,
         count(*) OVER (PARTITION BY origen, id_venta) AS n
  FROM standing WHERE vence < current_date
),
runs AS (
  SELECT origen, id_venta, count(*) AS racha, min(vence) AS desde, max(place) = max(n) AS last
  FROM placed WHERE unpaid
  GROUP BY origen, id_venta, place - place_of_kind
)
SELECT v.origen, v.id_venta, COALESCE(max(r.racha), 0) AS racha_maxima,
       COALESCE(max(r.racha) FILTER (WHERE r.last), 0) AS racha_actual, max(r.desde) FILTER (WHERE r.last) AS racha_desde
FROM venta v LEFT JOIN runs r ON r.origen = v.origen AND r.id_venta = v.id_venta
WHERE v.status_venta IN (7, 8)
GROUP BY v.origen, v.id_venta
