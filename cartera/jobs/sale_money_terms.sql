-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, precio_venta, total_pagado AS total_cobrado, saldo_total AS total_por_cobrar,
       CASE WHEN cantidad_enganche > total_pagado THEN total_pagado ELSE cantidad_enganche END AS enganche_pagado,
       numero_pagos + 1 AS meses_financia
FROM venta
WHERE status_venta IN (7, 8)
