-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta,
       CASE WHEN cantidad_enganche > total_pagado THEN total_pagado ELSE cantidad_enganche END AS enganche_pagado
FROM venta
WHERE status_venta IN (7, 8)
