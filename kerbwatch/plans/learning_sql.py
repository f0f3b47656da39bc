"""DuckDB SQL equivalents of the models in ``plans.learning`` that have a closed-form solution."""

from kerbwatch.plans.shared_sql import DIGEST, STORED_READINGS

RAW_CONVERSIONS = f"""
WITH {DIGEST},
counted AS (FROM history WHERE node_id IS NOT NULL AND sensor_path IS NOT NULL AND raw_number IS NOT NULL),
lines AS (
    SELECT node_id, sensor_path, count(*) AS pairs, regr_slope(hrf_number, raw_number) AS slope,
           regr_intercept(hrf_number, raw_number) AS intercept
    FROM counted WHERE hrf_number IS NOT NULL GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT raw_number) > 1
)
SELECT node_id, sensor_path, pairs, count(raw_number) AS gaps, slope, intercept,
       avg(intercept + slope * raw_number) AS mean_estimate
FROM lines LEFT JOIN (FROM counted WHERE hrf_number IS NULL) USING (node_id, sensor_path)
GROUP BY ALL
"""

DUST_CALIBRATIONS = f"""
WITH {STORED_READINGS},
means AS (
    SELECT vsn, hour_ts, avg(value_hrf) FILTER (sensor_path = 'alphasense.opc_n2.pm2_5') AS y,
           avg(value_hrf) FILTER (sensor_path = 'dustbox.lx5.pm2_5') AS x,
           avg(value_hrf) FILTER (sensor_path = 'weatherkit.th40.humidity') AS h
    FROM usable WHERE vsn IS NOT NULL GROUP BY vsn, hour_ts HAVING x + y + h IS NOT NULL
),
fits AS (
    SELECT vsn,
           if(max(x) - min(x) > 1e-9 AND max(h) - min(h) > 1e-9 AND corr(x, h) ^ 2 < 1 - 1e-12,
              var_pop(x) * var_pop(h) - covar_pop(x, h) ^ 2, NULL) AS determinant,
           (covar_pop(x, y) * var_pop(h) - covar_pop(h, y) * covar_pop(x, h)) / determinant AS dust_weight,
           (covar_pop(h, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, h)) / determinant AS humidity_weight,
           avg(y) - dust_weight * avg(x) - humidity_weight * avg(h) AS intercept
    FROM means GROUP BY vsn HAVING count(*) >= 24
)
SELECT vsn, count(*) AS hours, intercept, dust_weight, humidity_weight, sqrt(avg((y - x) ^ 2)) AS rmse_before,
       sqrt(avg((y - intercept - dust_weight * x - humidity_weight * h) ^ 2)) AS rmse_after
FROM means JOIN fits USING (vsn) GROUP BY ALL
"""
