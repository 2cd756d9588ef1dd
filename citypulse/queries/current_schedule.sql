WITH s AS (
  SELECT DISTINCT service_no, polled_at, direction, am_peak, am_offpeak, pm_peak, pm_offpeak FROM bus_schedules
), pick AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY service_no ORDER BY polled_at DESC, direction DESC, am_peak DESC NULLS LAST, am_offpeak DESC NULLS LAST,
                                      pm_peak DESC NULLS LAST, pm_offpeak DESC NULLS LAST) = 1
)
SELECT service_no, polled_at, direction,
       TRY_CAST(regexp_extract(am_peak, '^\s*(\d+)\s*-', 1) AS INTEGER) AS am_peak_min,
       TRY_CAST(regexp_extract(am_offpeak, '^\s*(\d+)\s*-', 1) AS INTEGER) AS am_offpeak_min,
       TRY_CAST(regexp_extract(pm_peak, '^\s*(\d+)\s*-', 1) AS INTEGER) AS pm_peak_min,
       TRY_CAST(regexp_extract(pm_offpeak, '^\s*(\d+)\s*-', 1) AS INTEGER) AS pm_offpeak_min
FROM pick
