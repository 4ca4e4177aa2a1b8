WITH p AS (SELECT row_number() OVER () AS id, user_id, full_name,
             coalesce(income_streams.average_monthly_income_in_gbp, income_streams.average_monthly_income_gbp) AS mean,
             coalesce(income_streams.monthly_income_standard_deviation_in_gbp, income_streams.monthly_income_std_dev_gbp) AS std,
             income_streams.income_events_last_6_months AS ev FROM (SELECT DISTINCT * FROM personas)),
m AS (SELECT id, month(e."date") AS mon, sum(e.amount) AS total, count(*) AS n FROM (SELECT id, unnest(ev) AS e FROM p)
      WHERE e.amount IS NOT NULL AND e."date" BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY ALL),
t AS (SELECT id, sum(n) AS n, sum(total) AS total, max(total) AS peak FROM m GROUP BY id)
SELECT user_id, full_name, mean, std, coalesce(n, 0)::BIGINT, coalesce(total, 0),
  coalesce(total, 0)::DOUBLE / nullif(6 * mean::DOUBLE, 0), peak, (peak - mean)::DOUBLE / nullif(std::DOUBLE, 0)
FROM p LEFT JOIN t USING (id)
