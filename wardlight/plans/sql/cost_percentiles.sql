SELECT scope, department, cost_count, q[1] AS p50, q[2] AS p90, q[3] AS p99
FROM (
    SELECT if(grouping(department) = 1, 'all', 'department') AS scope,
           department,
           count(*) AS cost_count,
           [round(x, 4) FOR x IN quantile_cont(cost_per_encounter::DOUBLE, [0.5, 0.9, 0.99])] AS q
    FROM encounters
    WHERE cost_per_encounter IS NOT NULL
    GROUP BY ROLLUP (department)
)
