WITH totals AS (
    SELECT craft_id, command, sum(if(bin_start <= last_date, n, 0))::BIGINT AS total
    FROM $chart_command_counts GROUP BY ALL
)
SELECT craft_id, (row_number() OVER (PARTITION BY craft_id ORDER BY total DESC, command))::INT
           AS place,
       command, total
FROM totals QUALIFY place <= 10
