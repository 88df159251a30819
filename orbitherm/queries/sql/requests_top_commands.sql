WITH totals AS (
    SELECT request_id, command,
           sum(if(bin_start BETWEEN coalesce(start_date, bin_start)
               AND coalesce(end_date, last_date),
                  n, 0))::BIGINT AS total
    FROM view_requests JOIN $chart_command_counts USING (craft_id) GROUP BY ALL
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY total DESC, command))::INT AS place,
       command, total
FROM totals QUALIFY place <= 10
