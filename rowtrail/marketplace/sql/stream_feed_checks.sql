SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_rows,
    count(*) - count(DISTINCT change_id) AS repeats,
    count(DISTINCT change_id) FILTER (id IS NULL) AS null_ids,
    count(DISTINCT change_id) FILTER (updated_at IS NULL) AS null_times,
    count(DISTINCT change_id) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS late_changes
FROM status_feed
GROUP BY window_start
