WITH t AS (SELECT collector, epoch_ms(ts) AS t FROM feed_lines), g AS (SELECT collector, lag(t) OVER (PARTITION BY collector ORDER BY t) AS p, t FROM t) SELECT collector, (to_timestamp(0) + to_milliseconds(p)) AS outage_start, (to_timestamp(0) + to_milliseconds(t)) AS outage_end, (t - p) / 1000.0 AS seconds FROM g WHERE t - p > 300000
