-- uses: judged_snapshots
WITH fetches AS (
    SELECT feed, ok, reason, fetched_at::DATE AS fetch_date,
           dense_rank() OVER (ORDER BY feed, user_id, location_id, calendar_id, report_date) AS source
    FROM judged_snapshots
),
marked AS (
    SELECT *, max(fetch_date) FILTER (reason IS NULL)
                  OVER (PARTITION BY source ORDER BY fetch_date) AS last_good
    FROM fetches
)
SELECT feed, fetch_date, count(*) AS n_snapshots, count(*) FILTER (NOT ok) AS n_failed,
       count(reason) FILTER (ok) AS n_broken, avg((reason IS NULL)::INT) AS usable_share,
       count(DISTINCT source) AS n_sources,
       count(DISTINCT source) FILTER (last_good < fetch_date) AS n_stale_sources,
       count(DISTINCT source) FILTER (last_good IS NULL) AS n_blind_sources
FROM marked
GROUP BY ALL
