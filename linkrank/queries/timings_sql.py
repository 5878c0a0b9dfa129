"""DuckDB SQL equivalents of the queries in `linkrank.queries.timings`."""

from linkrank.queries.inputs_sql import TIMINGS

TIME_PANELS = f"""
WITH {TIMINGS}
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY process, seconds DESC) AS position,
    process, label, seconds
FROM timings
JOIN (VALUES ('class_8', '8%'), ('class_8_workers_2', '8%2'), ('class_4', '4%')) AS p(panel, names)
    ON process LIKE names"""

SORTED_TIMINGS = f"""
WITH {TIMINGS}
SELECT *, row_number() OVER (ORDER BY process, seconds DESC, line_id) AS position FROM timings"""

MACHINE_TIMINGS = f"""
WITH {TIMINGS} SELECT line_id, process, seconds, label FROM timings WHERE process LIKE '8%'"""

MACHINE_AND_WORKER_TIMINGS = f"{MACHINE_TIMINGS} AND process LIKE '%2'"

DISTINCT_LABELS = f"""
WITH {TIMINGS}
SELECT label, min(process) AS first_process, row_number() OVER (ORDER BY min(process)) AS position
FROM timings GROUP BY label"""

TIME_SUMMARY = f"""
WITH {TIMINGS}
SELECT process, count(duration) AS n_runs, count(*) FILTER (failed) AS n_failed,
    min(duration) AS min_seconds, median(duration) AS median_seconds,
    avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM (SELECT *, if(failed, NULL, seconds) AS duration FROM submissions) GROUP BY process"""

WORKER_SPEEDUP = rf"""
WITH {TIMINGS},
medians AS (
    SELECT regexp_replace(process, '-\d+$', '') AS setup,
        regexp_extract(process, '\d+$')::INT AS workers,
        count(*) AS n_runs, median(seconds) AS median_seconds
    FROM timings WHERE regexp_full_match(process, '(?s).+-\d{{1,4}}') GROUP BY ALL)
SELECT *, min(workers) OVER same_setup AS base_workers,
    arg_min(median_seconds, workers) OVER same_setup / nullif(median_seconds, 0) AS speedup
FROM medians WINDOW same_setup AS (PARTITION BY setup)"""

PARTITIONING_GAIN = f"""
WITH {TIMINGS},
medians AS (SELECT process, median(seconds) AS seconds FROM timings GROUP BY process),
keyed AS (
    SELECT process, regexp_replace(process, '_keyed', '') AS plain_process, seconds AS keyed_seconds
    FROM medians WHERE contains(process, '_keyed'))
SELECT keyed.*, seconds AS plain_seconds, keyed_seconds / nullif(seconds, 0) AS time_ratio
FROM keyed LEFT JOIN medians ON medians.process = plain_process"""
