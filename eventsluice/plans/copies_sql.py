"""DuckDB reference queries for :mod:`eventsluice.plans.copies`."""

from eventsluice.plans import sql
from eventsluice.plans.sql import (
    EVENT_COLUMNS,
    RECORD_COLUMNS,
    STAGED,
    count_where,
    total,
)
from eventsluice.schemas import RECORD_FIELDS

_RETRY_KEY_COLUMNS = (
    "evtt, tsc, tzo, bfg, rid, chid, plt, ver, bld, snid, psnid, snn, data"
)
_NON_ACTION_FIELDS = [
    field for field in RECORD_FIELDS if field not in ("rid", "snid", "tsc", "evtt")
]

DISTINCT_DEVICE_REPORTS = """
    SELECT DISTINCT * REPLACE (
        list_transform(
            list_sort(list_transform(settings, lambda entry: {
                'has_entry': entry IS NOT NULL, 'has_name': entry.name IS NOT NULL, 'name': entry.name,
                'has_value': entry.value IS NOT NULL, 'entry': entry})),
            lambda sortable: sortable.entry) AS settings)
    FROM device_reports"""

FIRST_DELIVERIES = f"""
    SELECT {RECORD_COLUMNS}, landed_at, count(*) OVER (PARTITION BY {EVENT_COLUMNS}) AS deliveries FROM {STAGED}
    QUALIFY row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY landed_at, tsl NULLS LAST, headers NULLS LAST) = 1"""

RETRY_BURSTS = f"""
    SELECT {_RETRY_KEY_COLUMNS}, min(tss) AS first_tss, max(tss) AS last_tss, count(tss) AS tries, {total("copies")} AS deliveries
    FROM (
        SELECT *, sum(starts) OVER (PARTITION BY {_RETRY_KEY_COLUMNS} ORDER BY tss) AS burst
        FROM (
            SELECT *, CASE WHEN CAST(tss AS HUGEINT) - lag(tss) OVER (PARTITION BY {_RETRY_KEY_COLUMNS} ORDER BY tss) <= 300
                           THEN 0 ELSE 1 END AS starts
            FROM (SELECT {_RETRY_KEY_COLUMNS}, tss, count(*) AS copies FROM {STAGED} GROUP BY ALL)))
    GROUP BY {_RETRY_KEY_COLUMNS}, burst"""

SMALLEST_RECORD_PER_BATCH = f"""
    SELECT batch_time, {RECORD_COLUMNS} FROM {STAGED}
    QUALIFY row_number() OVER (
        PARTITION BY batch_time ORDER BY {", ".join(f"{field} NULLS FIRST" for field in RECORD_FIELDS)}) = 1"""

BATCH_COUNTS = f"""
    SELECT batch_time, count(DISTINCT file_id) AS files, count(*) AS records_in,
        count(DISTINCT row({RECORD_COLUMNS})) AS records_out, records_in - records_out AS removed
    FROM {STAGED} GROUP BY batch_time"""

CROSS_BATCH_DUPLICATES = f"""
    SELECT dt, count(*) AS written, {count_where("batch_time = first_batch")} AS first_time,
        {count_where("batch_time > first_batch AND CAST(first_batch AS DATE) = dt")} AS leaked_same_day,
        {count_where("CAST(first_batch AS DATE) < dt")} AS leaked_earlier_day
    FROM (
        SELECT batch_time, CAST(batch_time AS DATE) AS dt, min(batch_time) OVER (PARTITION BY {RECORD_COLUMNS}) AS first_batch
        FROM (SELECT DISTINCT batch_time, {RECORD_COLUMNS} FROM {STAGED}))
    GROUP BY dt"""

DUPLICATES_BY_CLIENT = f"""
    SELECT plt, ver, {total("copies")} AS records, count(*) AS distinct_records,
        {count_where("copies > 1")} AS repeated_records, max(copies) AS max_copies,
        (records - distinct_records) / records AS duplicate_share
    FROM (SELECT {RECORD_COLUMNS}, count(*) AS copies FROM {STAGED} GROUP BY ALL) GROUP BY plt, ver"""

COUNTS_BY_INTERVAL = " UNION ALL ".join(
    f"""
    SELECT {seconds} AS interval_seconds, count(*) AS batches, {total("size")} AS records_in,
        {total("kept")} AS records_out, coalesce(max(size), 0) AS largest_batch
    FROM (SELECT count(*) AS size, count(DISTINCT row({RECORD_COLUMNS})) AS kept
          FROM {STAGED} GROUP BY {sql.batch_time(seconds)})"""
    for seconds in (30, 300, 3600, 86400)
)

REDELIVERED_FILES = f"""
    SELECT file_id, first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id, records
    FROM (
        SELECT file_id, min(landed_at) AS landed_at, count(*) AS records,
            list_sort(list(CAST(json_array({RECORD_COLUMNS}) AS VARCHAR))) AS content
        FROM {STAGED} GROUP BY file_id)
    QUALIFY file_id <> original_file_id"""

MOST_DUPLICATED_RECORDS = f"""
    SELECT rank() OVER (ORDER BY copies DESC) AS copies_rank, *
    FROM (
        SELECT count(*) AS copies, count(DISTINCT file_id) AS files, min(landed_at) AS first_landed_at,
            max(landed_at) AS last_landed_at, {RECORD_COLUMNS}
        FROM {STAGED} GROUP BY {RECORD_COLUMNS} HAVING count(*) > 1)
    QUALIFY copies_rank <= 100"""

NEAR_DUPLICATE_DIFFERENCES = f"""
    WITH suspects AS (
        SELECT {", ".join(f"count(DISTINCT [{field}]) > 1 AS {field}_varies" for field in _NON_ACTION_FIELDS)},
            {" + ".join(f"CAST({field}_varies AS INT)" for field in _NON_ACTION_FIELDS)} AS differences
        FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM {STAGED})
        WHERE rid IS NOT NULL AND snid IS NOT NULL AND tsc IS NOT NULL AND evtt IS NOT NULL
        GROUP BY rid, snid, tsc, evtt HAVING count(*) > 1)
    """ + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field_name, {count_where(f"{field}_varies")} AS differing_actions,
        {count_where(f"{field}_varies AND differences = 1")} AS only_difference, count(*) AS suspect_actions
    FROM suspects""" for field in _NON_ACTION_FIELDS
)

DUPLICATE_DELAYS = f"""
    WITH copies AS (
        SELECT date_diff('second', min(batch_time) OVER record, batch_time) AS delay FROM {STAGED}
        WINDOW record AS (PARTITION BY {RECORD_COLUMNS})
        QUALIFY row_number() OVER (PARTITION BY {RECORD_COLUMNS} ORDER BY batch_time) > 1),
    limits AS (
        SELECT up_to_seconds, coalesce(up_to_seconds, 1e18) AS high,
            lag(up_to_seconds, 1, -1) OVER (ORDER BY high) AS low
        FROM (SELECT unnest([0, 60, 300, 900, 3600, 21600, 86400, 259200, NULL]) AS up_to_seconds))
    SELECT up_to_seconds, (SELECT count(*) FROM copies WHERE delay > low AND delay <= high) AS copies,
        (SELECT count(*) FROM copies WHERE delay <= high) / (SELECT nullif(count(*), 0) FROM copies) AS share_caught
    FROM limits"""
