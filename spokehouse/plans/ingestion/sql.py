"""DuckDB reference SQL for testing which rows the CSV pipes load and reject."""

from spokehouse.entities import ENTITIES, Entity
from spokehouse.functions import sql

_FIELD = '("([^"]|"")*"|[^",][^,]*|)'

FILES = f"""(
    SELECT file_path, {sql.utc("max(landed_at)")} AS landed_at,
        CASE WHEN file_path GLOB 'Stations/*.csv' THEN 'stations' WHEN file_path GLOB 'Bikes/*.csv' THEN 'bikes'
            WHEN file_path GLOB 'Users/*' THEN 'users' WHEN file_path GLOB 'Rentals/*.csv' THEN 'rentals' END AS entity
    FROM stage_lines GROUP BY file_path)"""

DATA_LINES = f"""(
    WITH numbered AS (
        SELECT file_path, line_text, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS data_row,
            regexp_extract_all(line_text || ',', '{_FIELD},', 1) AS fields
        FROM stage_lines WHERE {sql.trim("line_text")} <> ''
    ), judged AS (
        SELECT *, CASE entity WHEN 'stations' THEN 9 WHEN 'bikes' THEN 8 WHEN 'users' THEN 14 ELSE 16 END AS width,
            CASE WHEN NOT regexp_full_match(line_text || ',', '({_FIELD},)+') THEN 'UNCLOSED_QUOTE'
                WHEN len(fields) < width THEN 'TOO_FEW_FIELDS' WHEN len(fields) > width THEN 'TOO_MANY_FIELDS'
            END AS defect
        FROM numbered JOIN {FILES} USING (file_path) WHERE data_row > 0 AND entity IS NOT NULL
    )
    SELECT *, coalesce(defect,
        if(entity = 'users' AND count(defect) OVER (PARTITION BY file_path) > 0, 'FILE_SKIPPED', NULL)) AS reason
    FROM judged)"""


def loaded_rows(entity: Entity) -> str:
    """Return SQL for the rows loaded by the entity's CSV pipe, using the file's landing time as the load timestamp."""
    column_exprs = (
        f"""nullif(if(fields[{index}] LIKE '"%', replace(fields[{index}][2:-2], '""', '"'), fields[{index}]), '')
            AS {column}"""
        for index, column in enumerate(entity.columns, 1)
    )
    return f"""
    SELECT {", ".join(column_exprs)},
        file_path AS _metadata_filename, data_row AS _metadata_file_row_number, landed_at AS _load_timestamp
    FROM {DATA_LINES} WHERE entity = '{entity.name}' AND reason IS NULL"""


def backfilled(table: str) -> str:
    """Return SQL for a raw table after backfilling the staged files it has not yet loaded."""
    entity = next(entity for entity in ENTITIES if entity.raw_table == table)
    return f"""(
    SELECT * FROM {sql.raw(table)} UNION ALL
    SELECT * FROM ({loaded_rows(entity)}) WHERE _metadata_filename NOT IN (SELECT _metadata_filename FROM {table}))"""


INGEST_BACKFILL = sql.union_all(
    *(f"""
        SELECT * EXCLUDE (rows_after), rows_after - rows_before AS rows_added, rows_after
        FROM (
            SELECT '{entity.name}' AS entity,
                {sql.count_where("known")} AS files_known, {sql.count_where("NOT known")} AS files_new,
                (SELECT count(*) FROM {entity.raw_table}) AS rows_before,
                (SELECT count(*) FROM {backfilled(entity.raw_table)}) AS rows_after
            FROM (SELECT file_path IN (SELECT _metadata_filename FROM {entity.raw_table}) AS known
                FROM {FILES} WHERE entity = '{entity.name}'))""" for entity in ENTITIES)
)

INGEST_REJECTED_LINES = f"SELECT file_path, data_row, entity, reason, line_text FROM {DATA_LINES} WHERE reason NOT NULL"

INGEST_FILE_STATUS = f"""
    SELECT file_path,
        CASE WHEN entity IS NULL THEN 'IGNORED' WHEN bad_rows = 0 THEN 'LOADED' WHEN loaded_rows = 0 THEN 'LOAD_FAILED'
            ELSE 'PARTIALLY_LOADED' END AS status,
        data_rows, loaded_rows, bad_rows, first_bad_row
    FROM (
        SELECT file_path, files.entity, count(data_row) AS data_rows, count(data_row) - count(reason) AS loaded_rows,
            count(defect) AS bad_rows, min(data_row) FILTER (WHERE defect IS NOT NULL) AS first_bad_row
        FROM {FILES} files LEFT JOIN {DATA_LINES} USING (file_path) GROUP BY ALL)"""

STAGE_LISTING = f"""
    SELECT file_path, if(contains(file_path, '/'), split_part(file_path, '/', 1), NULL) AS folder,
        sum(strlen(line_text) + 1)::BIGINT AS size_bytes, {sql.utc("max(landed_at)")} AS landed_at
    FROM stage_lines GROUP BY file_path"""
