"""The trainer table kept as wide-column cells: scans and the relational mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators.cells import cells_history, cells_to_table, parse_mapping, scan_cells
from stowage.session import read_table

TRAINER_MAPPING = ":key, personal:fname, personal:Lname, professional:trainer_id"
TRAINER_COLUMNS = ["tid", "f_name", "l_name", "trainer_id"]


def cells_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_cells(read_table(spark, data_dir, "trainer_cells"))


def cells_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = read_table(spark, data_dir, "trainer_cells")
    return cells_to_table(cells, parse_mapping(TRAINER_MAPPING, TRAINER_COLUMNS))


def trainer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = read_table(spark, data_dir, "trainer_cells")
    return cells_history(cells, parse_mapping(TRAINER_MAPPING, TRAINER_COLUMNS))


_LATEST = """
SELECT row_key, family, qualifier, ts, value FROM trainer_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC NULLS LAST) = 1
"""

CELLS_SCAN_SQL = f"SELECT * FROM ({_LATEST}) ORDER BY row_key, family, qualifier"

CELLS_TO_TABLE_SQL = f"""
WITH c AS ({_LATEST})
SELECT row_key AS tid,
       max(CASE WHEN family = 'personal' AND qualifier = 'fname' THEN value END) AS f_name,
       max(CASE WHEN family = 'personal' AND qualifier = 'Lname' THEN value END) AS l_name,
       max(CASE WHEN family = 'professional' AND qualifier = 'trainer_id' THEN value END) AS trainer_id
FROM c WHERE family IN ('personal', 'professional')
GROUP BY row_key
"""

TRAINER_HISTORY_SQL = """
WITH c AS (SELECT row_key, ts, CASE qualifier WHEN 'fname' THEN 1 WHEN 'Lname' THEN 2 ELSE 3 END AS place,
                  max(value) AS value FROM trainer_cells
           WHERE (family, qualifier) IN (('personal', 'fname'), ('personal', 'Lname'), ('professional', 'trainer_id'))
           GROUP BY ALL),
p AS (SELECT row_key, ts, lead(ts) OVER (PARTITION BY row_key ORDER BY ts) AS until FROM (SELECT DISTINCT row_key, ts FROM c))
SELECT row_key AS tid, p.ts AS valid_from, until AS valid_to,
       (SELECT value FROM c WHERE c.row_key = p.row_key AND place = 1 AND c.ts <= p.ts ORDER BY c.ts DESC LIMIT 1) AS f_name,
       (SELECT value FROM c WHERE c.row_key = p.row_key AND place = 2 AND c.ts <= p.ts ORDER BY c.ts DESC LIMIT 1) AS l_name,
       (SELECT value FROM c WHERE c.row_key = p.row_key AND place = 3 AND c.ts <= p.ts ORDER BY c.ts DESC LIMIT 1) AS trainer_id
FROM p
"""
