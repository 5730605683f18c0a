"""Writing tables that reruns replace atomically.

A rerun never deletes or overwrites the folder a reader may be using. Each run
writes a new version folder, and only then is the catalog table pointed at it
(``ALTER TABLE ... SET LOCATION``), a single metadata change. Readers see the
old version or the new one, never a half-written mix. Old versions stay until
an operator prunes them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    base_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch the table to it."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    path = f"{base_dir.rstrip('/')}/{name}/version={uuid.uuid4().hex}"
    writer = df.write.format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table currently points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {name} has no location")
