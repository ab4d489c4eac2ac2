"""Write result tables, each as a named directory of part files under an output directory.

An existing table is replaced only after the new one is fully written, so a failed rerun loses no data.
The previous version is backed up under ``_replaced`` in the output directory, where the user can
restore or delete it. The write fails if the target path holds anything other than a result table.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from basketlens.runtime.files import FileSystemClient

log = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null sentinel that never occurs in the data, Spark reads an empty field as null and "" as an empty string.
PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": "\0null"}

_RESULT_CSV_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Keep files small: multiline CSV is not splittable, so each file is read by a single task.
_RECORDS_PER_CSV_FILE = 500_000


def write_table(table: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    path = _store(table.sparkSession, table.write.parquet, output_dir, name)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(
    table: DataFrame,
    output_dir: str,
    name: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a CSV table with a header row and read it back with the original column names.

    ``headers`` maps column names to CSV headers. The round trip is lossless.
    """
    renamed_df = table.toDF(
        *[(headers or {}).get(column, column) for column in table.columns]
    )
    writer = renamed_df.write.options(
        maxRecordsPerFile=_RECORDS_PER_CSV_FILE, **_RESULT_CSV_OPTIONS
    )
    path = _store(table.sparkSession, writer.csv, output_dir, name)
    reader = table.sparkSession.read.options(
        multiLine=True,
        mode="FAILFAST",
        **_RESULT_CSV_OPTIONS,
        **PRESERVE_EMPTY_STRING_OPTIONS,
    )
    return reader.schema(renamed_df.schema).csv(path).toDF(*table.columns)


def _store(
    spark: SparkSession, write_fn: Callable[[str], None], output_dir: str, name: str
) -> str:
    if not output_dir or not name or name.startswith(".") or "/" in name:
        raise ValueError(
            f"A table needs an output folder and a plain name, not {output_dir!r} and {name!r}."
        )
    path = f"{output_dir}/{name}"
    fs = FileSystemClient(spark, output_dir)
    if not fs.exists(path):
        write_fn(path)
    elif fs.is_file(path) or fs.count(f"{path}/*") > fs.count(
        f"{path}/{{part-*,_*,.*}}"
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier result, so it is not replaced."
        )
    else:
        _replace(fs, write_fn, output_dir, name)
        spark.catalog.refreshByPath(path)
    log.info("Wrote %s", path)
    return path


def _replace(
    fs: FileSystemClient, write_fn: Callable[[str], None], output_dir: str, name: str
) -> None:
    backup_dir = fs.make_folder(
        f"{output_dir}/{REPLACED_FOLDER}/{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
    )
    path = f"{output_dir}/{name}"
    staging_path = f"{backup_dir.path}/draft"
    backup_path = f"{backup_dir.path}/table"
    try:
        write_fn(staging_path)
    except Exception:
        backup_dir.remove()
        raise
    fs.move(path, backup_path)
    fs.move(staging_path, path)
    log.info("Kept the earlier %s as %s", path, backup_path)
