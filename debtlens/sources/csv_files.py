"""I/O for analyst-maintained CSV files: input sheets, rate tables and repayment profiles."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.functions.scalar import let, literal
from debtlens.session import session_settings, new_work_folder
from debtlens.sources import files
from debtlens.sources.wide_csv import is_number, extract_numeric_cells

AGE_HEADER_PATTERN = "0|[1-9][0-9]{0,4}"
FILES_PER_GROUP = 50_000
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A sheet's file or its parent directory is named like 7_1234_20240131T093000Z: entity ID, sheet ID
# and received timestamp in UTC. The timestamp may include six fractional digits.
_SHEET_PATH_PATTERN = r"[/=](-?\d+)_(-?\d+)_(\d{8}T\d{6}(?:\.\d{6})?Z)(?:\.csv|/[^/]+)$"
_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"


def write_sheets(sheets_df: DataFrame, folder: str) -> None:
    """Write one file per sheet, in subdirectories of about `FILES_PER_GROUP` files.

    Sheets must be distinct. Each subdirectory is a separate job, to limit the files per commit.
    """
    utc_expr = "timestampadd(MICROSECOND, unix_micros(received_at), TIMESTAMP_NTZ '1970-01-01')"
    name_expr = f"concat_ws('_', entity_id, sheet_id, date_format({utc_expr}, {literal(_TIMESTAMP_FORMAT)})) || 'Z'"
    named_df = sheets_df.selectExpr(
        f"{name_expr} AS sheet", "nvl(csv_text, '') AS csv_text"
    )
    for index, group_df in enumerate(
        _groups(named_df, math.ceil(sheets_df.count() / FILES_PER_GROUP))
    ):
        _write_files(group_df, f"{folder}/group-{index}")


def _write_files(sheets_df: DataFrame, folder: str) -> None:
    """Write one file per `sheet` to a new directory.

    On a mounted file system, tasks write the files directly. Without its native library, Hadoop
    would spawn three processes per file to set permissions on the directory, file and checksum.
    """
    spark = sheets_df.sparkSession
    if (local_path := files.mounted_path(spark, folder)) is None:
        repartitioned_df = sheets_df.repartition(
            spark.sparkContext.defaultParallelism, "sheet"
        )
        repartitioned_df.write.partitionBy("sheet").text(folder)
        return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Write to a temporary file and rename it atomically, so task retries are safe.
        temp_path = Path(local_path, f".{uuid.uuid4().hex}.draft")
        for batch in batches:
            for name, content in zip(batch["sheet"].to_pylist(), batch["content"]):
                temp_path.write_bytes(content.as_py() + b"\n")
                partition_dir = Path(local_path, f"sheet={name}")
                partition_dir.mkdir(exist_ok=True)
                temp_path.replace(partition_dir / "part-00000.txt")
            yield batch.select(["sheet"])

    Path(local_path).mkdir(parents=True)
    content_df = sheets_df.selectExpr("sheet", "binary(csv_text) AS content")
    content_df.mapInArrow(write_partition, "sheet STRING").write.format("noop").mode(
        "append"
    ).save()


def _groups(sheets_df: DataFrame, count: int) -> Iterator[DataFrame]:
    """Hash-partition sheets into `count` groups. Multiple groups are staged to avoid rescans."""
    if count <= 1:
        yield sheets_df
        return
    spark = sheets_df.sparkSession
    staging_dir = new_work_folder(sheets_df.sparkSession, "sheets-to-land")
    partitioned_df = sheets_df.selectExpr(
        "*", f"pmod(xxhash64(sheet), {count}) AS part"
    )
    partitioned_df.write.partitionBy("part").parquet(staging_dir)
    for partition in filter(files.is_visible, files.list_names(spark, staging_dir)):
        yield spark.read.schema(sheets_df.schema).parquet(f"{staging_dir}/{partition}")


def read_sheets(
    spark: SparkSession,
    folder: str,
    step: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read all files under `folder` as `file` plus the `input_sheets` columns, and apply `step`.

    Subdirectories are listed and read one at a time, and the output of `step` is staged for each.
    The IDs and timestamp are null if they cannot be parsed from the file path.
    """
    entries = [
        name for name in files.list_names(spark, folder) if files.is_visible(name)
    ]
    root_files = [name for name in entries if name.endswith(".csv")]
    groups = [[name] for name in entries if not name.endswith(".csv")]
    staging_dir = new_work_folder(spark, "sheets-read")
    listing_tasks = (
        4 * spark.sparkContext.defaultParallelism
    )  # Avoid one task per directory.
    for index, names in enumerate(
        [*groups, root_files] if root_files or not groups else groups
    ):
        with session_settings(spark, {LISTING_TASKS_SETTING: str(listing_tasks)}):
            texts_df = read_texts(spark, [f"{folder}/{name}" for name in names])
        result_df = step(_parse_sheet_metadata(texts_df))
        result_df.write.parquet(f"{staging_dir}/{index}")
    return spark.read.schema(result_df.schema).parquet(
        staging_dir, recursiveFileLookup=True
    )


def read_texts(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read each file at or under `paths` as one (`file`, `csv_text`) row, including empty files."""
    reader = spark.read.schema("csv_text STRING")
    texts_df = reader.text(list(paths), wholetext=True, recursiveFileLookup=True)
    # Spark skips empty files, but they still have to be reported.
    paths_df = spark.createDataFrame(
        pa.table({"file": pa.array(texts_df.inputFiles(), pa.string())})
    )
    content_df = texts_df.selectExpr("_metadata.file_path AS file", "csv_text")
    combined_df = content_df.unionByName(paths_df.withColumn("csv_text", F.lit("")))
    normalized_path = F.replace("file", F.lit(":///"), F.lit(":/")).alias("file")
    return combined_df.groupBy(normalized_path).agg(F.max("csv_text").alias("csv_text"))


def extract_rates(lines: DataFrame) -> DataFrame:
    """Unpivot parsed instrument-by-year lines into `instrument`, `fiscal_year` and `rate`."""
    return extract_numeric_cells(lines, []).toDF("instrument", "fiscal_year", "rate")


def extract_repayment_profiles(lines: DataFrame) -> DataFrame:
    """Build `repayment_profiles` from parsed profile lines with one column per loan age."""
    values_expr = f"transform(cells, cell -> IF({is_number('cell')}, try_cast(cell AS DOUBLE), NULL))"
    pct_map_expr = f"map_from_arrays(slice(headings, 1, size(cells)), {values_expr})"
    pct_by_age_expr = let(
        "due",
        pct_map_expr,
        "transform(sequence(0, array_max(headings)), age -> nvl(due[age], 0))",
    )
    return lines.where("reason IS NULL").selectExpr(
        "code AS profile_name", f"{pct_by_age_expr} pct_by_age"
    )


def _parse_sheet_metadata(texts_df: DataFrame) -> DataFrame:
    entity_id, sheet_id, received_at = (
        f"regexp_extract(file, {literal(_SHEET_PATH_PATTERN)}, {n})" for n in (1, 2, 3)
    )
    return texts_df.selectExpr(
        "file",
        f"try_cast({sheet_id} AS BIGINT) AS sheet_id",
        f"try_cast({entity_id} AS BIGINT) AS entity_id",
        f"try_to_timestamp({received_at}, {literal(_TIMESTAMP_FORMAT + 'X')}) AS received_at",
        "csv_text",
    )
