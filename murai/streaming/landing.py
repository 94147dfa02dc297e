"""Landing topic messages as rolled raw files.

Each micro-batch cuts its lines into files by 300-second windows of the
record time and by runs of at most 10,000 lines within each task, so no
file spans 300 seconds or holds more than 10,000 lines, and numbering
lines only ever orders one file. Files are named
``FlumeData.<window ms><batch><task><run>``; while a file is being written it
is called ``….tmp`` and lies in the hidden folder ``_open``. It gets its name
when its batch has committed, so readers of the folder, also other programs,
see whole files only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murai.functions.payload import decode_payload, extract_json
from murai.sinks.commits import CommitLog, new_attempt
from murai.storage import file_names, move_file

ROLL_LINES = 10_000
ROLL_SECONDS = 300
ROW_BITS = 33
#: What the name of a file that is still being written ends in.
OPEN = ".tmp"
#: Files that are named at the same time: each takes the storage several calls, and a large batch has thousands of them.
NAMED_AT_ONCE = 16


def landing_lines(records: DataFrame) -> DataFrame:
    """The JSON line of each topic record, skipping records without one."""
    return (records.select("record_ts", extract_json(decode_payload("value")).alias("line"))
            .filter(F.col("line").isNotNull()))


def roll_files(lines: DataFrame, batch_id: int, roll_lines: int = ROLL_LINES,
               roll_seconds: int = ROLL_SECONDS) -> DataFrame:
    """Assign each line a landing file and its 1-based line number there."""
    task = F.spark_partition_id()
    staged = lines.select("line", "record_ts", task.alias("_task"), F.monotonically_increasing_id().alias("_mid"))
    local = F.col("_mid") - F.shiftleft(F.col("_task").cast("bigint"), ROW_BITS)
    window = F.floor(F.unix_seconds("record_ts") / roll_seconds) * roll_seconds * 1000
    name = F.concat(F.lit("FlumeData."), window.cast("string"), F.lpad(F.lit(str(int(batch_id))), 6, "0"),
                    F.lpad(F.col("_task").cast("string"), 5, "0"),
                    F.lpad(F.floor(local / roll_lines).cast("string"), 4, "0"))
    named = staged.withColumn("file_name", name)
    numbered = named.withColumn("line_no", F.row_number().over(Window.partitionBy("file_name").orderBy("_mid")))
    return numbered.select("file_name", F.col("line_no").cast("int"), "line", "record_ts")


def land_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write one micro-batch of records as landing files, commit them, then give them their names.

    A batch that is replayed after its commit writes nothing and only names
    the files that a stop left open: a load may already have taken the others.
    """
    spark, log = batch.sparkSession, CommitLog(batch.sparkSession, folder)
    written = log.attempt(batch_id)
    if written is None:
        attempt = new_attempt()
        files = roll_files(landing_lines(batch), batch_id).withColumn("open_name", F.concat("file_name", F.lit(OPEN)))
        # Numbering the lines has brought each file's lines to one task.
        (files.sortWithinPartitions("open_name", "line_no").select("open_name", "line")
         .write.partitionBy("open_name").text(f"{folder}/_open/{int(batch_id):012d}.{attempt}"))
        log.commit([batch_id], attempt)
        written = f"{int(batch_id):012d}.{attempt}"
    name_files(spark, folder, f"{folder}/_open/{written}")


def name_files(spark: SparkSession, folder: str, opened: str) -> None:
    """Move the finished files of one write into the landing folder."""
    def name_file(part: str) -> None:
        name = part.removeprefix("open_name=").removesuffix(OPEN)
        for file in file_names(spark, f"{opened}/{part}") if name != part else []:
            move_file(spark, f"{opened}/{part}/{file}", f"{folder}/{name}")

    with ThreadPoolExecutor(NAMED_AT_ONCE) as pool:
        list(pool.map(name_file, file_names(spark, opened)))
