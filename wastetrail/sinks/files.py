"""Write named files (reports, exports), one for each target, in one job for all of them.

Lines are dealt by target, so that each target's lines land in one task in their order, and are written below
a folder that a digest of the target names. The driver then renames the files to their targets, several at a
time, which moves no data. Lines are bytes already, so files of different layouts and encodings are written side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wastetrail.plans.workspace import compiled_methods

DIGEST = "_target_digest"
# Renames wait for the file system, not for the driver's processor.
RENAMES_AT_ONCE = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, as Spark's readers report it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, replacing an existing object at ``target``."""
    fs, src = _fs(spark, source)
    dst = _fs(spark, target)[1]
    fs.mkdirs(dst.getParent())
    replace_file(spark, fs, src, dst)


def replace_file(spark: SparkSession, fs, src, dst) -> None:
    """Rename ``src`` to ``dst``, whose folder exists, replacing an existing object there."""
    # A new object needs only the plain rename, which is many times faster.
    if not fs.exists(dst) and fs.rename(src, dst):
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(src, dst, opts)


def unique_targets(files: DataFrame, target: Column, *order: str) -> DataFrame:
    """Add ``target``; of files that ask for one name, all but the first in ``order`` get a number in theirs."""
    same = Window.partitionBy("target").orderBy(*order)
    numbered = files.withColumn("target", target).withColumn("_n", F.row_number().over(same))
    return numbered.withColumn("target", F.when(F.col("_n") == 1, F.col("target")).otherwise(F.regexp_replace(
        "target", F.lit(r"(?s)^(.*?)(\.[^./]*)?$"), F.concat(F.lit("$1_"), F.col("_n"), F.lit("$2"))))).drop("_n")


def write_named_files(lines: DataFrame, targets: DataFrame, folder: str, store_root: str) -> DataFrame:
    """Write ``lines`` (target, place, line as bytes or text) below ``store_root``.

    ``targets`` has one row per file. It is returned with ``file``, each file's full address.
    """
    spark = lines.sparkSession
    digest = F.sha2(F.col("target").cast("binary"), 256).alias(DIGEST)
    # Opening a file takes longer than writing a short one. With their number given, Spark does not join tasks of few bytes.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The text writer writes a string's bytes as they are, in whatever encoding.
    placed = (lines.select(digest, "place", F.col("line").cast("string").alias("line"))
              .repartition(tasks, DIGEST).sortWithinPartitions(DIGEST, "place").select("line", DIGEST))
    with compiled_methods(spark):
        # Tasks move their files into the new folder themselves; else the driver moves all of them one by one.
        (placed.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy(DIGEST).text(folder))
    fs, _ = _fs(spark, folder)
    root = qualified(spark, store_root).rstrip("/")
    # Python asks the JVM for each part of a class name, so the class is looked up once for all files.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    made: set[str] = set()

    def place(r) -> None:
        parts = [s.getPath() for s in fs.listStatus(path(f"{folder}/{DIGEST}={r[DIGEST]}"))]
        found = [p for p in parts if p.getName().startswith("part-")]
        if len(found) != 1:
            raise RuntimeError(f"expected one part file for {r['target']}, found {len(found)}")
        target = f"{root}/{r['target']}"
        parent = target.rsplit("/", 1)[0]
        if parent not in made:
            fs.mkdirs(path(parent))
            made.add(parent)
        replace_file(spark, fs, found[0], path(target))

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        for _ in pool.map(place, targets.select("target", digest).toLocalIterator()):
            pass
    return targets.withColumn("file", F.concat(F.lit(f"{root}/"), "target"))
