"""Where jobs write their tables and cut lineage.

Outputs go under ``spark.billsift.output.dir`` or ``billsift.output.dir`` when the session sets
one, else under the session's warehouse folder. Reliable checkpoints use the cluster's ``spark.checkpoint.dir``; when a session
has none, a ``_checkpoints`` folder under the output root is used, which on a cluster is shared
storage as well.
"""

from __future__ import annotations

import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "billsift.output.dir"
# The same setting as spark-submit passes it on (it keeps only keys starting with "spark.").
SUBMIT_OUTPUT_DIR_KEY = "spark.billsift.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(SUBMIT_OUTPUT_DIR_KEY, None) or spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/billsift"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or output_path(spark, "_checkpoints"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, asked of the path's own file system (local, HDFS, S3...)."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.isDirectory(hadoop_path))


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder in a local or mounted file system; None for any other store."""
    fs, hadoop_path = _file_system(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def numbered_files(spark: SparkSession, folder: str) -> list[int]:
    """Numbers that name files in ``folder``, in order; none if there is no such folder."""
    fs, hadoop_path = _file_system(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
    return sorted(int(name) for name in names if name.isdigit())


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Creates a small file with its whole content at once; False if another writer has created it.

    The file is moved into place without overwriting, as Spark's streaming checkpoints are, which
    HDFS does in one step.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder, name = path.rsplit("/", 1)
    fs, draft = _file_system(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    draft = fs.makeQualified(draft)
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, no_options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def input_key(path: str) -> str:
    """A short folder name standing for an input path, for outputs that accumulate per input."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def version_key(spark: SparkSession, path: str) -> str:
    """As ``input_key``, but a single file that was rewritten gets another name.

    A stream passes over a file that it has read, whatever it holds now; under a new name the new
    version is read from its start. A folder keeps its name as files land in it.
    """
    fs, hadoop_path = _file_system(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():
        return input_key(path)
    return input_key(f"{path.rstrip('/')}:{status.getLen()}:{status.getModificationTime()}")
