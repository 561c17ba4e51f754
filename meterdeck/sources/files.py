"""Directory listing and small-file I/O for any Hadoop-compatible file system. These helpers never delete files."""

import re
import uuid

from pyspark.sql import SparkSession

# Names that identify a folder as complete or partial job output: data files or a saved model.
_JOB_OUTPUT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|part-.+|hour_of_day=.+|metadata|stages"
)


def join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that equivalent paths compare equal."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders that match a path or glob pattern."""
    file_system, hadoop_path = get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def literal(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files under `path` are added, removed or resized."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    parts = []
    for status in file_system.globStatus(hadoop_path) or []:
        summary = file_system.getContentSummary(status.getPath())
        parts.append(
            f"{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"
        )
    return " ".join([qualify_path(spark, path), *parts])


def require_no_overlap(spark: SparkSession, target: str, *input_paths: str) -> None:
    """Raise if `target` contains, or is nested under, any of the job's input paths or glob matches."""
    target_prefix = join(qualify_path(spark, target), "")
    for path in input_paths:
        for matched_path in glob_paths(spark, path):
            input_prefix = join(matched_path, "")
            if input_prefix.startswith(target_prefix) or target_prefix.startswith(
                input_prefix
            ):
                raise ValueError(f"Replacing {target} would change the input {path}")


def require_replaceable(spark: SparkSession, target: str, *input_paths: str) -> None:
    """Guard against a mistyped path: `target` must not overlap the inputs and must be new, empty or job output."""
    require_no_overlap(spark, target, *input_paths)
    names = list_names(spark, target)
    if names and not any(map(_JOB_OUTPUT_PATTERN.fullmatch, names)):
        raise ValueError(
            f"{target} would be replaced, but what it holds is not the output of a job"
        )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise `FileExistsError` if `path` already exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")
