"""File system helpers built on the session's Hadoop FileSystem API, so any URI scheme works."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _jvm(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = _jvm(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Format the listing as {path,path,...} in the JVM to avoid one Py4J call per entry.
    paths = _jvm(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = _jvm(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    if listing == "{}":
        return []
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents."""
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, path = hadoop_path(spark, location)
    file_system.create(path, False).close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a normalized, fully qualified URI."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()
