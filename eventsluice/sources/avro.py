"""Read and write Avro files, and convert Avro schemas to Spark types."""

import json
import re
from collections import Counter
from collections.abc import Sequence
from posixpath import basename, dirname
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.functions.names import HIDDEN_PREFIXES

# The short name "avro" needs the separate spark-avro module; the class itself ships with Spark 4.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Snappy blocks have their own checksums, so hidden ".crc" sidecar files are unnecessary on a mounted file system.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Average number of files per folder at which it is worth trying a folder listing before per-file lookups.
_MANY_FILES_THRESHOLD = 32
_SCHEME_AND_HOST_PATTERN = re.compile("^[^/]*(//[^/]*)?")


def read_schema(spark: SparkSession, path: str) -> str:
    """Read a schema file as text from any Hadoop file system."""
    return Folder(spark, dirname(path) or ".").read_text(basename(path))


def to_struct_type(spark: SparkSession, schema: str) -> StructType:
    """Convert an Avro record schema to a StructType, storing any field defaults as JSON in the field metadata."""
    avro_schema = getattr(spark._jvm, "org.apache.avro.Schema$Parser")().parse(schema)
    sql_type = getattr(
        spark._jvm, "org.apache.spark.sql.avro.SchemaConverters"
    ).toSqlType(avro_schema)
    struct = StructType.fromJson(json.loads(sql_type.dataType().json()))
    _add_defaults_to_metadata(struct, json.loads(schema), {})
    return struct


def _add_defaults_to_metadata(
    spark_type: DataType, avro_type: Any, records: dict[str, Any]
) -> None:
    if isinstance(avro_type, list):
        branches = [branch for branch in avro_type if branch != "null"]
        if len(branches) == 1:
            _add_defaults_to_metadata(spark_type, branches[0], records)
    elif isinstance(spark_type, ArrayType):
        _add_defaults_to_metadata(spark_type.elementType, avro_type["items"], records)
    elif isinstance(spark_type, MapType):
        _add_defaults_to_metadata(spark_type.valueType, avro_type["values"], records)
    elif isinstance(spark_type, StructType):
        # Avro defines a record type once and references it by name afterwards.
        record = (
            records[avro_type.rpartition(".")[2]]
            if isinstance(avro_type, str)
            else avro_type
        )
        records[record["name"].rpartition(".")[2]] = record
        for field, avro_field in zip(spark_type.fields, record["fields"]):
            if "default" in avro_field:
                field.metadata["default"] = json.dumps(avro_field["default"])
            _add_defaults_to_metadata(field.dataType, avro_field["type"], records)


def read_avro(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | StructType | None = None,
    **options: str
) -> DataFrame:
    """Read Avro files or folders, decoding each file with its embedded writer schema.

    If ``schema`` is given, as Avro JSON or a StructType, fields are matched by name: ints widen to longs and missing
    fields are null. Otherwise, the schema is inferred from one of the files.
    """
    reader = spark.read.format(AVRO_FORMAT).options(**options)
    if schema is not None:
        reader = reader.schema(
            to_struct_type(spark, schema) if isinstance(schema, str) else schema
        )
    if isinstance(paths, str):
        return reader.load(paths)
    # Split in the JVM, because passing a list would cost one Py4J call per path.
    jvm_paths = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").split(
        "\0".join(paths), "\0"
    )
    return DataFrame(reader._jreader.load(jvm_paths), spark)


def read_avro_files(
    spark: SparkSession, paths: list[str], schema: str | None = None, **options: str
) -> DataFrame:
    """Like :func:`read_avro`, but read exactly the given files, without glob expansion.

    The driver checks every input path and iterates over all of them again for each query plan. To avoid that cost,
    load the parent folders when they contain only the requested files. Fall back to individual paths if Spark's own
    listing shows that a file was added or removed.
    """
    file_counts = Counter(map(dirname, paths))
    if 0 < _MANY_FILES_THRESHOLD * len(file_counts) <= len(paths) and all(
        _count_visible_files(spark, folder) == n for folder, n in file_counts.items()
    ):
        df = read_avro(spark, list(map(literal_glob, file_counts)), schema, **options)
        input_files = (
            getattr(spark._jvm, "scala.Predef")
            .genericWrapArray(df._jdf.inputFiles())
            .mkString("\0")
        )
        if _strip_scheme_and_host(
            unquote(input_files).split("\0")
        ) == _strip_scheme_and_host(paths):
            return df
    return read_avro(spark, list(map(literal_glob, paths)), schema, **options)


def _count_visible_files(spark: SparkSession, folder: str) -> int:
    return sum(
        not name.startswith(HIDDEN_PREFIXES) for name in Folder(spark, folder).names("")
    )


def _strip_scheme_and_host(paths: list[str]) -> list[str]:
    return sorted(_SCHEME_AND_HOST_PATTERN.sub("", path) for path in paths)


def write_avro(
    rows: DataFrame,
    path: str,
    schema: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write Snappy Avro files to a new folder, using ``schema`` if given or deriving one from the DataFrame."""
    writer = rows.write.format(AVRO_FORMAT).options(**_WRITE_OPTIONS)
    if schema:
        writer = writer.option("avroSchema", schema)
    writer.save(path, partitionBy=list(partition_by) or None)
