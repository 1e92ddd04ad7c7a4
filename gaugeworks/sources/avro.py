"""Read and write folders of Avro container files."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from gaugeworks.errors import JobError
from gaugeworks.folders import Folder
from gaugeworks.operators.frames import conform_to_schema

# The short name "avro" needs an extra package; the class itself ships with Spark.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Maps Spark type names to Avro types.
_AVRO_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "integer": "int",
    "long": "long",
    "float": "float",
    "double": "double",
    "timestamp": {"type": "long", "logicalType": "timestamp-millis"},
}


def to_avro_schema(schema: StructType, record_name: str) -> str:
    """Convert a Spark schema to an Avro JSON schema, preserving field nullability."""
    return json.dumps(_to_avro_type(schema, record_name, nullable=False))


def _to_avro_type(data_type: DataType, name: str, nullable: bool) -> object:
    if isinstance(data_type, StructType):
        fields = [
            {
                "name": f.name,
                "type": _to_avro_type(f.dataType, f.name.capitalize(), f.nullable),
            }
            for f in data_type
        ]
        avro_type = {"type": "record", "name": name, "fields": fields}
    elif isinstance(data_type, ArrayType):
        item_type = _to_avro_type(data_type.elementType, name, data_type.containsNull)
        avro_type = {"type": "array", "items": item_type}
    else:
        avro_type = _AVRO_TYPES[data_type.typeName()]
    return ["null", avro_type] if nullable else avro_type


def read_avro(spark: SparkSession, location: str) -> DataFrame:
    """Read an Avro file or folder using its embedded schema."""
    folder = Folder(spark, location)
    outgoing = folder.hidden_sibling("outgoing")
    swap_interrupted = not folder.exists() and outgoing.exists()
    return spark.read.format(AVRO_FORMAT).load(
        f"{outgoing.uri}/*.avro" if swap_interrupted else location
    )


def write_avro(
    df: DataFrame, location: str, schema: StructType, record_name: str
) -> None:
    """Write a DataFrame as Avro with the given schema, replacing any previous extract.

    Data is staged in a sibling standby folder, which is swapped with the target once the write
    completes. A failed run leaves the old extract intact, and a successful run keeps it in the
    standby folder until the next run. Raises ``JobError`` if the target contains unrelated files.
    """
    folder = Folder(df.sparkSession, location)
    for name in folder.names():
        if not re.fullmatch(r"[_.].*|part-.*\.avro", name):
            raise JobError(
                f"{location} holds {name}, which is not part of an Avro extract"
            )
    standby = folder.hidden_sibling("standby")
    outgoing = folder.hidden_sibling("outgoing")
    if outgoing.exists():
        # Recover from a previous run that crashed during the folder swap.
        outgoing.move_to(standby if folder.exists() else folder)
    writer = conform_to_schema(df, schema).write.format(AVRO_FORMAT).mode("overwrite")
    writer.option("avroSchema", to_avro_schema(schema, record_name)).save(standby.uri)
    standby.mark_complete()
    if folder.exists():
        folder.move_to(outgoing)
    standby.move_to(folder)
    if outgoing.exists():
        outgoing.move_to(standby)
