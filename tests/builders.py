"""Build small landed tables from dict rows; unset columns are NULL."""

from pyspark.sql.types import _parse_datatype_string

from pitchside.sources.schemas import TABLES


def table(spark, name, rows):
    schema = _parse_datatype_string(TABLES[name])
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
