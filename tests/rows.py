"""Build small extract tables from dicts, with the declared schema (missing columns are null)."""

from branchbook.sources.schemas import declared_schema


def table(spark, name, rows):
    schema = declared_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
