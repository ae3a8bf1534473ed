"""Holding rows to an output table's declared schema before they are written.

A declared schema is a list of fields with a name, a warehouse type name and a
mode (``REQUIRED`` or ``NULLABLE``). It is data, read from a schema table, not
code. Conforming selects exactly the declared fields in declared order, casts
each to its type, and fails the job on a null in a required field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Warehouse type names and the Spark types they are written as.
WAREHOUSE_TYPES = {
    "FLOAT64": "double",
    "INT64": "bigint",
    "STRING": "string",
    "TIMESTAMP": "timestamp",
}


@dataclass(frozen=True)
class DeclaredField:
    name: str
    type_name: str
    required: bool

    @property
    def spark_type(self) -> str:
        try:
            return WAREHOUSE_TYPES[self.type_name.strip().upper()]
        except KeyError:
            raise ValueError(f"unsupported declared type {self.type_name!r} for field {self.name!r}") from None


def declared_fields(schema_rows: DataFrame, target: str) -> list[DeclaredField]:
    """Declared fields of ``target``, in ordinal order, from a table of
    ``target, ordinal, field_name, field_type, mode`` rows.

    The schema table is metadata (one row per output column), so it is
    collected to the driver to build the projection.
    """
    rows = (
        schema_rows.where(F.col("target") == F.lit(target))
        .select("ordinal", "field_name", "field_type", "mode")
        .distinct()
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"no declared schema for target {target!r}")
    return [
        DeclaredField(r.field_name, r.field_type, (r.mode or "NULLABLE").strip().upper() == "REQUIRED")
        for r in rows
    ]


def conform(rows: DataFrame, fields: list[DeclaredField], target: str = "output") -> DataFrame:
    """Exactly the declared fields, in order and type; nulls in required fields fail.

    A required field the rows lack fails at once; a nullable one is filled with
    nulls.
    """
    present = set(rows.columns)
    cols = []
    for f in fields:
        if f.name not in present:
            if f.required:
                raise ValueError(f"{target}: required field {f.name!r} is missing from the rows")
            cols.append(F.lit(None).cast(f.spark_type).alias(f.name))
            continue
        c = F.col(f.name).cast(f.spark_type)
        if f.required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{target}: null in required field {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return rows.select(*cols)
