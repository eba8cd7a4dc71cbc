"""Schema enforcement and schema evolution rules for table writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from minutebook.schemas import record


class SchemaError(ValueError):
    """Raised when incoming data is incompatible with the table schema."""


def validate_schema_evolution(
    current: DataType, proposed: DataType, path: str = ""
) -> None:
    """Raise ``SchemaError`` unless ``proposed`` only adds nullable fields or relaxes required ones, at any depth."""
    if isinstance(current, ArrayType) and isinstance(proposed, ArrayType):
        validate_schema_evolution(current.elementType, proposed.elementType, path)
    elif isinstance(current, StructType) and isinstance(proposed, StructType):
        _validate_fields(current, proposed, f"{path}." if path else "")
    elif current != proposed:
        raise SchemaError(
            f"field {path} changes from {current.simpleString()} to {proposed.simpleString()}"
        )


def infer_evolved_schema(current: StructType, df: DataFrame) -> StructType:
    """Return the current schema with any new columns of ``df`` appended as nullable fields."""
    return record(
        *current,
        *(field for field in df.schema.toNullable() if field.name not in current.names),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``. A null in a required field fails the job at execution time."""
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _conform_field(field, source_types.get(field.name)).alias(field.name)
            for field in schema
        )
    )


def _validate_fields(current: StructType, proposed: StructType, prefix: str) -> None:
    for name in current.names:
        if name not in proposed.names:
            raise SchemaError(f"field {prefix}{name} is dropped")
    for field in proposed:
        current_field = current[field.name] if field.name in current.names else None
        if not field.nullable and (current_field is None or current_field.nullable):
            raise SchemaError(f"field {prefix}{field.name} becomes required")
        if current_field is not None:
            validate_schema_evolution(
                current_field.dataType, field.dataType, prefix + field.name
            )


def _conform_field(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        if not field.nullable:
            raise SchemaError(f"required field {field.name} is missing")
        return F.lit(None).cast(field.dataType)
    if source_type.simpleString() != field.dataType.simpleString():
        raise SchemaError(
            f"field {field.name} is {source_type.simpleString()}, not {field.dataType.simpleString()}"
        )
    if field.nullable:
        return F.col(field.name)
    return F.coalesce(field.name, F.raise_error(f"required field {field.name} is null"))
