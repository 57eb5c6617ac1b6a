"""Schema evolution: a batch may add columns to a table but not change existing column types."""

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


class SchemaConflict(ValueError):
    """Raised when an incoming column's type differs from its stored type."""


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Merge schemas recursively by case-insensitive field name, appending new fields after the stored ones."""
    fields = {
        field.name.lower(): StructField(field.name, field.dataType) for field in stored
    }
    for field in incoming:
        existing_field = fields.get(field.name.lower(), field)
        merged_type = _merge_types(
            existing_field.name, existing_field.dataType, field.dataType
        )
        fields[field.name.lower()] = StructField(existing_field.name, merged_type)
    return StructType(list(fields.values()))


def _merge_types(name: str, stored: DataType, incoming: DataType) -> DataType:
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        return merge_schemas(stored, incoming)
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_merge_types(name, stored.elementType, incoming.elementType))
    if stored.simpleString() != incoming.simpleString():
        raise SchemaConflict(
            f"{name} is stored as {stored.simpleString()}, not {incoming.simpleString()}."
        )
    return stored
