"""Schema evolution rules for changes that do not require rewriting a table's data files."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructField,
    StructType,
)

# Maps each type to the types that Parquet readers can widen it to at read time.
_READABLE_AS = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}

# Additional casts allowed on incoming data. Schema inference yields narrower types for clean data than for dirty data.
_CASTABLE_TO = {
    "int": {"string"},
    "bigint": {"double", "string"},
    "double": {"string"},
    "boolean": {"string"},
    "date": {"string"},
    "timestamp": {"string"},
}


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type is incompatible with the table schema."""


def evolve(
    table_schema: StructType, incoming_schema: StructType, prefix: str = ""
) -> StructType:
    """Return the merged table schema, adding new columns (including nested fields) and widening numeric types."""
    incoming_fields = {field.name.lower(): field for field in incoming_schema}
    fields = []
    for field in table_schema:
        incoming = incoming_fields.pop(field.name.lower(), field)
        fields.append(
            StructField(
                field.name,
                _common_type(field.dataType, incoming.dataType, prefix + field.name),
            )
        )
    new_fields = [
        StructField(field.name, field.dataType) for field in incoming_fields.values()
    ]
    return StructType(fields + new_fields).toNullable()


def deduplicate_field_names(
    data_type: DataType, reserved_names: Iterable[str] = ()
) -> DataType:
    """Recursively append underscores to resolve case-insensitive name collisions. Lowercase names take precedence."""
    if isinstance(data_type, ArrayType):
        return ArrayType(deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in reserved_names}
    renames = {}
    for original_name in sorted(data_type.names, reverse=True):
        name = original_name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        renames[original_name] = name
    return StructType(
        [
            StructField(renames[field.name], deduplicate_field_names(field.dataType))
            for field in data_type
        ]
    )


def _common_type(existing: DataType, incoming: DataType, column: str) -> DataType:
    if existing == incoming or isinstance(incoming, NullType):
        return existing
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        return evolve(existing, incoming, f"{column}.")
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            _common_type(existing.elementType, incoming.elementType, column)
        )
    if (
        isinstance(existing, MapType)
        and isinstance(incoming, MapType)
        and existing.keyType == incoming.keyType
    ):
        return MapType(
            existing.keyType,
            _common_type(existing.valueType, incoming.valueType, column),
        )

    old_type = existing.simpleString()
    new_type = incoming.simpleString()
    if old_type in _READABLE_AS.get(new_type, ()) or old_type in _CASTABLE_TO.get(
        new_type, ()
    ):
        return existing
    if new_type in _READABLE_AS.get(old_type, ()):
        return incoming
    raise SchemaConflictError(
        f"Column '{column}' is {old_type} in the table but {new_type} in the load"
    )
