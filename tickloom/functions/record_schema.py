"""Avro record schemas limited to string and long fields, which may be nullable."""

import json
from dataclasses import dataclass
from typing import Self

_TYPES = ("string", "long")


@dataclass(frozen=True)
class Field:
    """An Avro field. For a nullable union, ``null_branch`` is the index of the null type."""

    name: str
    type: str
    null_branch: int | None = None
    has_default: bool = False
    default: str | int | None = None

    @classmethod
    def parse(cls, field_spec: dict) -> Self:
        field_type, null_branch = field_spec["type"], None
        if (
            isinstance(field_type, list)
            and len(field_type) == 2
            and "null" in field_type
        ):
            null_branch = field_type.index("null")
            field_type = field_type[1 - null_branch]
        if field_type not in _TYPES:
            raise ValueError(f"field {field_spec['name']} is no string or long")
        default = field_spec.get("default")
        has_default = default is not None or (
            "default" in field_spec and null_branch is not None
        )
        return cls(field_spec["name"], field_type, null_branch, has_default, default)

    @property
    def is_optional(self) -> bool:
        return self.null_branch is not None

    @property
    def avro_type(self) -> str | list[str]:
        return {None: self.type, 0: ["null", self.type], 1: [self.type, "null"]}[
            self.null_branch
        ]

    def can_read(self, writer_field: Self) -> bool:
        return self.type == writer_field.type and (
            self.is_optional or not writer_field.is_optional
        )


@dataclass(frozen=True)
class RecordSchema:
    """An Avro record schema and its schema registry id."""

    schema_id: int
    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, schema_id: int, schema_text: str) -> Self:
        schema_dict = json.loads(schema_text)
        if not isinstance(schema_dict, dict) or not schema_dict.get("fields"):
            raise ValueError(f"schema {schema_id} is not a record with fields")
        return cls(schema_id, tuple(map(Field.parse, schema_dict["fields"])))

    @property
    def slots(self) -> dict[str, Field]:
        """Fields keyed by positional alias, since Spark treats ``e`` and ``E`` as the same name."""
        return {f"field_{index}": field for index, field in enumerate(self.fields)}

    def slot_text(self) -> str:
        """Return a binary-compatible Avro schema that uses the positional aliases as names."""
        fields = [
            {"name": alias, "type": field.avro_type}
            for alias, field in self.slots.items()
        ]
        return json.dumps({"type": "record", "name": "Slots", "fields": fields})

    def can_read(self, writer_schema: Self) -> bool:
        """Check that each field is compatible with the writer's, or has a default if missing."""
        writer_fields = {field.name: field for field in writer_schema.fields}
        return bool(writer_fields) and all(
            (
                field.can_read(writer_fields[field.name])
                if field.name in writer_fields
                else field.has_default
            )
            for field in self.fields
        )


def add_optional_string_field(schema_text: str, name: str) -> str:
    """Add a nullable string field with a null default to the schema, unless the name exists."""
    schema_dict = json.loads(schema_text)
    if all(field["name"] != name for field in schema_dict["fields"]):
        schema_dict["fields"].append(
            {"name": name, "type": ["null", "string"], "default": None}
        )
    return json.dumps(schema_dict)
