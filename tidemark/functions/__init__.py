"""Column expressions used by the loads.  All are built-in Spark expressions."""

from tidemark.functions.jsontext import (
    is_json_object, member, member_present, payload_fields, python_float_text,
)

__all__ = ["is_json_object", "member", "member_present", "payload_fields",
           "python_float_text"]
