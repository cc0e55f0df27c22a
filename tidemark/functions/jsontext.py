"""JSON payloads as text maps, with member values in Python's text form.

A landed record is the exact JSON text of one array element.  The loads read
it as ``map<string,string>``: each member name maps to its value as text, a
JSON null maps to a NULL value, and an absent member is absent from the map,
so "absent" and "null" stay distinguishable.

Row hashes and text columns use the value "as Python prints the parsed
value": strings exactly as sent, integers as their digits, and fractional
numbers as the shortest text that reads back to the same double (``58.90``
gives ``58.9``, ``2.0`` stays ``2.0``).  Spark's JSON reader already keeps
strings and integers verbatim and prints doubles in shortest form, but uses
Java's exponent style (``1.0E7``, ``1.0E-4``) outside ``[1e-3, 1e7)``; the
functions below rewrite that style into Python's (``10000000.0``,
``0.0001``, ``1e+16``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options matching a strict JSON parser: no single-quoted strings.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# JSON's insignificant whitespace.
_JSON_SPACE = " \t\n\r"

# Java's exponent form of a double: one digit, a fraction, an exponent.
_JAVA_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def payload_fields(payload: Column) -> Column:
    """Parse a JSON object payload into ``map<string,string>``.

    NULL when the payload is not valid JSON, not an object, or has text after
    the object.  Float members keep Spark's text here; read them through
    :func:`member` to get Python's form.
    """
    body = F.trim(payload, F.lit(_JSON_SPACE))
    # Spark's reader stops after the first value.  Where the only brace that closes is the last
    # character, that is the whole payload.  Others are read as the one element of an array: with
    # anything after the object, that is either invalid or has two elements.
    whole = F.from_json(payload, "map<string,string>", JSON_OPTIONS)
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    one = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    return F.when(body.startswith("{") & body.endswith("}"),
                  F.when(F.instr(body, "}") == F.length(body), whole).otherwise(one))


def is_json_object(fields: Column) -> Column:
    return fields.isNotNull()


def member_present(fields: Column, name: str) -> Column:
    """True when the object holds the member, even with a JSON null value."""
    return F.map_contains_key(fields, F.lit(name))


def java_sci_to_python(text: Column) -> Column:
    """Rewrite Java's ``d.dddE±n`` double text into Python's repr text.

    Python writes plain digits for exponents -4..15 and ``d.ddde±nn`` beyond;
    Java's digits are already the shortest round-trip digits, so only the
    layout changes.
    """
    exp = F.regexp_extract(text, _JAVA_SCI, 4).cast("int")
    # Exponent layout: drop a bare ".0" mantissa, two exponent digits, explicit '+'.
    sci = F.regexp_replace(text, r"\.0E", "E")
    sci = F.regexp_replace(sci, r"E(-?)([0-9])$", "E$10$2")
    sci = F.regexp_replace(F.regexp_replace(sci, r"E([0-9])", "e+$1"), "E-", "e-")
    # Plain layout: the exact decimal, trailing zeros trimmed to one fraction digit.
    plain = F.when(exp >= 0, text.cast("decimal(38,20)")).otherwise(
        text.cast("decimal(38,25)").cast("decimal(38,25)")).cast("string")
    plain = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
    return F.when((exp >= 16) | (exp < -4), sci).otherwise(plain)


def python_float_text(value: Column) -> Column:
    """Python's text for a double column (``99.0``, ``36.8``, ``1e+16``, ``inf``)."""
    text = value.cast("string")
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(value), F.lit("nan"))
            .when(value == float("inf"), F.lit("inf"))
            .when(value == float("-inf"), F.lit("-inf"))
            .when(text.rlike(_JAVA_SCI), java_sci_to_python(text))
            .otherwise(text))


def sent_as_text(payload: Column, name: Column) -> Column:
    """Whether the value of the member ``name`` is a JSON string, by its own type."""
    typed = F.map_entries(F.from_json(payload, "map<string,variant>", JSON_OPTIONS))
    own = F.filter(typed, lambda entry: entry["key"] == name)
    return F.schema_of_variant(F.element_at(own, -1)["value"]) == "STRING"


def value_text(raw: Column, payload: Column | None = None, name: Column | None = None) -> Column:
    """Python's text for the raw map value of the member ``name`` (see :func:`member`)."""
    number = java_sci_to_python(raw)
    if payload is not None:
        # Nested, so that only the few payloads with such a value are parsed again.
        number = F.when(sent_as_text(payload, name), raw).otherwise(number)
    return F.when(raw.contains("E") & raw.rlike(_JAVA_SCI), number).otherwise(raw)


def member(fields: Column, name: str, payload: Column | None = None) -> Column:
    """A member's value as Python text; NULL when the member is null or absent.

    Doubles that Spark printed in exponent form are rewritten to Python's form.
    A *string* member that happens to look like Java's exponent form stays as
    sent: when ``payload`` is given, the type that the value has there decides.
    """
    return value_text(fields.getItem(name), payload, F.lit(name))
