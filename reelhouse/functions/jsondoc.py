"""JSON document checks built on Spark's variant type.

``try_parse_json`` parses a document once into a VARIANT (null when the text
is not valid JSON), and ``schema_of_variant`` names the JSON type of any
value inside it. That tells an absent field (SQL null) from an explicit JSON
null (``VOID``) and an integer from a fractional number, which typed
``from_json`` parsing cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_KINDS = ("FLOAT", "DOUBLE")
#: A VARIANT has a size limit, which no document of up to this many bytes reaches.
ALWAYS_PARSED = 16 << 20


def parse(doc: Column) -> Column:
    """VARIANT of the text, or null when it is not valid JSON."""
    return F.try_parse_json(doc)


def is_oversized(doc: Column, v: Column) -> Column:
    """Whether ``v``, the parsed ``doc``, may be null only because the document is too large."""
    return (F.octet_length(doc) > ALWAYS_PARSED) & v.isNull()


def parse_parts(doc: Column, values: tuple[str, ...], lists: tuple[str, ...]) -> Column:
    """Top-level fields of an oversized document as a struct: ``values`` as VARIANT, ``lists``
    element by element. ``misfit`` is not null if one of ``lists`` is something else."""
    fields = [f"{n} variant" for n in values] + [f"{n} array<variant>" for n in lists]
    return F.from_json(doc, ", ".join([*fields, "misfit string"]), {"columnNameOfCorruptRecord": "misfit"})


def is_object_text(doc: Column) -> Column:
    """Whether the text is a JSON object, of any size."""
    v = parse(doc)
    return is_object(v) | (is_oversized(doc, v) & F.json_object_keys(doc).isNotNull())


def kind(value: Column) -> Column:
    """JSON type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null); SQL null when absent."""
    return F.schema_of_variant(value)


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (e.g. ``$.data.title``); SQL null when absent."""
    return F.variant_get(v, path, "variant")


def kind_at(v: Column, path: str) -> Column:
    return kind(field(v, path))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_present(v: Column, path: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return kind_at(v, path).isNotNull()


def is_null_or_absent(v: Column, path: str) -> Column:
    k = kind_at(v, path)
    return k.isNull() | (k == "VOID")


_FITS = {
    "integer": r"^(VOID|TINYINT|SMALLINT|INT|BIGINT)$",
    "number": r"^(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$",
    "string": r"^(VOID|STRING)$",
    "boolean": r"^(VOID|BOOLEAN)$",
}


def fits(k: Column, expected: str) -> Column:
    """Whether a JSON type name fits an expected field type; absent and null always fit.

    ``expected`` is ``integer``, ``number`` (integers allowed), ``string`` or ``boolean``.
    The type name is evaluated once, by a single pattern test.
    """
    return F.coalesce(k, F.lit("VOID")).rlike(_FITS[expected])


def fields_fit(v: Column, expected: dict[str, str]) -> Column:
    """All listed top-level fields of an object fit their expected types."""
    out = F.lit(True)
    for name, typ in expected.items():
        out = out & fits(kind_at(v, f"$.{name}"), typ)
    return out


def list_fits(v: Column, path: str, element_fields: dict[str, str]) -> Column:
    """The value at ``path`` is absent, null, or an array of objects whose listed
    fields fit their types."""
    shape_ok = F.coalesce(kind_at(v, path), F.lit("VOID")).rlike(r"^(VOID|ARRAY<.*)$")
    return shape_ok & items_fit(F.try_variant_get(v, path, "array<variant>"), element_fields)


def items_fit(items: Column, element_fields: dict[str, str]) -> Column:
    """All elements of an array of VARIANTs are objects whose listed fields fit their types."""
    def bad(item: Column) -> Column:
        return ~(is_object(item) & fields_fit(item, element_fields))
    return ~F.coalesce(F.exists(items, bad), F.lit(False))
