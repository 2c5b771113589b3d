from decimal import Decimal

import pytest

from eventsluice.operators.conform import (
    SchemaMismatch,
    conform_to_schema,
    union_by_name,
)
from eventsluice.schemas import optional_field, record_schema, record_type
from tests.support import assert_same_rows

POINT_TYPE = record_type(
    "Point",
    [optional_field("x", "long"), {"name": "unit", "type": "string", "default": "px"}],
)


def test_conform_matches_by_name_widens_types_and_fills_defaults_recursively(spark):
    schema = record_schema(
        "Shape",
        [
            optional_field("origin", POINT_TYPE),
            optional_field(
                "corners",
                {
                    "type": "map",
                    "values": {"type": "array", "items": ["null", "Point"]},
                },
            ),
            optional_field(
                "price",
                {"type": "bytes", "logicalType": "decimal", "precision": 8, "scale": 3},
            ),
            {
                "name": "tags",
                "type": {"type": "array", "items": "int"},
                "default": [1, 2],
            },
            optional_field("note", "string"),
        ],
    )
    df = spark.createDataFrame(
        [
            ("spare", Decimal("1.5"), {"k": [(0, 2), None]}, (1,)),
            ("spare", None, None, None),
        ],
        "extra string, price decimal(3, 1), corners map<string, array<struct<y: int, x: int>>>, origin struct<x: int>",
    )
    conformed_df = conform_to_schema(df, schema)
    assert (
        conformed_df.schema["origin"].dataType.simpleString()
        == "struct<x:bigint,unit:string>"
    )
    assert [row.asDict(recursive=True) for row in conformed_df.collect()] == [
        {
            "origin": {"x": 1, "unit": "px"},
            "corners": {"k": [{"x": 2, "unit": "px"}, None]},
            "price": Decimal("1.500"),
            "tags": [1, 2],
            "note": None,
        },
        {"origin": None, "corners": None, "price": None, "tags": [1, 2], "note": None},
    ]


@pytest.mark.parametrize(
    ("columns", "field"),
    [
        ("a long", optional_field("a", "int")),
        ("a long", optional_field("a", "double")),
        ("a string", optional_field("a", "long")),
        ("a struct<x: string>", optional_field("a", POINT_TYPE)),
        (
            "a decimal(5, 2)",
            optional_field(
                "a",
                {"type": "bytes", "logicalType": "decimal", "precision": 9, "scale": 1},
            ),
        ),
        ("b string", {"name": "a", "type": "string"}),
    ],
)
def test_incompatible_column_raises_before_any_job_runs(spark, columns, field):
    with pytest.raises(SchemaMismatch, match="^a"):
        conform_to_schema(
            spark.createDataFrame([], columns), record_schema("Strict", [field])
        )


def test_feeds_are_unioned_by_column_name(spark):
    feeds = {
        "new": spark.createDataFrame(
            [(2**40, "x", True)], "time long, game string, spare boolean"
        ),
        "old": spark.createDataFrame([("ios", 7)], "platform string, time int"),
    }
    union_df = union_by_name(feeds, ["time", "platform", "game"])
    assert (
        union_df.schema.simpleString()
        == "struct<source:string,time:bigint,platform:string,game:string>"
    )
    assert_same_rows(union_df, [("new", 2**40, None, "x"), ("old", 7, "ios", None)])
