"""Statements of the keyed apply on a database target, built without a database."""

from __future__ import annotations

from lakeloader.sinks.jdbc import quote_name, keyed_apply_statements


def test_keyed_apply_matches_every_key_part_with_plain_equality():
    delete, insert, drop = keyed_apply_statements(
        "stage.orders", "stage.orders_stage_1", ["o_orderkey", "line", "v"], ["o_orderkey", "line"], lambda n: f'"{n}"'
    )
    assert delete == (
        'DELETE FROM "stage.orders" t WHERE EXISTS (SELECT 1 FROM "stage.orders_stage_1" s '
        'WHERE t."o_orderkey" = s."o_orderkey" AND t."line" = s."line")'
    )
    assert insert == 'INSERT INTO "stage.orders" ("o_orderkey", "line", "v") SELECT "o_orderkey", "line", "v" FROM "stage.orders_stage_1"'
    assert drop == 'DROP TABLE "stage.orders_stage_1"'


def test_dialect_quotes_each_part_of_a_qualified_name(spark):
    assert quote_name(spark, "jdbc:postgresql://db/x", "stage.orders") == '"stage"."orders"'
    assert quote_name(spark, "jdbc:mysql://db/x", "stage.orders") == "`stage`.`orders`"
