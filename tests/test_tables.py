"""Landed-table readers: declared schemas."""

from postmood.sources.tables import SCHEMAS, read_table


def test_readers_use_declared_schemas(spark, sf0001):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, sf0001, name).schema == schema
