"""Stage orders against the existing dimensions, so facts can be merged without modifying the dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stallbook.functions.rows import all_not_null, null_columns
from stallbook.model import BIGINT, FACT, SOURCE_ROWS, TEXT, TableSpec
from stallbook.operators.joins import IdSet, materialize_unless_small
from stallbook.operators.numbering import stage_numbered
from stallbook.session import run_concurrently
from stallbook.sources.systems import source_rows
from stallbook.storage.scratch import stage
from stallbook.storage.table import Table
from stallbook.warehouse.keys import resolve_warehouse_ids
from stallbook.warehouse.load import Warehouse

STAGED_FACTS = TableSpec(
    "staged_facts",
    {"source_order_id": BIGINT}
    | {name: FACT.types[name] for name in (*FACT.key, *FACT.attributes)},
)
UNRESOLVED = TableSpec(
    "unresolved_orders", {**SOURCE_ROWS.types, "missing_columns": TEXT}
)


def stage_facts(
    warehouse: Warehouse, data_dir: str, required_columns: Sequence[str] = FACT.key
) -> DataFrame:
    """Resolve warehouse ids for the source rows, then write and return those with no nulls in ``required_columns``.

    The remaining rows are written unchanged to ``UNRESOLVED``, with the null columns listed in ``missing_columns``.
    """
    spark, star = warehouse.spark, warehouse.star()
    source_df = stage_numbered(source_rows(spark, data_dir), "_line").rows
    resolved_df = resolve_warehouse_ids(
        source_df.withColumnRenamed("order_id", "source_order_id"), star.tables, "left"
    )
    resolved_df = stage(resolved_df.select("_line", *STAGED_FACTS.columns))

    def write_unresolved() -> None:
        # Names and descriptions are pruned from the id lookups and joined back only for unresolved rows.
        unresolved_df = resolved_df.where(~all_not_null(required_columns)).select(
            "_line", null_columns(required_columns).alias("missing_columns")
        )
        unresolved_table.overwrite(
            IdSet(unresolved_df.select("_line"))
            .keep(source_df)
            .join(materialize_unless_small(unresolved_df), "_line")
        )

    staged_table, unresolved_table = (
        Table(spark, warehouse.folder, spec) for spec in (STAGED_FACTS, UNRESOLVED)
    )
    run_concurrently(
        spark,
        lambda: staged_table.overwrite(
            resolved_df.where(all_not_null(required_columns))
        ),
        write_unresolved,
    )
    return staged_table.read()
