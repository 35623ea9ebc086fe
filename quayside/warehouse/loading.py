"""Load facts that are expensive to compute."""

from typing import Any

from pyspark.sql import DataFrame

from quayside.operators.integrity import load_coverage_aggs
from quayside.scratch import staged
from quayside.warehouse.tables import Table


def load_facts(table: Table, facts_df: DataFrame, **options: Any) -> dict[str, Any]:
    """Upsert `facts_df`, computing it only once, and return its `load_coverage_aggs` metrics for the log.

    The initial load, which is the largest, is written directly to the table. Incremental loads are
    staged because the affected months must be known before the merge.
    """
    coverage_aggs = load_coverage_aggs(table.spec.period)
    if not table.folders():
        table.upsert(facts_df, **options)
        return table.read().agg(*coverage_aggs).first().asDict()
    with staged(table.spark, facts_df) as staged_df:
        table.upsert(staged_df, **options)
        return staged_df.agg(*coverage_aggs).first().asDict()
