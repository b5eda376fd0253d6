"""CDM vocabulary tables derived from the concept hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casebridge.operators.hierarchy import ancestors
from casebridge.operators.relational import union_all
from casebridge.sources.inputs import read_input
from casebridge.sources.tables import overwrite_stage
from casebridge.workspace import run_in_parallel


def concept_ancestors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``concept_ancestor``, which lets queries select a class and all its descendants."""

    def build_closure(hierarchy: str) -> DataFrame:
        ancestor_pairs = ancestors(read_input(spark, source, f"{hierarchy}_hierarchy"))
        return ancestor_pairs.select(lit(hierarchy).alias("hierarchy"), "*")

    closures = run_in_parallel(spark, build_closure, ["drug", "term"])
    return overwrite_stage(union_all(closures.values()), output, "concept_ancestor")
