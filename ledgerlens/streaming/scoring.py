"""Default predictions kept current while statements arrive.

The inputs of the model are averages, extremes and last values, so each
customer's are one row of aggregation state that a new statement updates. A
batch scores the customers it changed and merges them into a table of the
feature store by key. The model is loaded from where it was saved, so a
restarted stream goes on with the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_text, last_non_null
from ledgerlens.plans.encoders import MISSING_LEVEL
from ledgerlens.plans.models import MISSING, BaselineModel, positive_probability
from ledgerlens.schema import DATE, KEY, SEQ
from ledgerlens.sources.store import merge_into
from ledgerlens.streaming.statements import clean_rows, run_to_end, statement_source
from ledgerlens.workspace import cut_lineage

PREDICTIONS = "default_predictions"


def model_inputs(statements: DataFrame, nums: list[str], cats: list[str]) -> DataFrame:
    """``statement_count``, ``S_2_last`` and the named model inputs per
    customer (``<measure>_avg``, ``_min``, ``_max`` and, for categoricals,
    ``_last``), in one aggregation that can be continued."""
    aggregates = {"avg": F.avg, "min": F.min, "max": F.max}
    inputs = []
    for name in nums:
        measure, _, statistic = name.rpartition("_")
        value = aggregates[statistic](F.col(measure).cast("double"))
        inputs.append(F.coalesce(value, F.lit(MISSING)).alias(name))
    for name in cats:
        measure = name.removesuffix("_last")
        level = as_text(F.col(measure), statements.schema[measure].dataType)
        inputs.append(F.coalesce(last_non_null(level, F.struct(DATE, SEQ)), F.lit(MISSING_LEVEL)).alias(name))
    return statements.groupBy(KEY).agg(F.count(F.lit(1)).alias("statement_count"), F.max(DATE).alias("S_2_last"), *inputs)


def score_customers(model: BaselineModel, customers: DataFrame) -> DataFrame:
    scored = model.transform(customers)
    return scored.select(KEY, "statement_count", "S_2_last", positive_probability(scored).alias("prediction"))


def score_stream(
    spark: SparkSession, source_dir: str, model_path: str, root: str, checkpoint: str, *, files_per_batch: int | None = None,
) -> None:
    """Take in every statement file that has arrived since the last run and
    bring the table ``PREDICTIONS`` of the store at ``root`` up to date."""
    model = BaselineModel.load(spark, model_path)
    statements = clean_rows(statement_source(spark, source_dir, files_per_batch)).dropDuplicates([SEQ])

    def merge(changed: DataFrame, batch_id: int) -> None:
        # stored, since scoring reads the batch more than once
        merge_into(changed.sparkSession, root, PREDICTIONS, score_customers(model, cut_lineage(changed)))

    run_to_end(
        model_inputs(statements, model.nums, model.cats).writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
