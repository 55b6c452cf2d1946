"""Jobs that evaluate, compare and blend prediction files, and write submissions.

Rows are deduplicated within each file and joined on item_id, never by position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull

from listingflow.functions.numeric import clip, row_mean
from listingflow.operators.blending import pivot_sources, weighted_sum
from listingflow.operators.metrics import area_under_curve, correlation_matrix, rmse
from listingflow.runtime import map_concurrently, materialize
from listingflow.schema import LABEL
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import TEMPLATE, read_table

# Input files and weights for the default blends.
EQUAL_WEIGHTS = {"test_1": 0.25, "test_2": 0.25, "test_3": 0.25, "test_4": 0.25}
ENSEMBLE_FILES = ("test_1", "test_2", "test_3", "test_4", "test_5", "test_6", "test_7")
ENSEMBLE_WEIGHTS = {
    "test_1": 0.2,
    "test_2": 0.2,
    "test_3": 0.2,
    "test_4": 0.2,
    "test_5": 0.1,
    "test_6": 0.1,
}


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_files").withColumnRenamed(
        LABEL, "prediction"
    )


def _read_aligned_predictions(
    spark: SparkSession,
    data_dir: str,
    base_file: str,
    file_by_column: Mapping[str, str],
) -> DataFrame:
    return pivot_sources(
        _read_predictions(spark, data_dir),
        "file_name",
        "item_id",
        "prediction",
        base_file,
        file_by_column,
    )


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, how: str
) -> DataFrame:
    """Deduplicate predictions and join them to their labels. Both steps share one shuffle on item_id."""
    predictions_df = (
        _read_predictions(spark, data_dir)
        .repartition("item_id")
        .dropDuplicates(["item_id", "file_name"])
    )
    return predictions_df.join(
        read_table(spark, data_dir, "ads_train").select("item_id", LABEL),
        "item_id",
        how,
    )


def _publish_blend(
    output: JobOutput, name: str, blended_df: DataFrame, prediction_col: str
) -> None:
    output.csv(name, blended_df.select("item_id", col(prediction_col).alias(LABEL)))
    output.report(name, mean_prediction=blended_df.agg(avg(prediction_col)).first()[0])


def write_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_name: str = "test_2",
) -> DataFrame:
    """Fill the submission template with one file's clipped predictions, write it as CSV and read it back."""
    submission_df = _read_aligned_predictions(
        spark, data_dir, TEMPLATE, {LABEL: file_name}
    )
    return JobOutput(spark, output_dir).csv(
        "submission", submission_df.withColumn(LABEL, clip(col(LABEL)))
    )


def blend_four_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
) -> DataFrame:
    """Write an unclipped weighted blend for the items in the first file. Any missing prediction yields null."""
    file_by_column = {f"dp{i}": file_name for i, file_name in enumerate(weights, 1)}
    blend_expr = weighted_sum(
        {column: weights[file_name] for column, file_name in file_by_column.items()}
    )
    blended_df = materialize(
        _read_aligned_predictions(
            spark, data_dir, file_by_column["dp1"], file_by_column
        ).withColumn(LABEL, blend_expr)
    )
    _publish_blend(JobOutput(spark, output_dir), "blend", blended_df, LABEL)
    return blended_df


def blend_into_template(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] = ENSEMBLE_FILES,
    weights: Mapping[str, float] = ENSEMBLE_WEIGHTS,
) -> DataFrame:
    """Write two submissions from the template: the clipped mean of ``files`` and an unclipped blend by ``weights``."""
    column_by_file = {
        file_name: f"member_{i}"
        for i, file_name in enumerate(dict.fromkeys([*files, *weights]))
    }
    blend_exprs = {
        "equal_blend": clip(
            row_mean([column_by_file[file_name] for file_name in files])
        ),
        "weighted_blend": weighted_sum(
            {column_by_file[file_name]: weight for file_name, weight in weights.items()}
        ),
    }
    predictions_df = _read_aligned_predictions(
        spark,
        data_dir,
        TEMPLATE,
        {column: name for name, column in column_by_file.items()},
    )
    blended_df = materialize(
        predictions_df.withColumns(blend_exprs).select("item_id", *blend_exprs)
    )
    output = JobOutput(spark, output_dir)
    map_concurrently(
        spark, lambda name: _publish_blend(output, name, blended_df, name), blend_exprs
    )
    return blended_df


def prediction_file_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's coverage, mean prediction, and RMSE with and without clipping."""
    prediction = col("prediction")
    label = col(LABEL)
    grouped_by_file = _read_labelled_predictions(spark, data_dir, "left").groupBy(
        "file_name"
    )
    return grouped_by_file.agg(
        count("*").alias("item_count"),
        count(prediction).alias("predicted_count"),
        avg(prediction).alias("prediction_mean"),
        count(prediction - label).alias("labelled_count"),
        rmse(prediction, label).alias("rmse"),
        rmse(clip(prediction), label).alias("rmse_clipped"),
    )


def prediction_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each file that covers train ads, treating labels above 0 as the positive class."""
    predictions_df = _read_labelled_predictions(spark, data_dir, "inner").filter(
        isnotnull("prediction")
    )
    return area_under_curve(predictions_df, ["file_name"], "prediction", col(LABEL) > 0)


def prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between files over the ads both predict, to help select a diverse ensemble."""
    correlations_df = correlation_matrix(
        _read_predictions(spark, data_dir), "file_name", "item_id", "prediction"
    )
    return correlations_df.withColumnsRenamed(
        {"series_a": "file_a", "series_b": "file_b"}
    )
