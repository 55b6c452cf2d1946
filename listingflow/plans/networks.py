"""Jobs that train small neural networks along with word and category embeddings for ads.

Both checkpoint their best weights after every epoch. An interrupted job resumes when rerun with the same output folder.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, log1p, struct

from listingflow.features.validation import NETWORK_HOLDOUT
from listingflow.features.wording import NULL_TEXT
from listingflow.features.words import (
    NETWORK_CATEGORIES,
    NETWORK_NUMERIC_COLUMNS,
    SEQUENCE_LENGTH,
    WORD_ID_LIMIT,
    tokenize_ad,
)
from listingflow.functions.text import fill_null_text
from listingflow.functions.tokens import word_sequence
from listingflow.models.demand_network import NetworkTrainer
from listingflow.models.text_softmax import SoftmaxTrainer
from listingflow.operators.combine import union_tables
from listingflow.operators.sequences import WordIndex
from listingflow.operators.splits import VALID, latest_holdout_role
from listingflow.runtime import materialize, repartition_if_small
from listingflow.schema import NUM_IMAGE_CLASSES, LABEL, MODEL_SPLITS
from listingflow.sources.outputs import JobOutput
from listingflow.sources.tables import read_ads, split_rank

DEMAND_TRAINING = NetworkTrainer(WORD_ID_LIMIT)
CLASS_TRAINING = SoftmaxTrainer(NUM_IMAGE_CLASSES, WORD_ID_LIMIT, SEQUENCE_LENGTH)


def train_demand_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_epochs: int = DEMAND_TRAINING.descent.max_epochs,
    model_name: str = "demand_net",
) -> DataFrame:
    """Train the network used by batch_predict on description tokens, six categorical and two numeric features.

    The last 10% of train ads are held out for early stopping. The weights are written to the 'model_weights' table.
    """
    output = JobOutput(spark, output_dir)
    ads_df = read_ads(spark, data_dir, ["train"])
    is_holdout = (
        latest_holdout_role(ads_df, [col("row_no")], NETWORK_HOLDOUT.share) == VALID
    )
    examples_df = repartition_if_small(ads_df).withColumns(
        {"id": col("row_no"), "held_out": is_holdout, "label": col(LABEL)}
    )
    numeric_features = {name: log1p(name) for name in NETWORK_NUMERIC_COLUMNS}
    tokens = word_sequence(fill_null_text("description"))
    trainer = replace(
        DEMAND_TRAINING, descent=replace(DEMAND_TRAINING.descent, max_epochs=max_epochs)
    )
    with output.training() as checkpoint_dir:
        weights_df, history = trainer.fit(
            examples_df, NETWORK_CATEGORIES, numeric_features, tokens, checkpoint_dir
        )
    output.report(
        "validation",
        best_epoch=history.best_epoch,
        rmse_by_epoch=list(map(math.sqrt, history.losses)),
    )
    return output.table(
        "model_weights", union_tables({model_name: weights_df}, "model_name")
    ).drop("model_name")


def train_class_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_epochs: int = CLASS_TRAINING.descent.max_epochs,
) -> DataFrame:
    """Train a classifier that predicts the image class from ad text, and export its word and class embeddings.

    The last 10% of labelled ads are held out for early stopping. Words in ads with similar images get similar vectors.
    """
    output = JobOutput(spark, output_dir)
    ads_df = (
        read_ads(spark, data_dir, MODEL_SPLITS)
        .filter(isnotnull("image_top_1"))
        .withColumn("rank", split_rank())
    )
    is_holdout = (
        latest_holdout_role(ads_df, [col("rank"), col("row_no")], NETWORK_HOLDOUT.share)
        == VALID
    )
    training_cols = {
        "id": struct("rank", "row_no"),
        "held_out": is_holdout,
        "label": col("image_top_1"),
    }
    docs_df = materialize(
        repartition_if_small(ads_df)
        .withColumns(training_cols)
        .select("id.*", *training_cols, tokenize_ad(NULL_TEXT).alias("words"))
    )
    trainer = replace(
        CLASS_TRAINING, descent=replace(CLASS_TRAINING.descent, max_epochs=max_epochs)
    )
    with output.training() as checkpoint_dir:
        model = trainer.fit(
            docs_df, WordIndex.fit(docs_df, "words", ["rank", "row_no"]), checkpoint_dir
        )
    model.save(output.new_path("model"))
    output.report("validation", log_loss_by_epoch=model.validation_losses)
    embeddings = {
        "word": output.table("word_vectors", model.word_vectors()),
        "class": model.class_vectors().withColumn("class", col("class").cast("string")),
    }
    return union_tables(
        {kind: df.toDF("name", "weights") for kind, df in embeddings.items()}, "kind"
    )
