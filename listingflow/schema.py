"""Schema, column names and split names for the ads tables."""

from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructType

SPLITS = ("train", "test", "train_active", "test_active")
# Splits used for training and prediction. The two active splits have no labels or images.
MODEL_SPLITS = ("train", "test")
ACTIVE_SPLITS = ("train_active", "test_active")

LABEL = "deal_probability"
# item_id is unique within each model split but may be duplicated in the active splits, where only row_no is unique.
AD_KEY = ("split", "item_id")
ROW_KEY = ("split", "row_no", "item_id")

PARAMS = ("param_1", "param_2", "param_3")
TEXT_COLUMNS = (*PARAMS, "title", "description")
CATEGORIES = (
    "region",
    "city",
    "parent_category_name",
    "category_name",
    "user_type",
    *PARAMS,
    "item_seq_number",
)
# Sentinel values for a missing param and a missing image class.
MISSING_PARAM = "-1"
MISSING_IMAGE_CLASS = -1.0
NUM_IMAGE_CLASSES = 3_067

AD_SCHEMA = (
    StructType()
    .add("item_id", StringType())
    .add("user_id", StringType())
    .add("region", StringType())
    .add("city", StringType())
    .add("parent_category_name", StringType())
    .add("category_name", StringType())
    .add("param_1", StringType())
    .add("param_2", StringType())
    .add("param_3", StringType())
    .add("title", StringType())
    .add("description", StringType())
    .add("price", DoubleType())
    .add("item_seq_number", IntegerType())
    .add("activation_date", DateType())
    .add("user_type", StringType())
    .add("image", StringType())
    .add("image_top_1", DoubleType())
    .add(LABEL, DoubleType())
)

IMAGE_MEASURES = (
    "img_size_x",
    "img_size_y",
    "img_mean_color",
    "img_std_color",
    "img_blue_mean",
    "img_green_mean",
    "img_red_mean",
    "img_blue_std",
    "image_green_std",
    "image_red_std",
)
# Columns for the ten score probabilities that each external network predicts for an image.
IMAGE_SCORES = {
    network: tuple(f"{network}_score_{score}" for score in range(10))
    for network in ("resnet", "nasnet", "mobilenet")
}
