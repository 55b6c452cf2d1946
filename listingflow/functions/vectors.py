"""Column expressions for arrays and MLlib vectors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    expr,
    from_json,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``F.lit(list)``, it is sent to the JVM in one call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def feature_array(columns: Sequence[str], fill_value: float) -> Column:
    """Assemble numeric columns into an array of doubles, replacing nulls with ``fill_value``."""
    return array(
        *(expr(f"coalesce(double(`{column}`), {fill_value}D)") for column in columns)
    )


def array_sum(column: str) -> Column:
    """Aggregate equal-length arrays into their element-wise sum, as floats."""
    return vector_to_array(Summarizer.sum(array_to_vector(column)), "float32")


def vector_metadata(size: int) -> dict:
    """Return column metadata declaring the vector size, so that MLlib does not run a job to infer it."""
    return {"ml_attr": {"num_attrs": size}}


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending ``indices`` and their ``values``.

    Spark SQL has no sparse vector constructor, but a JSON round trip builds one losslessly inside the JVM.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    wrapper_schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct.alias("vector"))), wrapper_schema)[
        "vector"
    ]


def vector_parts(column: str) -> tuple[Column, Column]:
    """Return the stored indices and values of a sparse or dense vector."""
    vector_struct = unwrap_udt(column)
    return (
        coalesce(
            vector_struct["indices"],
            sequence(lit(0), F.size(vector_struct["values"]) - 1),
        ),
        vector_struct["values"],
    )


def sparse_entries(column: str) -> Column:
    """Return the entries of a sparse vector as an array of (column_no, weight) structs.

    MLlib uses dense storage whenever it is more compact; in that case the zeros are filtered out.
    """
    vector_struct = unwrap_udt(column)
    dense_entries = transform(
        vector_struct["values"],
        lambda weight, i: struct(i.alias("column_no"), weight.alias("weight")),
    )
    stored_entries = arrays_zip(
        vector_struct["indices"].alias("column_no"),
        vector_struct["values"].alias("weight"),
    )
    return coalesce(
        stored_entries, F.filter(dense_entries, lambda entry: entry["weight"] != 0)
    )
