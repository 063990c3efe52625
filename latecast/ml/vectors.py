"""Batched assembly of feature vectors.

Spark's encoder and assembler build and convert a vector per categorical column per row, plus the assembled one.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from latecast.session import ship_to_executors

ship_to_executors(__name__)


def build_sparse_vector(
    numeric_columns: Sequence[str],
    code_columns: Sequence[str],
    category_sizes: Sequence[int],
) -> Column:
    """Assemble numeric values followed by one-hot encoded category codes. Codes are 1-based; 0 encodes as all zeros."""
    *category_offsets, num_features = np.cumsum(
        [len(numeric_columns), *category_sizes]
    ).tolist()
    num_numeric = len(numeric_columns)
    fields = list(to_arrow_type(VectorUDT()))

    @arrow_udf(VectorUDT())
    def assemble_vectors(*columns: pa.Array) -> pa.Array:
        values = np.array([column.to_numpy() for column in columns], float)
        indices = np.empty(values.shape, np.int32)
        indices[:num_numeric], indices[num_numeric:] = (
            np.c_[:num_numeric],
            values[num_numeric:] + np.c_[category_offsets] - 1,
        )
        values[num_numeric:] = values[num_numeric:] > 0
        nonzero = values.T != 0
        row_offsets = np.r_[0, nonzero.sum(axis=1).cumsum()]
        list_arrays = [
            pa.ListArray.from_arrays(row_offsets, matrix.T[nonzero], field.type)
            for matrix, field in zip((indices, values), fields[2:])
        ]
        vector_types = np.zeros(len(nonzero), np.int8)
        vector_sizes = np.full(len(nonzero), num_features, np.int32)
        return pa.StructArray.from_arrays(
            [vector_types, vector_sizes, *list_arrays], fields=fields
        )

    return assemble_vectors(*numeric_columns, *code_columns)
