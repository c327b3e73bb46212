"""Fixtures for small corpora. All texts, pages, chats and vectors in these tests are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = """
    id node row version component component_id kept score lang_pred n_tokens cluster_id length
    columns host path rule verdict licence part perspective payload bucket terms draw with.dot
""".split()


def random_text(
    seed: int, num_words: int, syllables: str = "ba ko mi tu re sa lo ni"
) -> str:
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=4)) for _ in range(num_words)
    )


@pytest.fixture
def table(spark):
    """Return a factory for multi-partition DataFrames from tuples, with colliding columns added."""

    def create_df(schema: str, rows):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in rows]
        df = spark.createDataFrame(
            pa.Table.from_pylist(records, arrow_schema)
        ).repartition(3)
        extra_columns = [
            name for name in COLLIDING_COLUMNS if name not in arrow_schema.names
        ]
        return df.withColumns(dict.fromkeys(extra_columns, lit("x")))

    return create_df


@pytest.fixture
def texts(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: table("doc_id long, text string", rows)
