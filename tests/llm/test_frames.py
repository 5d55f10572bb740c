import numpy as np
from pyspark.sql.functions import col, struct

from buzzledger.llm.arrays import iter_slices_by_size
from buzzledger.llm.frames import (
    ARROW_BATCH_SETTING,
    add_struct_fields,
    pack_rows,
    unpack_rows,
    configure_arrow_batch_size,
    to_valid_utf8,
)
from tests.helpers import as_tuples, settings


def test_added_columns_replace_same_named_columns_and_preserve_others(spark):
    df = spark.sql(
        "SELECT 1 AS Score, 2 AS `a.b`, 3 AS twice, 4 AS twice, 5 AS row, 6 AS `______`"
    )
    with_fields_df = add_struct_fields(df, struct((col("Score") + 10).alias("score")))
    unpacked_df = unpack_rows(
        pack_rows(df, twice=col("Score")), score=col("twice") + 10
    )
    for result_df in (with_fields_df, unpacked_df):
        assert result_df.columns == ["a.b", "twice", "twice", "row", "______", "score"]
        assert tuple(result_df.first()) == (2, 3, 4, 5, 6, 11)


def test_to_valid_utf8_converts_null_to_empty_and_replaces_invalid_bytes(spark):
    df = spark.sql("SELECT * FROM VALUES (NULL), (string(X'61FF62')) AS rows(text)")
    assert as_tuples(df.select(to_valid_utf8("text"))) == [("",), ("a�b",)]


def test_slices_cover_all_items_without_splitting_any():
    assert list(iter_slices_by_size(np.array([2, 3, 9, 0, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


def test_arrow_batch_size_is_lowered_only_when_unset(spark):
    with settings(spark, {ARROW_BATCH_SETTING: "1m"}):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_SETTING) == "1m"
        spark.conf.unset(ARROW_BATCH_SETTING)
        configure_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_SETTING) == str(4 << 20)
