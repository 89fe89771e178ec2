"""Failed checks list every offender."""

from __future__ import annotations

import pytest

from hangar.operators.integrity import IntegrityError, foreign_key_problems, require_empty


def test_every_orphan_is_written_and_counted(spark):
    child = spark.createDataFrame([(i % 40,) for i in range(80)] + [(None,)], "k long")
    parent = spark.createDataFrame([(i,) for i in range(10)], "id long")
    problems = foreign_key_problems({"child": child, "parent": parent}, [("child", ["k"], "parent", ["id"])])
    with pytest.raises(IntegrityError, match="child: 30") as error:
        require_empty(problems, "orphans", kinds=("child_table",))
    written = spark.read.parquet(error.value.problems_path).collect()
    assert {(row["key_value"], row["orphan_rows"]) for row in written} == {(str(k), 2) for k in range(10, 40)}


def test_no_problems_no_error(spark):
    require_empty(spark.createDataFrame([], "table_name string"), "nothing")
