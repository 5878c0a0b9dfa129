"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.plans.settings import TemporarySettings
from linkrank.plans.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from linkrank.sources.filesystem import Folder
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versioned import COMMIT_MARKER

LARGE_SCALE_SETTINGS = TemporarySettings(
    {HOT_KEY_ROWS_SETTING: "4", BROADCAST_ROWS_SETTING: "0"}
)
LOW_HOT_KEY_THRESHOLD_SETTINGS = TemporarySettings({HOT_KEY_ROWS_SETTING: "4"})

# D is a dangling node and G has only a self-loop. E has no in-links, so it loses its rank, then F does.
SEVEN_PAGE_DUMP = [
    "<u:A> <p:link> <u:B> .",
    "<u:A> <p:link> <u:B> .",
    "<u:A> <p:other> <u:B> .",
    "<u:A> <p:link> <u:C> .",
    "<u:B> <p:link> <u:C> .",
    "<u:C> <p:link> <u:A> .",
    "<u:C> <p:link> <u:D> .",
    "<u:E> <p:link> <u:F> .",
    "<u:F> <p:link> <u:A> .",
    "<u:G> <p:link> <u:G> .",
]


def get_data_folder(scale_factor: str) -> str:
    """Return the sample data folder for a scale factor, such as sf0.001."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from tuples without starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of text lines with a single ``value`` column."""
    return create_df(spark, [(line,) for line in lines], "value STRING")


def create_links_df(spark: SparkSession, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Build a DataFrame of ``src, dst`` ids."""
    return create_df(spark, pairs, "src BIGINT, dst BIGINT")


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the tables in ``folder``; return the column names and the rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = _sorted_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def stop_before_commit(path_part: str) -> Iterator[None]:
    """Inject a failure between writing and committing a version whose path contains ``path_part``."""
    original_write_text = Folder.write_text

    def write_or_fail(folder: Folder, name: str, text: str) -> None:
        if name.endswith(COMMIT_MARKER) and path_part in f"{folder.path}/{name}":
            raise RuntimeError("stopped by the test")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", write_or_fail)
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped by the test"
        ):
            yield


@contextmanager
def checkpointed_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Record the row count of each checkpoint written inside the ``with`` block."""
    df_class, row_counts = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", checkpoint_and_count)
        yield row_counts


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total size in bytes of the new shuffle files left on disk."""
    disk_block_manager = spark._jsc.sc().env().blockManager().diskBlockManager()

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def create_random_links_df(
    spark: SparkSession, n_pages: int, n_links: int
) -> DataFrame:
    """Build a DataFrame of uniformly distributed ``src, dst`` ids."""
    id_exprs = (
        f"pmod(xxhash64(id, '{column}'), {n_pages}) AS {column}"
        for column in ("src", "dst")
    )
    return spark.range(n_links).selectExpr(*id_exprs)


def with_addresses(links_df: DataFrame) -> DataFrame:
    """Replace the ids in ``links_df`` with synthetic URIs."""
    return links_df.selectExpr(
        *(
            f"'<u:' || md5(string({column})) || '>' {column}"
            for column in links_df.columns
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def _sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        float_values = [value for value in row if isinstance(value, float)]
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [(math.isnan(value), value) for value in float_values]

    normalized_rows = (
        [v.astimezone(UTC) if isinstance(v, datetime) else v for v in row]
        for row in rows
    )
    return sorted(map(tuple, normalized_rows), key=get_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-13)
    return left == right
