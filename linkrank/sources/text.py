"""Read and write text files, one row per line."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkrank.functions.ranks import compact_line, tuple_line, unquote_node
from linkrank.plans.settings import TemporarySettings
from linkrank.sources.filesystem import escape_glob

RANK_DIALECTS = {"compact": compact_line, "tuple": tuple_line}

# Approximate ratio of uncompressed to compressed size for a dump.
BZIP2_EXPANSION = 16


def _get_compressed_split_bytes(spark: SparkSession) -> int:
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(max_partition_bytes // BZIP2_EXPANSION, 1)


_SMALL_SPLIT_SETTINGS = TemporarySettings(
    {"spark.sql.files.maxPartitionBytes": _get_compressed_split_bytes}
)


def limit_split_size(lines: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that reduces the split size if ``lines`` reads bzip2 files.

    Spark sizes splits by compressed bytes, so a bzip2 dump would be read by a few long-running
    tasks. Each reduced split decompresses to roughly the size of a plain text split.
    """
    if any(name.endswith(".bz2") for name in lines.inputFiles()):
        return _SMALL_SPLIT_SETTINGS.applied_to(lines.sparkSession)
    return nullcontext()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``value`` rows, decompressing formats such as ``.bz2``."""
    return spark.read.text(path)


def write_lines(lines: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``value`` to a new folder of text files; nulls become empty lines."""
    lines.select("value").write.text(path, compression=compression)


def check_dialect(dialect: str) -> None:
    """Raise ValueError if ``dialect`` is not in `RANK_DIALECTS`."""
    if dialect not in RANK_DIALECTS:
        raise ValueError(
            f"dialect must be one of {sorted(RANK_DIALECTS)}, not {dialect!r}"
        )


def write_ranks(ranks: DataFrame, path: str, dialect: str = "compact") -> None:
    """Write ``node, rank`` rows to a new folder of unordered rank lines."""
    check_dialect(dialect)
    line = RANK_DIALECTS[dialect](col("node").cast("string"), col("rank"))
    write_lines(ranks.select(line.alias("value")), path)


def decode_ranks(lines: DataFrame, dialect: str = "compact") -> DataFrame:
    """Parse `write_ranks` output losslessly, adding ``node``, raw ``written_node`` and ``rank``.

    For files of unknown origin, use the lenient `linkrank.operators.rank_lines.parse_rank_lines`.
    """
    check_dialect(dialect)
    last_field_sql = "substring_index(value, ',', -1)"
    parsed = lines.selectExpr(
        "*",
        f"substring(value, 2, length(value) - length({last_field_sql}) - 2) AS written_node",
        f"double(btrim({last_field_sql}, ' )')) AS rank",
    )
    node = unquote_node("written_node") if dialect == "tuple" else col("written_node")
    return parsed.withColumn("node", node)


def read_ranks(spark: SparkSession, path: str, dialect: str = "compact") -> DataFrame:
    """Read a folder written by `write_ranks`, returning the columns of `decode_ranks`."""
    return decode_ranks(read_lines(spark, escape_glob(path)), dialect)
