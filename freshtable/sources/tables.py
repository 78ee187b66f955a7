"""Reading the estate's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.schemas import TABLE_SCHEMAS
from freshtable.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    Columns are selected by name, so extra columns in the files are ignored
    and only the columns a query uses reach the scan (column pruning).
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def balanced_bounds(rows: DataFrame, key: str, ranges: int) -> list[int]:
    """Where to cut a whole-number key into ``ranges`` ranges of similar size.

    Each bound belongs to the range above it.  They come from a KLL sketch, whose
    tasks keep some hundred keys each, so it costs one pass over the key column
    however unevenly the keys lie.  A table with fewer keys is cut into single ones.
    """
    sketch = F.kll_sketch_agg_bigint(key).alias("sketch")
    found = rows.where(F.col(key).isNotNull()).agg(F.count(key).alias("rows"), sketch).first()
    count = min(ranges, found.rows)
    if count < 2:
        return []
    at = [(k * found.rows / count + 0.5) / found.rows for k in range(1, count)]
    # the sketch travels as a literal, so the table is not read again
    cuts = rows.sparkSession.range(1).select(F.kll_sketch_get_quantile_bigint(
        F.lit(bytes(found.sketch)), F.array(*map(F.lit, at)))).first()[0]
    return sorted(set(cuts))


def range_number(key: str, bounds: list[int]) -> Column:
    """The number of the range that a key lies in, from 0; NULL keys go with the first."""
    below = F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda bound: bound <= F.col(key))
    return F.when(F.col(key).isNull(), F.lit(0)).otherwise(F.size(below))


def key_range_scan(spark: SparkSession, path: str, key: str, num_ranges: int,
                   schema=None) -> DataFrame:
    """Read a Parquet table as ``num_ranges`` ranges of a key, one partition each.

    The ranges have similar sizes and cover the whole key domain, so every row is
    read exactly once.  The table is read in one scan, after one pass over the key
    column.  This is the file-backed twin of a partitioned JDBC read.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    base = reader.parquet(path)
    bounds = balanced_bounds(base, key, num_ranges)
    return base.repartitionById(len(bounds) + 1, range_number(key, bounds))
