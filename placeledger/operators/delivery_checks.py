"""Data quality checks to run on a delivery before it is merged."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from placeledger.functions.labels import first_matching_label
from placeledger.functions.text import name_key
from placeledger.model import ALL_LEVELS, DELIVERY_COLUMNS, TOP_LEVEL, ancestor_column
from placeledger.operators.series import stack_dated_rows
from placeledger.operators.skew import HotKeys, skew_join
from placeledger.scratch import materialize
from placeledger.sources.delimited import SEPARATOR, field_presence_markers

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_LOG_SIZE = 14
_ANCESTOR_COLUMNS = {ancestor_column(level): level for level in ALL_LEVELS}
_ID_COLUMNS = (*_ANCESTOR_COLUMNS, "osm_id")


def check_file_quality(
    files: DataFrame, lines: DataFrame, columns: Sequence[str] = DELIVERY_COLUMNS
) -> DataFrame:
    """Report each file's missing `columns` and count malformed lines a plain read would hide.

    Lines are pre-aggregated by their pattern of empty fields. Only those counts are joined to the
    headers, so a file that holds most of the lines does not skew the join.
    """
    is_empty = transform(field_presence_markers(col("line")), lambda field: field == "")
    pattern = when(trim("line") != "", is_empty).alias("is_empty")
    pattern_counts = (
        lines.select("file_name", pattern).groupBy("file_name", "is_empty").count()
    )

    header_cols = split("header", SEPARATOR)
    required_cols = array(*[lit(column.upper()) for column in columns])
    headers = files.select(
        "file_name",
        array_size(header_cols).alias("width"),
        array_position(header_cols, "OSM_ID").cast("int").alias("id_position"),
        array_join(array_except(required_cols, header_cols), ",").alias(
            "missing_columns"
        ),
    )
    is_blank = isnull("is_empty")
    n_fields = array_size("is_empty")
    conditions = {
        "n_lines": lit(True),
        "n_blank": is_blank,
        "n_short": n_fields < col("width"),
        "n_long": n_fields > col("width"),
        "n_null_id": coalesce(get("is_empty", col("id_position") - 1), ~is_blank),
    }
    sums = [
        F.sum(when(cond, col("count")).otherwise(0)).alias(n)
        for n, cond in conditions.items()
    ]
    return (
        headers.join(pattern_counts, "file_name", "left")
        .fillna({"count": 0})
        .groupBy("file_name", "missing_columns")
        .agg(*sums)
        .select("file_name", *conditions, "missing_columns")
    )


def profile_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact null, distinct and padded counts and the max length of each string column."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in by
    ]
    value, frequency = col("value"), col("count")
    return (
        df.unpivot(list(by), string_cols, "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .count()
        .groupBy(*by, "column_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("n_null"),
            count(value).alias("n_distinct"),
            F.sum(when(value != trim(value), frequency).otherwise(0)).alias("n_padded"),
            F.max(length(value)).alias("max_length"),
        )
    )


def estimate_delivery_counts(series: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids, names, parents and cumulative ids per delivery.

    One scan yields a fixed-size HLL sketch per date; the running union reads one row per date.
    """

    def sketch(column: str) -> Column:
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_agg(hashed, _SKETCH_LOG_SIZE).alias(column)

    cumulative_ids = hll_union_agg("osm_id").over(Window.orderBy("extract_date"))
    return (
        stack_dated_rows(series)
        .groupBy("extract_date")
        .agg(
            count("*").alias("n_rows"),
            sketch("osm_id"),
            sketch("name"),
            sketch("par_osm_id"),
        )
        .select(
            "extract_date",
            "n_rows",
            hll_sketch_estimate("osm_id").alias("approx_ids"),
            hll_sketch_estimate("name").alias("approx_names"),
            hll_sketch_estimate("par_osm_id").alias("approx_parents"),
            hll_sketch_estimate(cumulative_ids).alias("approx_ids_so_far"),
        )
    )


def find_invalid_parent_links(units: DataFrame) -> DataFrame:
    """Return units whose parent is missing, a self-reference, unknown or not at a coarser level."""
    links = materialize(units.select("osm_id", "level", "par_osm_id"))
    parents = links.select(
        col("osm_id").alias("par_osm_id"), col("level").alias("par_level")
    )
    problems = {
        "no_parent": isnull("par_osm_id") & (col("level") != TOP_LEVEL),
        "self": col("par_osm_id") == col("osm_id"),
        "unknown_parent": isnotnull("par_osm_id") & isnull("par_level"),
        "not_coarser": col("par_level") >= col("level"),
    }
    return (
        skew_join(links, parents, ["par_osm_id"])
        .withColumn("problem", first_matching_label(problems))
        .where(isnotnull("problem"))
    )


def find_ancestor_conflicts(delivery: DataFrame) -> DataFrame:
    """Return ids with multiple ancestors at the same level, along with the most frequent one.

    A row holds its own id and up to nine ancestor ids, and implies a link from each of them to
    every coarser one. Ties go to the smallest id. Most ids have the same ancestor path in every
    row, so individual links are exploded and shuffled only for the remaining ids.
    """
    # Pre-aggregate ancestors' paths, which all descendants repeat; a row's own id rarely repeats.
    ancestor_paths = (
        _extract_ancestor_paths(delivery, _ANCESTOR_COLUMNS)
        .groupBy("placement", "unit_id")
        .count()
    )
    unit_paths = _extract_ancestor_paths(delivery, ["osm_id"]).withColumn(
        "count", lit(1)
    )
    all_ids = delivery.select(explode(array(*_ID_COLUMNS)).alias("unit_id")).dropna()
    ancestor_links = (
        _filter_conflict_candidates(
            ancestor_paths.unionByName(unit_paths), HotKeys.find(all_ids, ["unit_id"])
        )
        .select("unit_id", "count", "placement.*")
        .select(
            "unit_id",
            "count",
            _explode_id_levels(_ID_COLUMNS).alias("ancestor_id", "ancestor_level"),
        )
        .where(isnotnull("ancestor_id"))
        .withColumnRenamed("unit_id", "osm_id")
    )
    return (
        ancestor_links.groupBy("osm_id", "ancestor_level", "ancestor_id")
        .agg(F.sum("count").alias("count"))
        .groupBy("osm_id", "ancestor_level")
        .agg(
            count("*").alias("n_ancestors"),
            F.sum("count").alias("n_claims"),
            F.min(struct(-col("count"), "ancestor_id"))["ancestor_id"].alias(
                "top_ancestor_id"
            ),
            F.max("count").alias("top_claims"),
        )
        .where(col("n_ancestors") > 1)
    )


def _level_of(id_column: str) -> Column:
    """Return the administrative level of the id in a delivery row's `id_column`."""
    return col("level") if id_column == "osm_id" else lit(_ANCESTOR_COLUMNS[id_column])


def _explode_id_levels(id_columns: Iterable[str]) -> Column:
    """Explode `id_columns` into one (id, level) row per column."""
    pairs = [
        struct(col(name).alias("id"), _level_of(name).alias("at"))
        for name in id_columns
    ]
    return inline(array(*pairs))


def _extract_ancestor_paths(
    delivery: DataFrame, id_columns: Iterable[str]
) -> DataFrame:
    """Return each `unit_id` in `id_columns` with `placement`, a struct of its row's coarser ids."""

    def keep_if_coarser(name: str, level: Column) -> Column:
        return when(level < col("unit_level"), col(name)).alias(name)

    ids = [keep_if_coarser(name, _level_of(name)) for name in _ID_COLUMNS]
    return (
        delivery.select(
            *_ID_COLUMNS,
            "level",
            _explode_id_levels(id_columns).alias("unit_id", "unit_level")
        )
        .where(isnotnull("unit_id"))
        .select(
            struct(*ids, keep_if_coarser("level", col("level"))).alias("placement"),
            "unit_id",
        )
    )


def _filter_conflict_candidates(paths: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Drop ids whose ancestor paths are all identical and have one ancestor per level.

    A path can have two at one level if it includes the row's own id. Hot keys are salted across
    many tasks, none of which sees all of their paths, so they are always kept.
    """
    window = Window.partitionBy("unit_id")
    if hot_keys:
        paths = hot_keys.scatter(paths, "salt")
        window = Window.partitionBy("unit_id", "salt")
    differs = F.min("placement").over(window) != F.max("placement").over(window)
    return paths.withColumn("differs", differs).where(
        col("differs") | isnotnull("placement.osm_id") | hot_keys.is_hot
    )


def find_duplicate_sibling_names(units: DataFrame) -> DataFrame:
    """Return names shared by multiple units under one parent, ignoring case and spacing."""
    return (
        units.select("osm_id", "par_osm_id", name_key("name").alias("name_key"))
        .where(isnotnull("par_osm_id") & (col("name_key") != ""))
        .groupBy("par_osm_id", "name_key")
        .agg(
            count("*").alias("n_units"),
            F.min("osm_id").alias("first_osm_id"),
            F.max("osm_id").alias("last_osm_id"),
        )
        .where(col("n_units") > 1)
    )
