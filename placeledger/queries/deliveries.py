"""Queries for ingesting deliveries and running data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from placeledger.operators import delivery_checks, units
from placeledger.operators.similar_names import find_similar_siblings
from placeledger.plans.workspace import Workspace
from placeledger.queries import sql
from placeledger.queries.inputs import (
    RUN_DATE,
    stage_and_read_delivery_files,
    read_pending_deliveries,
    read_current_delivery,
    read_delivered_rows,
    read_delivered_units,
)
from placeledger.sources.tables import read_table


def scan_level_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the level files into one DataFrame, handling differences in column order."""
    return stage_and_read_delivery_files(Workspace.fresh(spark), data_dir)


SCAN_LEVEL_EXTRACT_SQL = f"WITH {sql.FILE_ROWS} FROM file_rows"


def extract_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, short, long and null-id lines per file, and list its missing columns."""
    files_df = read_table(spark, data_dir, "extract_files")
    return delivery_checks.check_file_quality(
        files_df, read_table(spark, data_dir, "extract_lines")
    )


EXTRACT_FILE_QUALITY_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT file_name, count(is_blank) AS n_lines, count(*) FILTER (is_blank) AS n_blank,
        count(*) FILTER (NOT is_blank AND len(fields) < len(names)) AS n_short,
        count(*) FILTER (NOT is_blank AND len(fields) > len(names)) AS n_long,
        count(*) FILTER (NOT is_blank AND fields[list_position(names, 'OSM_ID')] IS NULL)
            AS n_null_id,
        coalesce(array_to_string(
            [upper(c) FOR c IN {list(sql.DELIVERED_COLUMNS)}
             IF NOT list_contains(string_split(header, ';'), upper(c))], ','), '')
            AS missing_columns
    FROM extract_files LEFT JOIN parsed USING (file_name)
    GROUP BY file_name, header
"""


def union_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded levels and derive each row's parent, without validating keys."""
    return read_delivered_rows(spark, data_dir)


UNION_LEVELS_SQL = f"""
    SELECT osm_id, {sql.PARENT_EXPR} AS par_osm_id, name, level FROM admin_extract WHERE {sql.LOADED_LEVELS_FILTER}
"""


def parent_from_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's parent using both the default and strict (coarser levels only) rules."""
    return units.explain_parents(read_current_delivery(spark, data_dir))


PARENT_FROM_HIERARCHY_SQL = f"""
    SELECT osm_id, name, level, candidates[1][1] AS par_osm_id, candidates[1][2] AS par_level,
        [c[1] FOR c IN candidates IF c[2] < level][1] AS strict_par_osm_id
    FROM (SELECT *, [c FOR c IN [(admin_l10d, 10), (admin_l9d, 9), (admin_l8d, 8), (admin_l6d, 6),
                                 (admin_l5d, 5), (admin_l4d, 4), (admin_l3d, 3), (admin_l2d, 2)]
                     IF c[1] IS NOT NULL] AS candidates
          FROM admin_extract WHERE {sql.LOADED_LEVELS_FILTER})
"""


def dedupe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery by id, preferring the finest level."""
    return read_delivered_units(spark, data_dir)


DEDUPE_KEYS_SQL = f"WITH {sql.UNITS} SELECT osm_id, par_osm_id, name, level FROM units"


def extract_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate keys, write one row per id to the current table and quarantine the rest."""
    checked_df = units.check_keys(read_delivered_rows(spark, data_dir))
    stored = Workspace.fresh(spark).journal.file_delivery(checked_df, RUN_DATE)
    return stored.current.unionByName(stored.quarantine)


EXTRACT_KEY_CHECK_SQL = f"WITH {sql.VERDICTS} FROM verdicts"


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string columns per delivery and level to detect missing or padded values."""
    deliveries_df = read_pending_deliveries(spark, data_dir)
    return delivery_checks.profile_columns(deliveries_df, by=["extract_date", "level"])


EXTRACT_PROFILE_SQL = """
    SELECT extract_date, level, column_name, count(*) AS n_rows,
        count(*) FILTER (value IS NULL) AS n_null, count(DISTINCT value) AS n_distinct,
        count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_padded,
        max(length(value))::INT AS max_length
    FROM extract_series UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (extract_date, level, received_at))))
    GROUP BY ALL
"""


def approx_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct id, name and parent counts per delivery as a cheap sanity check."""
    return delivery_checks.estimate_delivery_counts(
        read_pending_deliveries(spark, data_dir)
    )


EXACT_DELIVERY_COUNTS_SQL = f"""
    WITH loaded AS (FROM extract_series WHERE {sql.LOADED_LEVELS_FILTER})
    SELECT extract_date, count(*) AS n_rows, count(DISTINCT osm_id) AS ids,
        count(DISTINCT name) AS names, count(DISTINCT {sql.PARENT_EXPR}) AS parents,
        (SELECT count(DISTINCT osm_id) FROM loaded e WHERE e.extract_date <= d.extract_date)
            AS ids_so_far
    FROM loaded d GROUP BY extract_date
"""


def parent_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose parent is missing, unknown, the unit itself or not at a coarser level."""
    return delivery_checks.find_invalid_parent_links(
        read_delivered_units(spark, data_dir)
    )


PARENT_LINK_CHECK_SQL = f"""
    WITH {sql.UNITS}
    SELECT u.osm_id, u.level, u.par_osm_id, p.level AS par_level,
        CASE WHEN u.par_osm_id IS NULL THEN if(u.level = 2, NULL, 'no_parent')
             WHEN u.par_osm_id = u.osm_id THEN 'self'
             WHEN p.osm_id IS NULL THEN 'unknown_parent'
             WHEN p.level >= u.level THEN 'not_coarser' END AS problem
    FROM units u LEFT JOIN units p ON p.osm_id = u.par_osm_id
    WHERE problem IS NOT NULL
"""


def ancestor_column_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in the delivery that have conflicting ancestors at the same level."""
    return delivery_checks.find_ancestor_conflicts(
        read_current_delivery(spark, data_dir)
    )


ANCESTOR_COLUMN_CONFLICTS_SQL = """
    WITH mentions AS MATERIALIZED (
        SELECT line, unnest([level, 2, 3, 4, 5, 6, 7, 8, 9, 10]) AS level,
            unnest([osm_id, admin_l2d, admin_l3d, admin_l4d, admin_l5d, admin_l6d, admin_l7d,
                    admin_l8d, admin_l9d, admin_l10d]) AS id
        FROM (SELECT *, row_number() OVER () AS line FROM admin_extract)),
    claims AS (
        SELECT u.id AS osm_id, a.level AS ancestor_level, a.id AS ancestor_id, count(*) AS n
        FROM mentions u JOIN mentions a ON a.line = u.line AND a.level < u.level
        WHERE u.id IS NOT NULL AND a.id IS NOT NULL GROUP BY ALL)
    SELECT osm_id, ancestor_level, count(*) AS n_ancestors, sum(n)::BIGINT AS n_claims,
        first(ancestor_id ORDER BY n DESC, ancestor_id) AS top_ancestor_id, max(n) AS top_claims
    FROM claims GROUP BY ALL HAVING count(*) > 1
"""


def sibling_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: units with the same parent and normalized name."""
    return delivery_checks.find_duplicate_sibling_names(
        read_delivered_units(spark, data_dir)
    )


SIBLING_NAME_CLASHES_SQL = f"""
    WITH {sql.UNITS}
    SELECT par_osm_id, {sql.name_key("name")} AS name_key, count(*) AS n_units,
        min(osm_id) AS first_osm_id, max(osm_id) AS last_osm_id
    FROM units WHERE par_osm_id IS NOT NULL AND name_key <> ''
    GROUP BY ALL HAVING count(*) > 1
"""


def approx_similar_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names under the same parent to find likely misspelled duplicates."""
    return find_similar_siblings(read_delivered_rows(spark, data_dir))


APPROX_SIMILAR_SIBLINGS_SQL = f"""
    WITH names AS (SELECT par_osm_id, {sql.name_key("name")} AS key FROM ({UNION_LEVELS_SQL})),
    grams AS (
        SELECT *, count(*) OVER (PARTITION BY par_osm_id, key) AS size
        FROM (SELECT DISTINCT par_osm_id, key, substring(key, i, 3) AS gram
              FROM names, unnest(range(1, length(key) - 1)) positions(i)))
    SELECT par_osm_id, a.key AS key_a, b.key AS key_b,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM grams a JOIN grams b USING (par_osm_id, gram) WHERE a.key < b.key
    GROUP BY par_osm_id, a.key, b.key, a.size, b.size HAVING similarity >= 0.8
"""
