"""DuckDB SQL fragments and CTEs used to build the jobs' `*_SQL` constants."""

OPEN_END_DATE = "DATE '9999-12-31'"
TODAY = "DATE '2024-06-15'"
LOADED_LEVELS_FILTER = "level IN (2, 3, 4, 5, 6, 8, 9)"
PARENT_EXPR = (
    "coalesce(admin_l10d, admin_l9d, admin_l8d, admin_l6d, admin_l5d, admin_l4d, admin_l3d, "
    "admin_l2d)"
)
DELIVERED_COLUMNS = (
    "osm_id",
    "name",
    *(f"admin_l{n}d" for n in (10, 9, 8, 6, 5, 4, 3, 2)),
)
HISTORY_SELECT_LIST = "osm_id, par_osm_id, name, level, valid_from, valid_to"
LAST_VERSION_FIRST = (
    "valid_from DESC, valid_to DESC, level DESC NULLS LAST, par_osm_id DESC NULLS LAST, "
    "name DESC NULLS LAST"
)


def tracked_columns_equal(left: str, right: str) -> str:
    """Build a null-safe equality predicate on name and parent for two table aliases."""
    return (
        f"({left}.name IS NOT DISTINCT FROM {right}.name"
        f" AND {left}.par_osm_id IS NOT DISTINCT FROM {right}.par_osm_id)"
    )


def name_key(name: str) -> str:
    """Build an expression that normalizes the case and spacing of a name."""
    return f"lower(regexp_replace(trim({name}, ' '), ' +', ' ', 'g'))"


def deduplicated_units_sql(
    source: str,
    partition_by: str = "osm_id",
    levels: str = LOADED_LEVELS_FILTER,
    then: str = "osm_id",
) -> str:
    """Build SQL that deduplicates `source` on `partition_by`; `then` is the final tiebreaker."""
    return f"""(
        SELECT * FROM (SELECT *, {PARENT_EXPR} AS par_osm_id FROM {source})
        WHERE {levels} AND osm_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {partition_by} ORDER BY level DESC, par_osm_id, name, {then}) = 1
    )"""


def merged_history_sql(
    history: str = "accepted",
    incoming: str = "units",
    run_date: str = TODAY,
    equal: str = tracked_columns_equal("h", "u"),
    closable: str = "true",
) -> str:
    """Build the SCD Type 2 merge of `incoming` units into accepted `history` rows on `run_date`."""
    return f"""(
        SELECT h.osm_id, h.par_osm_id, h.name, h.level, h.valid_from,
            CASE WHEN h.valid_to <> {OPEN_END_DATE} THEN h.valid_to
                 WHEN u.osm_id IS NULL THEN if({closable}, {run_date}, {OPEN_END_DATE})
                 WHEN {equal} THEN {OPEN_END_DATE}
                 ELSE {run_date} - 1 END AS valid_to
        FROM {history} h LEFT JOIN {incoming} u ON u.osm_id = h.osm_id
        UNION ALL
        SELECT osm_id, par_osm_id, name, level, {run_date}, {OPEN_END_DATE} FROM {incoming} u
        WHERE NOT EXISTS (
            FROM {history} h WHERE h.osm_id = u.osm_id AND h.valid_to = {OPEN_END_DATE} AND {equal})
    )"""


def rebuilt_history_sql(series: str) -> str:
    """Build SQL that reconstructs the history from scratch from the deliveries in `series`."""
    return f"""(
        WITH days AS (
            SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS n
            FROM (SELECT DISTINCT extract_date FROM {series})),
        seen AS (FROM {deduplicated_units_sql(series, "osm_id, extract_date")} JOIN days USING (extract_date)),
        runs AS (
            SELECT osm_id, par_osm_id, name, arg_min(level, n) AS level,
                min(extract_date) AS valid_from, max(n) AS last_n
            FROM (SELECT *, n - row_number() OVER (
                      PARTITION BY osm_id, par_osm_id, name ORDER BY n) AS run FROM seen)
            GROUP BY osm_id, par_osm_id, name, run)
        SELECT r.osm_id, r.par_osm_id, r.name, r.level, r.valid_from,
            coalesce(d.extract_date - (s.osm_id IS NOT NULL)::INT, {OPEN_END_DATE}) AS valid_to
        FROM runs r
        LEFT JOIN days d ON d.n = r.last_n + 1
        LEFT JOIN seen s ON s.osm_id = r.osm_id AND s.n = r.last_n + 1
    )"""


def runs(source: str, columns: str) -> str:
    """Build a gaps-and-islands query merging consecutive spans of `source` with equal `columns`."""
    return f"""(
        SELECT {columns}, min(n) AS first_n, max(n) AS last_n,
            min(first_day) AS valid_from, max(last_day) AS valid_to
        FROM (SELECT *, n - row_number() OVER (PARTITION BY {columns} ORDER BY n) AS run
              FROM {source})
        GROUP BY {columns}, run
    )"""


UNITS = f"units AS {deduplicated_units_sql('admin_extract')}"
VERDICTS = f"""
    verdicts AS (
        SELECT *, CASE WHEN osm_id IS NULL THEN 'null_id'
                       WHEN row_number() OVER preference = 1 THEN 'kept'
                       WHEN rank() OVER preference = 1 THEN 'repeat'
                       ELSE 'conflict' END AS verdict
        FROM (SELECT osm_id, {PARENT_EXPR} AS par_osm_id, name, level FROM admin_extract WHERE {LOADED_LEVELS_FILTER})
        WINDOW preference AS (PARTITION BY osm_id ORDER BY level DESC, par_osm_id, name))"""
DATED_UNITS = f"""
    dates AS (SELECT DISTINCT extract_date FROM extract_series),
    steps AS (SELECT *, lag(extract_date) OVER (ORDER BY extract_date) AS previous FROM dates),
    dated AS {deduplicated_units_sql("extract_series", "osm_id, extract_date", then="admin_l4d")}"""

ACCEPTED = f"""
    accepted AS (
        FROM admin_history
        WHERE osm_id IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL),
    open_rows AS (FROM accepted WHERE valid_to = {OPEN_END_DATE})"""

VERSIONS = """
    versions AS (
        SELECT DISTINCT * FROM admin_history WHERE osm_id IS NOT NULL AND valid_from <= valid_to)"""

# Split the timeline into spans at every version boundary; `states` holds each id's state per span.
STATES = f"""{VERSIONS},
    spans AS (
        SELECT row_number() OVER (ORDER BY cut) AS n, cut AS first_day,
            lead(cut) OVER (ORDER BY cut) - 1 AS last_day
        FROM (SELECT valid_from AS cut FROM versions UNION SELECT valid_to + 1 FROM versions)),
    states AS (
        FROM versions JOIN spans ON first_day BETWEEN valid_from AND valid_to
        QUALIFY row_number() OVER (PARTITION BY osm_id, n ORDER BY {LAST_VERSION_FIRST}) = 1)"""

# Requires WITH RECURSIVE. `ancestry` pairs each id with itself and all its ancestors per span.
ANCESTRY = f"""{STATES},
    ancestry AS (
        SELECT osm_id, n, first_day, last_day, osm_id AS ancestor_id, 0 AS distance,
            par_osm_id, [osm_id] AS ids
        FROM states
        UNION ALL
        SELECT a.osm_id, a.n, a.first_day, a.last_day, s.osm_id, a.distance + 1,
            s.par_osm_id, list_append(a.ids, s.osm_id)
        FROM ancestry a JOIN states s ON s.osm_id = a.par_osm_id AND s.n = a.n
        WHERE NOT list_contains(a.ids, s.osm_id))"""

# Requires `spans`. Deduplicated registrations with the number of the span containing their date.
FACTS = """
    facts AS (
        SELECT DISTINCT registration_id, osm_id, event_date, coalesce(persons, 0) AS persons, n
        FROM registrations LEFT JOIN spans ON event_date BETWEEN first_day AND last_day)"""

CHANGES = """
    changes AS (
        SELECT DISTINCT *, make_timestamp(epoch_us(changed_at))::DATE AS change_date
        FROM unit_changes
        WHERE osm_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete'))"""

PARSED_LINES = r"""
    parsed AS (
        SELECT file_name, string_split(header, ';') AS names, trim(line, ' ') = '' AS is_blank,
            [nullif(if(f LIKE '"%', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
             FOR f IN regexp_extract_all(line || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1)] AS fields
        FROM extract_files JOIN extract_lines USING (file_name))"""

_FIELDS = ", ".join(
    f"fields[list_position(names, '{column.upper()}')] AS {column}"
    for column in DELIVERED_COLUMNS
)
FILE_ROWS = f"""{PARSED_LINES},
    file_rows AS (
        SELECT level::INT AS level, {_FIELDS}
        FROM parsed JOIN range(11) levels(level) ON file_name = 'admin_lev' || level || '.txt'
        WHERE {LOADED_LEVELS_FILTER} AND NOT is_blank)"""

TEXT_ROWS = "text_rows AS (SELECT nullif(COLUMNS(*), '') FROM csv_history)"
