"""DuckDB SQL equivalents of the tabular queries, defined over the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from smeltwork.plans.tabular.records import FEATURES

NUMERIC_COLUMNS = "age, height, weight, total_money, avgbpm, y"
FIELDS = "age, height, weight, total_money, edu, sex, avgbpm, person_id, rec_date, y"
GOLD_COLUMNS = f"{NUMERIC_COLUMNS}, edu_msc, edu_ba, edu_phd, sex_m"
IS_COMPLETE = """(coalesce(NOT isnan(age + height + weight + total_money + avgbpm + y), false)
    AND edu || sex || person_id || rec_date IS NOT NULL)"""
IS_GOLD = f"({IS_COMPLETE} AND height BETWEEN 10 AND 90)"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'"
UNKNOWN_PERSON_ID = "'00000000-0000-0000-0000-000000000000'"


def encode_flags(sql_type: str) -> str:
    """Build SQL for the four category flags, cast to the given numeric type."""
    return f"""(edu = 'MSc')::{sql_type} AS edu_msc, (edu = 'Ba')::{sql_type} AS edu_ba,
        (edu = 'PhD')::{sql_type} AS edu_phd, (sex = 'M')::{sql_type} AS sex_m"""


def iso_date(expr: str) -> str:
    """Build SQL that parses a strict YYYY-MM-DD date, returning null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') THEN try_cast({expr} AS DATE) END"


def select_gold_rows(bronze: str) -> str:
    """Build a subquery that selects the gold rows with all source columns and the category flags."""
    return f"(SELECT *, {encode_flags('DOUBLE')} FROM {bronze} WHERE {IS_GOLD})"


def with_residuals(
    relation: str, group_by: str, features: Sequence[str] = FEATURES
) -> str:
    """Build a subquery that adds `residual` and `leverage` from a per-group least-squares fit using Gram-Schmidt."""
    window = f"OVER (PARTITION BY {group_by})"
    residual_cols = [f"rest_{name}" for name in features] + ["residual"]
    centered = ", ".join(
        f"{name} - avg({name}) {window} AS {alias}"
        for name, alias in zip([*features, "y"], residual_cols)
    )
    steps = [f"SELECT *, {centered}, 1 / count(*) {window} AS leverage FROM {relation}"]
    for j, name in enumerate(features):
        norm = f"sqrt(sum({residual_cols[j]} ** 2) {window})"
        unit_vector = f"CASE WHEN {norm} > 1e-9 * sqrt(sum({name} ** 2) {window}) THEN {residual_cols[j]} / {norm} ELSE 0 END"
        orthogonalized = ", ".join(
            f"{col} - unit * sum(unit * {col}) {window} AS {col}"
            for col in residual_cols[j + 1 :]
        )
        steps.append(
            f"""SELECT * EXCLUDE (unit, {residual_cols[j]}) REPLACE ({orthogonalized}, leverage + unit ** 2 AS leverage)
            FROM (SELECT *, {unit_vector} AS unit FROM step_{j})"""
        )
    ctes = ",\n".join(
        f"step_{j} AS MATERIALIZED ({step})" for j, step in enumerate(steps)
    )
    return f"(WITH {ctes} SELECT * FROM step_{len(features)})"


def group_fit_statistics(
    relation: str, group_by: str, features: Sequence[str] = FEATURES
) -> str:
    """Build a subquery for each group's `n`, `sse`, `mse`, design matrix `rank` and target `variance`."""
    return f"""(SELECT {group_by}, count(*) AS n, sum(residual ** 2) AS sse, round(sum(leverage))::INT AS rank,
        round_even(avg(residual ** 2) * 1e4, 0) / 1e4 AS mse, var_pop(y) AS variance
        FROM {with_residuals(relation, group_by, features)} GROUP BY {group_by})"""


def _statistics_query(bronze: str, datasets: str) -> str:
    return f"""
    SELECT t, coalesce(delivered, 0) AS n_bronze, coalesce(n, 0) AS n_silver, coalesce(n, 0) AS n_gold,
        round_even(1e4 * coalesce(n, 0) / delivered, 0) / 100 AS pct_silver, mse,
        CASE WHEN n > 9 THEN round_even(round(mse * 1e4) * n / (n - 9), 0) / 1e4 END AS var_estimate,
        t::DOUBLE AS true_variance
    FROM (SELECT DISTINCT t FROM {datasets})
    LEFT JOIN (SELECT t, count(*) AS delivered FROM {bronze} GROUP BY t) USING (t)
    LEFT JOIN {group_fit_statistics(select_gold_rows(bronze), "t")} USING (t)"""


def _fields(line: str) -> str:
    return f"""list_transform(regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)"""


def _text_field(header: str) -> str:
    return f"nullif(fields[list_position(header, '{header}')], '')"


def _numeric_field(header: str) -> str:
    return f"CASE WHEN regexp_full_match({_text_field(header)}, {NUMBER_PATTERN}) THEN {_text_field(header)}::DOUBLE END"


def parse_files_cte(source: str = "dataset_files") -> str:
    """Build a WITH clause that parses CSV files into the `files`, `accepted`, `lines` and `bronze` CTEs."""
    return rf"""
    WITH files AS (
        SELECT file_path, strlen(csv_text) AS size_bytes,
            try_cast(regexp_extract(file_path, '(?:^|/)dataset([0-9]{{1,9}})\.csv$', 1) AS INT) AS t,
            regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS all_lines,
            {_fields("all_lines[1]")} AS header,
            list_sort(header) = list_sort(
                ['Age', 'Height', 'Weight', 'TotalMoney', 'Edu', 'Sex', 'Avgbpm', 'Person_ID', 'date', 'Y']) AS is_usual
        FROM {source}),
    accepted AS (SELECT * FROM files WHERE t IS NOT NULL AND is_usual),
    lines AS (
        SELECT *, {_fields("line")} AS fields
        FROM (SELECT file_path, t, header, is_usual, unnest(all_lines) AS line,
                generate_subscripts(all_lines, 1)::INT AS line_no
            FROM files WHERE t IS NOT NULL)
        WHERE line_no > 1 AND line <> ''),
    bronze AS (
        SELECT file_path, t, {_numeric_field("Age")} AS age, {_numeric_field("Height")} AS height, {_numeric_field("Weight")} AS weight,
            {_numeric_field("TotalMoney")} AS total_money, {_text_field("Edu")} AS edu, {_text_field("Sex")} AS sex,
            {_numeric_field("Avgbpm")} AS avgbpm, {_text_field("Person_ID")} AS person_id, {_text_field("date")} AS rec_date,
            {_numeric_field("Y")} AS y
        FROM lines WHERE is_usual)
    """


def _nan_to_null(*columns: str) -> str:
    """Build SQL that replaces NaN with null in the given numeric columns."""
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


def _unpivot_numeric(relation: str) -> str:
    """Build a subquery that unpivots the numeric columns to (`t`, `column_name`, `value`), replacing NaN with null."""
    return f"""(SELECT t, column_name, {_nan_to_null("value")}
        FROM {relation} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({NUMERIC_COLUMNS})))"""


GOLD = select_gold_rows("person_records")

BRONZE_FROM_FILES = f"{parse_files_cte()} SELECT * FROM bronze"

SILVER_FROM_RECORDS = f"""
    SELECT record_id, t, age, height, weight, total_money, avgbpm, person_id, y, edu_msc, edu_ba, edu_phd,
        month(day)::INT AS rec_month, year(day)::INT AS rec_year, sex_m
    FROM (SELECT *, {encode_flags("INT")}, {iso_date("rec_date")} AS day FROM person_records WHERE {IS_GOLD})"""

GOLD_FROM_FILES = (
    f"{parse_files_cte()} SELECT t, {GOLD_COLUMNS} FROM {select_gold_rows('bronze')}"
)

GOLD_FROM_RECORDS = f"SELECT {GOLD_COLUMNS}, t FROM {GOLD}"

STATISTICS_FROM_RECORDS = _statistics_query("person_records", "person_records")

STATISTICS_FROM_FILES = parse_files_cte() + _statistics_query("bronze", "accepted")

_METADATA_COLUMNS = "dataset, file_path, ingestion_ts"

NUMBERED_TABLES = f"""{parse_files_cte()},
    layers(quality, names) AS (VALUES ('bronze', '{FIELDS}, {_METADATA_COLUMNS}'), ('gold', '{GOLD_COLUMNS}'),
        ('silver', '{GOLD_COLUMNS}, person_id, rec_month, rec_year, {_METADATA_COLUMNS}')),
    sizes AS (
        SELECT t, quality, count(*) AS n, avg(y) FILTER (NOT isnan(y)) AS mean_y
        FROM bronze, layers WHERE quality = 'bronze' OR {IS_GOLD} GROUP BY ALL)
    SELECT quality || '_' || t AS table_name, t, quality, coalesce(n, 0) AS n_rows, mean_y,
        list_sort(string_split(names, ', ')) AS column_names
    FROM (SELECT DISTINCT t, quality, names FROM accepted, layers) LEFT JOIN sizes USING (t, quality)"""

_FILES_AFTER_UPLOADS = """(
    SELECT file_path, csv_text FROM dataset_files ANTI JOIN dataset_uploads USING (file_path)
    UNION ALL
    SELECT file_path, csv_text FROM dataset_uploads
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""

STATISTICS_AFTER_UPLOADS = f"""{parse_files_cte(_FILES_AFTER_UPLOADS)}
    SELECT t, n_bronze, n_gold, mse FROM ({_statistics_query("bronze", "accepted")})"""

_SITE = "regexp_extract(file_path, '^(.*)/', 1)"

FILE_STATUSES = f"""{parse_files_cte()}
    SELECT file_path, t, size_bytes,
        CASE WHEN t IS NULL THEN 'ignored' WHEN size_bytes = 0 THEN 'empty'
            WHEN is_usual THEN 'ok' ELSE 'bad_header' END AS status,
        t IS NOT NULL AND count(*) OVER (PARTITION BY {_SITE}, t) > 1 AS clash
    FROM files"""

FILE_SCHEMAS = f"""{parse_files_cte()},
    names AS (
        SELECT file_path, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
        FROM files WHERE t IS NOT NULL AND size_bytes > 0),
    cells AS (SELECT file_path, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS value FROM lines),
    typed AS (
        SELECT file_path, column_no, count(*) AS n_values,
            CASE WHEN bool_and(is_whole AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(is_whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, {NUMBER_PATTERN})) THEN 'double'
                WHEN bool_and({iso_date("value")} IS NOT NULL) THEN 'date' END AS inferred_type
        FROM (SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS is_whole FROM cells WHERE value <> '')
        GROUP BY ALL)
    SELECT file_path, names.column_no, column_name, coalesce(inferred_type, 'string') AS inferred_type,
        coalesce(n_values, 0) AS n_values
    FROM names LEFT JOIN typed USING (file_path, column_no)"""

MALFORMED_LINES = f"""{parse_files_cte()}
    SELECT file_path, line_no,
        CASE WHEN fields = header THEN 'repeated_header'
            WHEN len(fields) < 10 THEN 'too_few_fields'
            WHEN len(fields) > 10 THEN 'too_many_fields'
            WHEN len(list_filter(fields, lambda field, i: header[i] NOT IN ('Edu', 'Sex', 'Person_ID', 'date')
                AND field <> '' AND NOT regexp_full_match(field, {NUMBER_PATTERN}))) > 0 THEN 'bad_number'
        END AS reason,
        line AS line_text
    FROM lines WHERE is_usual AND reason IS NOT NULL"""

SITE_FITS = f"""{parse_files_cte()},
    sited AS (SELECT *, {_SITE} AS site FROM bronze)
    SELECT site, n_files, coalesce(n_bronze, 0) AS n_bronze, coalesce(n, 0) AS n_gold, mse
    FROM (SELECT {_SITE} AS site, count(*) AS n_files FROM accepted GROUP BY ALL)
    LEFT JOIN (SELECT site, count(*) AS n_bronze FROM sited GROUP BY site) USING (site)
    LEFT JOIN {group_fit_statistics(select_gold_rows("sited"), "site")} USING (site)"""

EXPORTED_RECORDS = f"""
    SELECT t, {_nan_to_null("age", "height", "weight", "total_money")}, nullif(edu, '') AS edu, nullif(sex, '') AS sex,
        {_nan_to_null("avgbpm")}, nullif(person_id, '') AS person_id, nullif(rec_date, '') AS rec_date, {_nan_to_null("y")}
    FROM person_records"""

_SCALED = ", ".join(
    f"coalesce(({f} - avg({f}) OVER w) / nullif(stddev_pop({f}) OVER w, 0), 0)"
    for f in FEATURES
)

STANDARDIZED_VECTORS = f"""
    SELECT record_id, t, y, [{", ".join(FEATURES)}] AS features, [{_SCALED}] AS scaled
    FROM {GOLD} WINDOW w AS (PARTITION BY t)"""

IMPUTED_GOLD = f"""
    WITH usable AS (
        SELECT record_id, t, height, y, edu, sex, {_nan_to_null("age", "weight", "total_money", "avgbpm")}
        FROM person_records WHERE height BETWEEN 10 AND 90 AND NOT isnan(y) AND edu || sex IS NOT NULL),
    filled AS (
        SELECT record_id, t, coalesce(age, median(age) OVER w) AS age, height,
            coalesce(weight, median(weight) OVER w) AS weight,
            coalesce(total_money, median(total_money) OVER w) AS total_money,
            coalesce(avgbpm, median(avgbpm) OVER w) AS avgbpm, y, {encode_flags("DOUBLE")},
            list_count([age, weight, total_money, avgbpm]) AS n_given
        FROM usable WINDOW w AS (PARTITION BY t))
    SELECT * EXCLUDE (n_given), (list_count([age, weight, total_money, avgbpm]) - n_given)::INT AS n_filled
    FROM filled"""

ROW_LOSS = """
    SELECT t, outcome, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY t) AS pct
    FROM (SELECT t, CASE
            WHEN coalesce(isnan(y), true) THEN 'missing_target'
            WHEN coalesce(isnan(age + height + weight + total_money + avgbpm), true) THEN 'missing_number'
            WHEN edu || sex || person_id || rec_date IS NULL THEN 'missing_text'
            WHEN height < 10 THEN 'too_short' WHEN height > 90 THEN 'too_tall' ELSE 'kept' END AS outcome
        FROM person_records)
    GROUP BY t, outcome"""


def _field_error_query(field: str, missing_value: str, checks: str) -> str:
    return f"""SELECT record_id, '{field}' AS field_name, t,
        CASE WHEN nullif({field}::VARCHAR, '{missing_value}') IS NULL THEN 'missing' {checks} END AS reason FROM dated"""


FIELD_ERRORS = f"""
    WITH dated AS (
        SELECT *, {iso_date("rec_date")} - DATE '2023-01-01' - 30 * (t::BIGINT - 1) AS day_no,
            day_no BETWEEN 0 AND 29 AS in_period,
            regexp_replace(person_id, '[0-9a-fA-F]', '0', 'g') = {UNKNOWN_PERSON_ID}
                AND person_id <> {UNKNOWN_PERSON_ID} AS is_uuid
        FROM person_records)
    SELECT * FROM (
        {_field_error_query("age", "nan", "WHEN age NOT BETWEEN 18 AND 69 THEN 'out_of_range'")} UNION ALL
        {_field_error_query("height", "nan", "WHEN height NOT BETWEEN 50 AND 209 THEN 'out_of_range'")} UNION ALL
        {_field_error_query("weight", "nan", "WHEN weight NOT BETWEEN 40 AND 129 THEN 'out_of_range'")} UNION ALL
        {_field_error_query("avgbpm", "nan", "WHEN avgbpm NOT BETWEEN 50 AND 109 THEN 'out_of_range'")} UNION ALL
        {_field_error_query("total_money", "nan", "WHEN total_money < 0 OR total_money >= 100000 THEN 'out_of_range'")} UNION ALL
        {_field_error_query("y", "nan", "")} UNION ALL
        {_field_error_query("edu", "", "WHEN edu NOT IN ('MSc', 'Ba', 'PhD') THEN 'unknown_level'")} UNION ALL
        {_field_error_query("sex", "", "WHEN sex NOT IN ('M', 'F') THEN 'unknown_level'")} UNION ALL
        {_field_error_query("person_id", "", "WHEN NOT is_uuid THEN 'bad_id'")} UNION ALL
        {_field_error_query("rec_date", "", "WHEN day_no IS NULL THEN 'bad_date' WHEN NOT in_period THEN 'outside_period'")})
    WHERE reason IS NOT NULL"""

COLUMN_PROFILES = f"""
    WITH cells AS (
        SELECT *, 'bronze' AS layer, 1 AS cell FROM {_unpivot_numeric("person_records")}
        UNION ALL SELECT *, 'gold', 1 FROM {_unpivot_numeric(GOLD)}
        UNION ALL SELECT DISTINCT t, column_name, NULL, 'gold', NULL FROM {_unpivot_numeric("person_records")})
    SELECT t, layer, column_name, count(value) AS n_values, count(cell) - count(value) AS n_missing,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
    FROM cells GROUP BY ALL"""

QUARTILE_FENCES = f"""
    WITH cells AS (SELECT * FROM {_unpivot_numeric("person_records")} WHERE value IS NOT NULL),
    quartiles AS (
        SELECT t, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM cells GROUP BY ALL)
    SELECT t, column_name, count(*) AS n_values, q1, q3, count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS n_low,
        count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS n_high
    FROM cells JOIN quartiles USING (t, column_name) GROUP BY t, column_name, q1, q3"""

COHORT_ROLLUP = f"""
    WITH cohorts AS (
        SELECT person_id, y, total_money,
            if({iso_date("rec_date")} IS NULL, ['unknown', 'all'], [rec_date[:7], rec_date[:4], 'all']) AS periods,
            [if(edu IN ('MSc', 'Ba', 'PhD'), edu, 'other'), 'all'] AS edus,
            [if(sex = 'M', 'M', 'not_M'), 'all'] AS sexes
        FROM {GOLD})
    SELECT period_label, edu_group, sex_group, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons,
        avg(y) AS mean_y, avg(total_money) AS mean_money
    FROM (SELECT *, unnest(periods) AS period_label
        FROM (SELECT *, unnest(edus) AS edu_group FROM (SELECT *, unnest(sexes) AS sex_group FROM cohorts)))
    GROUP BY ALL"""

DISTRIBUTION_DRIFT = f"""
    WITH cells AS (SELECT *, 1 / count(*) OVER (PARTITION BY t, column_name) AS share FROM {_unpivot_numeric(GOLD)}),
    pairs AS (SELECT t, lag(t) OVER (ORDER BY t) AS prev_t FROM (SELECT DISTINCT t FROM cells) QUALIFY prev_t NOT NULL),
    signed AS (
        SELECT pairs.t, prev_t, column_name, value, if(cells.t = pairs.t, share, -share) AS share
        FROM pairs JOIN cells ON cells.t IN (pairs.t, prev_t))
    SELECT t, column_name, prev_t, sum(value * share) AS mean_shift, max(abs(gap)) AS max_gap
    FROM (SELECT *, sum(share) OVER (PARTITION BY t, column_name ORDER BY value) AS gap FROM signed)
    GROUP BY ALL"""

LATEST_PER_PERSON = f"""
    SELECT t, person_id, record_id, {NUMERIC_COLUMNS}, {encode_flags("INT")}
    FROM person_records WHERE person_id <> {UNKNOWN_PERSON_ID}
    QUALIFY row_number() OVER (PARTITION BY t, person_id ORDER BY arrived_at DESC, record_id DESC) = 1 AND {IS_GOLD}"""
