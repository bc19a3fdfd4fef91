"""Shared pieces of the DuckDB reference queries (views named after the tables)."""

# The Java floating-point literal grammar as an RE2 pattern (matched whole).
JAVA_DOUBLE_RE2 = (
    r"[+-]?(?:NaN|Infinity|(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
)

# Parse amount_files lines into id, amount and error (as the record parser does).
AMOUNT_FILE_RECORDS_CTE = r"""
file_sides AS (
  SELECT path, line_no, modified_at, line, strpos(line, ',') AS comma_at,
         regexp_replace(substr(line, 1, strpos(line, ',') - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_text,
         regexp_replace(substr(line, strpos(line, ',') + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lit
  FROM amount_files
), file_values AS (
  SELECT *, regexp_full_match(lit, '""" + JAVA_DOUBLE_RE2 + r"""') AS well_formed,
         CASE WHEN regexp_matches(lit, '^[+-]?0[xX]') THEN
           (CASE WHEN lit LIKE '-%' THEN -1.0 ELSE 1.0 END)
           * ((CASE WHEN regexp_extract(lit, '0[xX]([0-9a-fA-F]*)', 1) = '' THEN 0.0
                    ELSE ('0x' || regexp_extract(lit, '0[xX]([0-9a-fA-F]*)', 1))::UBIGINT::DOUBLE END)
              + (CASE WHEN regexp_extract(lit, '\.([0-9a-fA-F]*)', 1) = '' THEN 0.0
                      ELSE ('0x' || regexp_extract(lit, '\.([0-9a-fA-F]*)', 1))::UBIGINT::DOUBLE
                           / pow(16, length(regexp_extract(lit, '\.([0-9a-fA-F]*)', 1))) END))
           * pow(2.0, regexp_extract(lit, '[pP]([+-]?[0-9]+)', 1)::INTEGER)
         ELSE TRY_CAST(regexp_replace(lit, '[fFdD]$', '') AS DOUBLE) END AS val
  FROM file_sides
), file_records AS (
  SELECT path, line_no, modified_at,
         CASE WHEN comma_at = 0 THEN 'no_comma'
              WHEN NOT well_formed OR val IS NULL THEN 'bad_amount'
              WHEN isnan(val) OR isinf(val) THEN 'non_finite' END AS error,
         CASE WHEN comma_at > 0 AND well_formed AND NOT isnan(val) AND NOT isinf(val) THEN id_text END AS id,
         CASE WHEN comma_at > 0 AND well_formed AND NOT isnan(val) AND NOT isinf(val) THEN val END AS amount
  FROM file_values
), valid_file_records AS (
  SELECT * FROM file_records WHERE error IS NULL
)"""
