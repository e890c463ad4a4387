"""DuckDB SQL stating what queries return, used as independent reference results in tests.

Each constant is written against the landed tables registered as views under
their own names, with ``as_of`` fixed at 2024-07-01 00:00:00. The typing
fragments restate the staging rules in DuckDB's own functions.
"""

AS_OF = "TIMESTAMP '2024-07-01 00:00:00'"
UUID_RE = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def _uuid(c: str) -> str:
    return f"CASE WHEN regexp_full_match(lower(trim({c})), '{UUID_RE}') THEN lower(trim({c})) END"


def _utc(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}Z?') "
            f"THEN TRY_CAST(replace(regexp_replace({c}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END")


def _epoch_ms(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]{{1,18}}') "
            f"THEN epoch_ms(TRY_CAST(trim({c}) AS BIGINT)) END")


def _code(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,18}}(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract(trim({c}), '^([0-9]{{1,18}})', 1) AS BIGINT) END")


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?Z?)?') "
            f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END")


def _cond_ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?Z?)?') "
            f"THEN TRY_CAST(replace(regexp_replace({c}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END")


def _encounter_flags() -> str:
    return f"""CASE
      WHEN enc_start_dt IS NULL THEN 'start_missing'
      WHEN enc_end_dt IS NULL THEN 'stop_missing'
      WHEN enc_start_dt > enc_end_dt THEN 'start_after_stop'
      WHEN enc_start_dt > {AS_OF} THEN 'future_start'
      WHEN enc_end_dt > {AS_OF} THEN 'future_stop'
      WHEN epoch_us(enc_end_dt) - epoch_us(enc_start_dt) > 5 * 86400000000 THEN 'stay_too_long'
      WHEN encntr_id IS NULL THEN 'id_missing' END"""


STAGE_ENCOUNTERS = f"""
SELECT DISTINCT *, CAST(CASE WHEN dq_reason IS NULL THEN 0 ELSE 1 END AS INTEGER) AS dq_ind FROM (
  SELECT *, {_encounter_flags()} AS dq_reason FROM (
    SELECT {_uuid('id')} AS encntr_id, {_uuid('patient')} AS patient_id,
           {_utc('start')} AS enc_start_dt, {_utc('stop')} AS enc_end_dt,
           {_code('reasoncode')} AS reason_snomed_cd, reasondescription AS reason_desc
    FROM encounters WHERE encounterclass = 'emergency'))
"""

STAGE_LEGACY_ENCOUNTERS = f"""
SELECT DISTINCT *, CAST(CASE WHEN dq_reason IS NULL THEN 0 ELSE 1 END AS INTEGER) AS dq_ind FROM (
  SELECT *, {_encounter_flags()} AS dq_reason FROM (
    SELECT {_uuid('id')} AS encntr_id, {_uuid('patient')} AS patient_id,
           {_epoch_ms('start')} AS enc_start_dt, {_epoch_ms('stop')} AS enc_end_dt,
           {_code('reasoncode')} AS reason_snomed_cd, reasondescription AS reason_desc, source_system
    FROM encounters_schema_change_batch WHERE encounter_type = 'emergency'))
"""

STAGE_CONDITIONS = f"""
SELECT DISTINCT *, CAST(CASE WHEN dq_reason IS NULL THEN 0 ELSE 1 END AS INTEGER) AS dq_ind FROM (
  SELECT *, CASE
      WHEN con_start_dt IS NULL THEN 'start_missing'
      WHEN con_end_dt IS NOT NULL AND con_start_dt >= con_end_dt THEN 'start_not_before_stop'
      WHEN con_start_dt > {AS_OF} THEN 'future_start'
      WHEN con_snomed_cd IS NULL OR con_desc IS NULL THEN 'code_missing'
      WHEN encntr_id IS NULL THEN 'encounter_missing' END AS dq_reason
  FROM (
    SELECT {_uuid('encounter')} AS encntr_id, {_uuid('patient')} AS patient_id,
           {_cond_ts('start')} AS con_start_dt, {_cond_ts('stop')} AS con_end_dt,
           {_code('code')} AS con_snomed_cd, description AS con_desc
    FROM conditions))
"""

STAGE_PATIENTS = f"""
SELECT patient_id, birthdate, deathdate, ssn, first_name, last_name, address, city, state, county,
       CAST(CASE WHEN dq_reason IS NULL THEN 0 ELSE 1 END AS INTEGER) AS dq_ind, dq_reason
FROM (
  SELECT *, CASE
      WHEN ssn IS NOT NULL AND NOT regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'invalid_ssn'
      WHEN birthdate > deathdate THEN 'birth_after_death'
      WHEN length(raw_birth) > 10 AND address = '999 Duplicate Street' THEN 'migration_duplicate' END AS dq_reason
  FROM (
    SELECT {_uuid('id')} AS patient_id, {_date('birthdate')} AS birthdate, {_date('deathdate')} AS deathdate,
           substr(ssn, 1, 50) AS ssn, substr(first, 1, 100) AS first_name, substr(last, 1, 100) AS last_name,
           address, city, state, county, birthdate AS raw_birth
    FROM patients))
"""

CLEAN_ENCOUNTERS = f"""
SELECT DISTINCT encntr_id, patient_id, enc_start_dt, enc_end_dt, reason_snomed_cd
FROM ({STAGE_ENCOUNTERS}) WHERE dq_ind = 0
"""

LEGACY_ONLY_ENCOUNTERS = f"""
SELECT DISTINCT l.encntr_id, l.patient_id, l.enc_start_dt, l.enc_end_dt, l.reason_snomed_cd
FROM ({STAGE_LEGACY_ENCOUNTERS}) l
WHERE l.dq_ind = 0 AND NOT EXISTS (SELECT 1 FROM ({CLEAN_ENCOUNTERS}) c WHERE c.encntr_id = l.encntr_id)
"""

ENCOUNTER_FACT = f"""
SELECT encntr_id, patient_id, enc_start_dt, enc_end_dt,
       (epoch_us(enc_end_dt) - epoch_us(enc_start_dt)) / 60000000.0 AS los_minute, {AS_OF} AS last_db_run
FROM (SELECT encntr_id, patient_id, enc_start_dt, enc_end_dt FROM ({CLEAN_ENCOUNTERS})
      UNION SELECT encntr_id, patient_id, enc_start_dt, enc_end_dt FROM ({LEGACY_ONLY_ENCOUNTERS}))
"""

PRESENTING_CONDITIONS = f"""
SELECT DISTINCT c.encntr_id, c.con_snomed_cd
FROM ({STAGE_CONDITIONS}) c
JOIN (SELECT encntr_id, enc_start_dt FROM ({CLEAN_ENCOUNTERS})
      UNION ALL SELECT encntr_id, enc_start_dt FROM ({LEGACY_ONLY_ENCOUNTERS})) e
  ON c.encntr_id = e.encntr_id AND e.enc_start_dt >= c.con_start_dt
"""

ENCOUNTER_CONDITION_BRIDGE = f"""
SELECT DISTINCT encntr_id, con_snomed_cd, {AS_OF} AS last_db_run FROM (
  SELECT encntr_id, con_snomed_cd FROM ({PRESENTING_CONDITIONS})
  UNION ALL SELECT encntr_id, reason_snomed_cd FROM ({CLEAN_ENCOUNTERS})
  UNION ALL SELECT encntr_id, reason_snomed_cd FROM ({LEGACY_ONLY_ENCOUNTERS}))
WHERE con_snomed_cd IS NOT NULL
"""

CODE_VOCABULARY = f"""
SELECT con_snomed_cd AS code, con_desc AS description FROM ({STAGE_CONDITIONS})
UNION SELECT reason_snomed_cd, reason_desc FROM ({STAGE_ENCOUNTERS})
UNION SELECT reason_snomed_cd, reason_desc FROM ({STAGE_LEGACY_ENCOUNTERS})
"""

CONDITION_DIMENSION = f"""
SELECT code AS sctid, description, {AS_OF} AS last_db_run FROM (
  SELECT code, description, row_number() OVER (PARTITION BY code
      ORDER BY description IS NULL, length(description), description) AS rn
  FROM ({CODE_VOCABULARY}) WHERE code IS NOT NULL) WHERE rn = 1
"""

PATIENT_DIMENSION = f"""
SELECT patient_id, first_name, last_name, birthdate, ssn, address, city, state, county, {AS_OF} AS last_db_run
FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY
      coalesce(address = '999 Duplicate Street', false), dq_ind,
      first_name NULLS LAST, last_name NULLS LAST, birthdate NULLS LAST, ssn NULLS LAST,
      address NULLS LAST, city NULLS LAST, state NULLS LAST, county NULLS LAST) AS rn
  FROM (SELECT patient_id, regexp_replace(first_name, '[0-9]+', '', 'g') AS first_name,
               regexp_replace(last_name, '[0-9]+', '', 'g') AS last_name,
               birthdate, ssn, address, city, state, county, dq_ind FROM ({STAGE_PATIENTS})))
WHERE rn = 1
"""

LABELLED_ENCOUNTERS = f"""
SELECT f.encntr_id, f.patient_id, f.enc_start_dt, f.enc_end_dt, f.los_minute, b.con_snomed_cd AS code, d.description
FROM ({ENCOUNTER_FACT}) f
LEFT JOIN ({ENCOUNTER_CONDITION_BRIDGE}) b ON f.encntr_id = b.encntr_id
LEFT JOIN ({CONDITION_DIMENSION}) d ON b.con_snomed_cd = d.sctid
"""

AVG_LOS_BY_CONDITION = f"""
SELECT coalesce(description, 'Not Specified') AS presenting_condition,
       CAST(count(encntr_id) AS BIGINT) AS encounter_count,
       CAST(CASE WHEN sum(us) % (count(*) * 60000000) = 0 THEN sum(us) // (count(*) * 60000000)
                 ELSE sum(us) // (count(*) * 60000000) + 1 END AS BIGINT) AS average_los
FROM (SELECT *, CAST(epoch_us(enc_end_dt) - epoch_us(enc_start_dt) AS HUGEINT) AS us FROM ({LABELLED_ENCOUNTERS}))
GROUP BY 1
"""

FREQUENT_ATTENDERS = f"""
SELECT c.patient_id, p.first_name, p.last_name, p.birthdate, p.ssn, p.address, p.city, p.state, p.county,
       CAST(c.n AS BIGINT) AS encounter_count
FROM (SELECT patient_id, count(*) AS n FROM ({ENCOUNTER_FACT})
      WHERE encntr_id IS NOT NULL AND enc_start_dt >= {AS_OF} - INTERVAL 12 MONTH
      GROUP BY patient_id HAVING count(*) >= 3) c
LEFT JOIN ({PATIENT_DIMENSION}) p ON c.patient_id = p.patient_id
"""

ROLLING_ATTENDERS = f"""
WITH v AS (SELECT encntr_id, patient_id, CAST(enc_start_dt AS DATE) AS visit_date,
                  row_number() OVER () AS rid FROM ({ENCOUNTER_FACT})
           WHERE patient_id IS NOT NULL AND enc_start_dt IS NOT NULL)
SELECT a.encntr_id, a.patient_id, a.visit_date, CAST(count(*) AS BIGINT) AS visits_12m, count(*) >= 3 AS frequent
FROM v a JOIN v b ON a.patient_id = b.patient_id
  AND b.visit_date <= a.visit_date AND b.visit_date >= CAST(a.visit_date - INTERVAL 12 MONTH AS DATE)
GROUP BY a.encntr_id, a.patient_id, a.visit_date, a.rid
"""

INVERTED_INTERVAL_RATE = f"""
WITH t AS (SELECT {_utc('start')} AS s, {_utc('stop')} AS e, encounterclass = 'emergency' AS ed FROM encounters)
SELECT 'all' AS cohort, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s > e) AS BIGINT) AS inverted,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE s > e) / count(*) END AS inverted_pct FROM t
UNION ALL
SELECT 'emergency', CAST(count(*) FILTER (WHERE ed) AS BIGINT), CAST(count(*) FILTER (WHERE ed AND s > e) AS BIGINT),
       CASE WHEN count(*) FILTER (WHERE ed) > 0
            THEN 100.0 * count(*) FILTER (WHERE ed AND s > e) / count(*) FILTER (WHERE ed) END FROM t
"""

LONG_STAY_RATE = f"""
WITH t AS (SELECT epoch_us({_utc('stop')}) - epoch_us({_utc('start')}) > 5 * 86400000000 AS long FROM encounters)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE long) AS BIGINT) AS long_stays,
       100.0 * count(*) FILTER (WHERE long) / count(*) AS long_stay_pct FROM t
"""

MISSING_RATE = """
WITH t AS (SELECT reasoncode IS NULL OR reasondescription IS NULL AS m, encounterclass = 'emergency' AS ed
           FROM encounters)
SELECT 'all' AS cohort, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE m) AS BIGINT) AS missing,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE m) / count(*) END AS missing_rate FROM t
UNION ALL
SELECT 'emergency', CAST(count(*) FILTER (WHERE ed) AS BIGINT), CAST(count(*) FILTER (WHERE ed AND m) AS BIGINT),
       CASE WHEN count(*) FILTER (WHERE ed) > 0
            THEN count(*) FILTER (WHERE ed AND m) / count(*) FILTER (WHERE ed) END FROM t
"""

KEY_PROFILE = """
SELECT table_name, 'id' AS key_column, total_rows, distinct_keys, null_keys, distinct_rows,
       distinct_keys + null_keys = total_rows AND null_keys = 0 AS key_unique FROM (
  SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS total_rows,
         (SELECT count(DISTINCT id) FROM patients) AS distinct_keys,
         (SELECT count(*) FROM patients WHERE id IS NULL) AS null_keys,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS distinct_rows
  UNION ALL
  SELECT 'encounters', (SELECT count(*) FROM encounters), (SELECT count(DISTINCT id) FROM encounters),
         (SELECT count(*) FROM encounters WHERE id IS NULL), (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters))
  UNION ALL
  SELECT 'encounters_schema_change_batch', (SELECT count(*) FROM encounters_schema_change_batch),
         (SELECT count(DISTINCT id) FROM encounters_schema_change_batch),
         (SELECT count(*) FROM encounters_schema_change_batch WHERE id IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters_schema_change_batch)))
"""

FEED_OVERLAP = """
WITH b AS (SELECT DISTINCT id FROM encounters_schema_change_batch WHERE id IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS batch_ids,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM encounters WHERE id IS NOT NULL)) AS BIGINT) AS shared_ids,
       CAST(count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM encounters WHERE id IS NOT NULL)) AS BIGINT)
         AS new_ids
FROM b
"""

LIFE_DATE_PROFILE = f"""
WITH d AS (SELECT DISTINCT * FROM patients),
t AS (SELECT CASE WHEN regexp_full_match(substr(birthdate, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN TRY_CAST(substr(birthdate, 1, 10) AS DATE) END AS b,
             CASE WHEN regexp_full_match(substr(deathdate, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN TRY_CAST(substr(deathdate, 1, 10) AS DATE) END AS de FROM d)
SELECT CAST(count(*) FILTER (WHERE b > de) AS BIGINT) AS birth_after_death,
       CAST(count(*) FILTER (WHERE b > {AS_OF}) AS BIGINT) AS future_births,
       CAST(count(*) FILTER (WHERE de > {AS_OF}) AS BIGINT) AS future_deaths FROM t
"""

SSN_FORMAT_PROFILE = """
SELECT ssn, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM patients)
WHERE ssn IS NOT NULL AND NOT regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}')
GROUP BY ssn
"""

CHECK_COSTS_NOT_NEGATIVE = """
SELECT column_name, id, value FROM (
  SELECT 'base_encounter_cost' AS column_name, id, TRY_CAST(trim(base_encounter_cost) AS DECIMAL(38,6)) AS value
  FROM encounters
  UNION ALL SELECT 'total_claim_cost', id, TRY_CAST(trim(total_claim_cost) AS DECIMAL(38,6)) FROM encounters
  UNION ALL SELECT 'payer_coverage', id, TRY_CAST(trim(payer_coverage) AS DECIMAL(38,6)) FROM encounters)
WHERE value < 0
"""

LATEST_LOAD_VERSION = """
SELECT table_name, max(load_time) AS load_time, max(etag) FILTER (WHERE is_latest) AS etag,
       CAST(count(*) AS BIGINT) AS loads
FROM (SELECT *, load_time = max(load_time) OVER (PARTITION BY table_name) AS is_latest FROM raw_load_meta)
GROUP BY table_name
"""

SOURCE_FRESHNESS_CHECK = f"""
WITH s(table_name) AS (VALUES ('patients'), ('encounters'), ('encounters_schema_change_batch'), ('conditions'),
                              ('medications'), ('observations'), ('clinical_notes')),
l AS (SELECT table_name, max(load_time) AS last_load_time FROM raw_load_meta GROUP BY table_name)
SELECT s.table_name, l.last_load_time,
       (epoch_us({AS_OF}) - epoch_us(l.last_load_time)) / 3600000000.0 AS age_hours
FROM s LEFT JOIN l ON s.table_name = l.table_name
WHERE l.last_load_time IS NULL OR (epoch_us({AS_OF}) - epoch_us(l.last_load_time)) / 3600000000.0 > 24
"""

CHECK_FACT_UNIQUE = f"""
SELECT encntr_id, CAST(count(*) AS BIGINT) AS occurrences FROM ({ENCOUNTER_FACT})
WHERE encntr_id IS NOT NULL GROUP BY encntr_id HAVING count(*) > 1
"""

CHECK_NOT_FUTURE = f"""
SELECT 'con_start_dt' AS column_name, encntr_id, con_start_dt AS value_dt FROM ({STAGE_CONDITIONS})
WHERE con_start_dt > {AS_OF}
UNION ALL
SELECT 'con_end_dt', encntr_id, con_end_dt FROM ({STAGE_CONDITIONS}) WHERE con_end_dt > {AS_OF}
"""

TIMESTAMP_OFFSETS = f"""
SELECT m.id, m.s AS main_start, b.s AS batch_start, m.e AS main_stop, b.e AS batch_stop,
       (epoch_us(b.s) - epoch_us(m.s)) / 1000000.0 AS start_offset_s,
       (epoch_us(b.e) - epoch_us(m.e)) / 1000000.0 AS stop_offset_s
FROM (SELECT id, {_utc('start')} AS s, {_utc('stop')} AS e FROM encounters
      WHERE encounterclass = 'emergency' AND id IS NOT NULL) m
JOIN (SELECT id, {_epoch_ms('start')} AS s, {_epoch_ms('stop')} AS e FROM encounters_schema_change_batch
      WHERE encounter_type = 'emergency' AND id IS NOT NULL) b ON m.id = b.id
"""

SHARED_RECORDS = """
SELECT * FROM encounters_schema_change_batch b
WHERE encounter_type = 'emergency'
  AND id IN (SELECT id FROM encounters WHERE encounterclass = 'emergency' AND id IS NOT NULL)
"""

NEW_RECORDS = """
SELECT * FROM encounters_schema_change_batch b
WHERE encounter_type = 'emergency'
  AND NOT EXISTS (SELECT 1 FROM encounters m WHERE m.encounterclass = 'emergency' AND m.id = b.id)
"""

CONFLICTING_DUPLICATES = """
WITH d AS (SELECT DISTINCT * FROM patients WHERE id IS NOT NULL)
SELECT d.*, CAST(c.n AS BIGINT) AS copies FROM d
JOIN (SELECT id, count(*) AS n FROM d GROUP BY id HAVING count(*) > 1) c ON d.id = c.id
"""

MISSINGNESS_BY_GROUP = """
SELECT encounterclass AS group_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE reasoncode IS NULL OR reasondescription IS NULL) AS BIGINT) AS missing,
       count(*) FILTER (WHERE reasoncode IS NULL OR reasondescription IS NULL) / count(*) AS missing_rate
FROM encounters GROUP BY encounterclass
"""

QUARANTINE_ENCOUNTERS = f"""
SELECT 'main' AS feed, encntr_id, patient_id, enc_start_dt, enc_end_dt, reason_snomed_cd, reason_desc, dq_reason,
       CAST(NULL AS VARCHAR) AS source_system FROM ({STAGE_ENCOUNTERS}) WHERE dq_ind = 1
UNION ALL
SELECT 'legacy', encntr_id, patient_id, enc_start_dt, enc_end_dt, reason_snomed_cd, reason_desc, dq_reason,
       source_system FROM ({STAGE_LEGACY_ENCOUNTERS}) WHERE dq_ind = 1
"""

TRAILING_YEAR_ENCOUNTERS = f"""
SELECT * FROM ({ENCOUNTER_FACT}) WHERE enc_start_dt >= {AS_OF} - INTERVAL 12 MONTH
"""

LOS_BY_CONDITION_AND_YEAR = f"""
SELECT coalesce(description, 'Not Specified') AS presenting_condition, CAST(year(enc_start_dt) AS INTEGER) AS year,
       CAST(count(encntr_id) AS BIGINT) AS encounter_count,
       CAST(CASE WHEN sum(us) % (count(*) * 60000000) = 0 THEN sum(us) // (count(*) * 60000000)
                 ELSE sum(us) // (count(*) * 60000000) + 1 END AS BIGINT) AS average_los
FROM (SELECT *, CAST(epoch_us(enc_end_dt) - epoch_us(enc_start_dt) AS HUGEINT) AS us FROM ({LABELLED_ENCOUNTERS}))
GROUP BY 1, 2
"""

# Each ED visit of an identified patient with the first arrival in the 72 hours after its end.
RETURN_VISITS = f"""
WITH v AS (SELECT DISTINCT encntr_id, patient_id, enc_start_dt, enc_end_dt FROM ({ENCOUNTER_FACT})
           WHERE patient_id IS NOT NULL AND enc_start_dt IS NOT NULL AND enc_end_dt IS NOT NULL
             AND patient_id NOT IN (SELECT patient_id FROM ({STAGE_PATIENTS}) WHERE first_name = 'Unknown' AND last_name = 'Patient'
                                  AND patient_id IS NOT NULL))
SELECT v.encntr_id, v.patient_id, v.enc_start_dt, v.enc_end_dt, r.next_return, r.next_return IS NOT NULL AS returned
FROM v LEFT JOIN (
  SELECT a.encntr_id, a.patient_id, a.enc_start_dt, a.enc_end_dt, min(b.enc_start_dt) AS next_return
  FROM v a JOIN v b ON a.patient_id = b.patient_id AND b.enc_start_dt > a.enc_end_dt
                   AND b.enc_start_dt <= a.enc_end_dt + INTERVAL 72 HOUR
  GROUP BY 1, 2, 3, 4) r
  ON v.encntr_id = r.encntr_id AND v.patient_id = r.patient_id AND v.enc_start_dt = r.enc_start_dt
 AND v.enc_end_dt = r.enc_end_dt
"""

# Encounters per presenting condition, those followed by a 72-hour return, and the rate.
RETURN_RATE_BY_CONDITION = f"""
SELECT coalesce(l.description, 'Not Specified') AS presenting_condition,
       CAST(count(l.encntr_id) AS BIGINT) AS encounter_count,
       CAST(count(*) FILTER (WHERE r.returned) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE r.returned) AS DOUBLE) / CAST(count(l.encntr_id) AS DOUBLE) AS return_rate
FROM ({LABELLED_ENCOUNTERS}) l
LEFT JOIN ({RETURN_VISITS}) r
  ON l.encntr_id = r.encntr_id AND l.patient_id = r.patient_id AND l.enc_start_dt = r.enc_start_dt
 AND l.enc_end_dt = r.enc_end_dt
WHERE l.patient_id IS NOT NULL AND l.patient_id NOT IN (SELECT patient_id FROM ({STAGE_PATIENTS}) WHERE first_name = 'Unknown' AND last_name = 'Patient'
                                  AND patient_id IS NOT NULL)
GROUP BY 1
"""

# ED visits present in each clock hour they touch, with arrivals and departures in that hour.
HOURLY_CENSUS = f"""
SELECT hour, CAST(count(*) AS BIGINT) AS visits_present,
       CAST(count(*) FILTER (WHERE hour = arrive) AS BIGINT) AS arrivals,
       CAST(count(*) FILTER (WHERE hour = depart) AS BIGINT) AS departures
FROM (SELECT arrive, depart, unnest(generate_series(arrive, depart, INTERVAL 1 HOUR)) AS hour
      FROM (SELECT date_trunc('hour', enc_start_dt) AS arrive, date_trunc('hour', enc_end_dt) AS depart
            FROM ({ENCOUNTER_FACT})
            WHERE enc_start_dt IS NOT NULL AND enc_end_dt IS NOT NULL AND enc_start_dt <= enc_end_dt))
GROUP BY 1
"""

STANDARDIZE_DESCRIPTIONS = f"""
SELECT l.code, coalesce(k.preferred_term, d.description, 'Not Specified') AS label,
       CASE WHEN k.preferred_term IS NOT NULL THEN 'dictionary' WHEN d.description IS NOT NULL THEN 'observed'
            ELSE 'none' END AS source,
       l.encounter_count, l.average_los
FROM (SELECT code, CAST(count(encntr_id) AS BIGINT) AS encounter_count,
             CAST(CASE WHEN sum(us) % (count(*) * 60000000) = 0 THEN sum(us) // (count(*) * 60000000)
                       ELSE sum(us) // (count(*) * 60000000) + 1 END AS BIGINT) AS average_los
      FROM (SELECT *, CAST(epoch_us(enc_end_dt) - epoch_us(enc_start_dt) AS HUGEINT) AS us
            FROM ({LABELLED_ENCOUNTERS})) GROUP BY code) l
LEFT JOIN code_dictionary k ON l.code = k.code
LEFT JOIN ({CONDITION_DIMENSION}) d ON l.code = d.sctid
"""

ATTENDER_CONDITIONS = f"""
SELECT coalesce(description, 'Not Specified') AS presenting_condition,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS attenders, CAST(count(DISTINCT encntr_id) AS BIGINT) AS visits
FROM ({LABELLED_ENCOUNTERS}) l
WHERE enc_start_dt >= {AS_OF} - INTERVAL 12 MONTH
  AND EXISTS (SELECT 1 FROM ({FREQUENT_ATTENDERS}) a WHERE a.patient_id IS NOT DISTINCT FROM l.patient_id)
GROUP BY 1
"""

AUDIT_SNAPSHOT = f"""
SELECT 'stg_conditions' AS model, max(con_start_dt) AS max_dt_tm, CAST(count(*) AS BIGINT) AS row_count
FROM ({STAGE_CONDITIONS}) WHERE dq_ind = 0
UNION ALL
SELECT 'stg_encounters_ed', max(enc_start_dt), CAST(count(*) AS BIGINT) FROM ({STAGE_ENCOUNTERS}) WHERE dq_ind = 0
UNION ALL
SELECT 'stg_encounters_ed_schema_change', max(enc_start_dt), CAST(count(*) AS BIGINT) FROM ({STAGE_LEGACY_ENCOUNTERS})
"""

CHECK_SSN_REGEX = f"""
SELECT patient_id, ssn FROM ({STAGE_PATIENTS})
WHERE ssn IS NOT NULL AND NOT regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}')
"""

CODE_CARDINALITY = """
WITH pairs AS (
  SELECT 'all' AS cohort, 'type' AS pair_kind, code AS c, description AS d FROM encounters
  UNION ALL SELECT 'all', 'reason', reasoncode, reasondescription FROM encounters
  UNION ALL SELECT 'emergency', 'type', code, description FROM encounters WHERE encounterclass = 'emergency'
  UNION ALL SELECT 'emergency', 'reason', reasoncode, reasondescription FROM encounters
            WHERE encounterclass = 'emergency')
SELECT cohort, pair_kind, CAST(count(DISTINCT c) AS BIGINT) AS distinct_codes,
       CAST(count(DISTINCT d) AS BIGINT) AS distinct_descriptions,
       CAST(count(DISTINCT (c, d)) AS BIGINT) AS distinct_pairs,
       count(DISTINCT c) = count(DISTINCT d) AND count(DISTINCT c) = count(DISTINCT (c, d)) AS one_to_one
FROM pairs WHERE c IS NOT NULL AND d IS NOT NULL GROUP BY cohort, pair_kind
"""

DESCRIPTIONS_PER_CODE = """
SELECT code, CAST(count(DISTINCT description) AS BIGINT) AS description_count,
       list_sort(list(DISTINCT description)) AS descriptions
FROM encounters WHERE code IS NOT NULL AND description IS NOT NULL GROUP BY code
"""

QUARANTINE_SUMMARY = f"""
WITH s AS (
  SELECT 'stg_patients' AS table_name, dq_reason FROM ({STAGE_PATIENTS})
  UNION ALL SELECT 'stg_encounters_ed', dq_reason FROM ({STAGE_ENCOUNTERS})
  UNION ALL SELECT 'stg_encounters_ed_schema_change', dq_reason FROM ({STAGE_LEGACY_ENCOUNTERS})
  UNION ALL SELECT 'stg_conditions', dq_reason FROM ({STAGE_CONDITIONS}))
SELECT table_name, dq_reason, CAST(count(*) AS BIGINT) AS flagged_rows,
       count(*) / (SELECT count(*) FROM s t WHERE t.table_name = s.table_name) AS share
FROM s WHERE dq_reason IS NOT NULL GROUP BY table_name, dq_reason
"""

NAMESPACE_IDS = """
SELECT 'main' AS system, 'main:' || lower(id) AS encntr_id, 'main:' || lower(patient) AS patient_id,
       start, stop, encounterclass AS class
FROM encounters WHERE encounterclass = 'emergency'
UNION ALL
SELECT coalesce(source_system, 'legacy'), coalesce(source_system, 'legacy') || ':' || lower(id),
       coalesce(source_system, 'legacy') || ':' || lower(patient), start, stop, encounter_type
FROM encounters_schema_change_batch WHERE encounter_type = 'emergency'
"""

SPLIT_ADDRESS = """
SELECT id, birthplace,
       nullif(trim(string_split_regex(birthplace, '  +')[1]), '') AS birth_town,
       nullif(trim(string_split_regex(birthplace, '  +')[2]), '') AS birth_state,
       nullif(trim(string_split_regex(birthplace, '  +')[3]), '') AS birth_country
FROM patients
"""

LINK_RECORDS = f"""
WITH k AS (SELECT DISTINCT patient_id, regexp_replace(first_name, '[0-9]+', '', 'g') AS f,
                  regexp_replace(last_name, '[0-9]+', '', 'g') AS l, birthdate AS b, ssn AS s
           FROM ({STAGE_PATIENTS})
           WHERE patient_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
             AND birthdate IS NOT NULL AND ssn IS NOT NULL),
ids AS (SELECT DISTINCT patient_id FROM ({STAGE_PATIENTS}) WHERE patient_id IS NOT NULL)
SELECT ids.patient_id, least(ids.patient_id, coalesce(min(o.patient_id), ids.patient_id)) AS master_id
FROM ids LEFT JOIN k ON ids.patient_id = k.patient_id
LEFT JOIN k o ON k.f = o.f AND k.l = o.l AND k.b = o.b AND k.s = o.s
GROUP BY ids.patient_id
"""

FLAGGED_PATIENTS = f"SELECT * FROM ({STAGE_PATIENTS}) WHERE dq_ind = 1"

FLAGGED_CONDITIONS = f"SELECT * FROM ({STAGE_CONDITIONS}) WHERE dq_ind = 1"

CHECK_FACT_NOT_NULL = f"""
SELECT 'encntr_id' AS column_name, encntr_id, patient_id, enc_start_dt, enc_end_dt FROM ({ENCOUNTER_FACT})
WHERE encntr_id IS NULL
UNION ALL SELECT 'patient_id', encntr_id, patient_id, enc_start_dt, enc_end_dt FROM ({ENCOUNTER_FACT})
WHERE patient_id IS NULL
UNION ALL SELECT 'enc_start_dt', encntr_id, patient_id, enc_start_dt, enc_end_dt FROM ({ENCOUNTER_FACT})
WHERE enc_start_dt IS NULL
"""

CHECK_START_BEFORE_END = f"""
SELECT 'clean_encounters' AS model, encntr_id, enc_start_dt, enc_end_dt FROM ({CLEAN_ENCOUNTERS})
WHERE enc_end_dt IS NOT NULL AND enc_start_dt > enc_end_dt
UNION ALL SELECT 'legacy_only_encounters', encntr_id, enc_start_dt, enc_end_dt FROM ({LEGACY_ONLY_ENCOUNTERS})
WHERE enc_end_dt IS NOT NULL AND enc_start_dt > enc_end_dt
UNION ALL SELECT 'encounter_fact', encntr_id, enc_start_dt, enc_end_dt FROM ({ENCOUNTER_FACT})
WHERE enc_end_dt IS NOT NULL AND enc_start_dt > enc_end_dt
"""

CHECK_DISTINCT_COUNTS_EQUAL = f"""
SELECT * FROM (SELECT CAST(count(DISTINCT sctid) AS BIGINT) AS distinct_codes,
                      CAST(count(DISTINCT description) AS BIGINT) AS distinct_descriptions
               FROM ({CONDITION_DIMENSION}))
WHERE distinct_codes <> distinct_descriptions
"""

CHECK_ACTIVITY_ADVANCED = f"""
SELECT c.model, c.max_dt_tm AS current_max_dt_tm, p.previous_max_dt_tm
FROM ({AUDIT_SNAPSHOT}) c
JOIN (SELECT model, max(max_dt_tm) AS previous_max_dt_tm FROM meta_audit GROUP BY model) p ON c.model = p.model
WHERE c.model IN ('stg_conditions', 'stg_encounters_ed') AND c.max_dt_tm IS NOT NULL
  AND p.previous_max_dt_tm IS NOT NULL AND c.max_dt_tm <= p.previous_max_dt_tm
"""

CHECK_SOURCES_NOT_EMPTY = """
SELECT * FROM (
  SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM patients
  UNION ALL SELECT 'encounters', count(*) FROM encounters
  UNION ALL SELECT 'encounters_schema_change_batch', count(*) FROM encounters_schema_change_batch
  UNION ALL SELECT 'conditions', count(*) FROM conditions
  UNION ALL SELECT 'medications', count(*) FROM medications
  UNION ALL SELECT 'observations', count(*) FROM observations
  UNION ALL SELECT 'clinical_notes', count(*) FROM clinical_notes)
WHERE row_count = 0
"""

ENCOUNTER_QUALITY_ASSESSMENT = f"""
WITH t AS (SELECT {_utc('start')} AS s, {_utc('stop')} AS e, encounterclass = 'emergency' AS ed,
                  reasoncode IS NULL OR reasondescription IS NULL AS miss FROM encounters)
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE ed) AS BIGINT) AS ed_rows,
       100.0 * count(*) FILTER (WHERE s > e) / count(*) AS inverted_pct,
       CASE WHEN count(*) FILTER (WHERE ed) > 0
            THEN 100.0 * count(*) FILTER (WHERE ed AND s > e) / count(*) FILTER (WHERE ed) END AS ed_inverted_pct,
       CAST(count(*) FILTER (WHERE epoch_us(e) - epoch_us(s) > 5 * 86400000000) AS BIGINT) AS long_stay_rows,
       100.0 * count(*) FILTER (WHERE epoch_us(e) - epoch_us(s) > 5 * 86400000000) / count(*) AS long_stay_pct,
       CAST(count(*) FILTER (WHERE miss) AS BIGINT) AS missing_reason_rows,
       count(*) FILTER (WHERE miss) / count(*) AS missing_reason_rate,
       CAST(count(*) FILTER (WHERE ed AND miss) AS BIGINT) AS ed_missing_reason_rows,
       CASE WHEN count(*) FILTER (WHERE ed) > 0
            THEN count(*) FILTER (WHERE ed AND miss) / count(*) FILTER (WHERE ed) END AS ed_missing_reason_rate
FROM t
"""

PATIENT_QUALITY_ASSESSMENT = f"""
WITH d AS (SELECT DISTINCT * FROM patients),
t AS (SELECT id, ssn,
             CASE WHEN regexp_full_match(substr(birthdate, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN TRY_CAST(substr(birthdate, 1, 10) AS DATE) END AS b,
             CASE WHEN regexp_full_match(substr(deathdate, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN TRY_CAST(substr(deathdate, 1, 10) AS DATE) END AS de FROM d)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM patients) AS total_rows,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM patients) AS distinct_ids,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT id FROM d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
         AS conflicting_ids,
       CAST(count(*) FILTER (WHERE b > de) AS BIGINT) AS birth_after_death,
       CAST(count(*) FILTER (WHERE b > {AS_OF}) AS BIGINT) AS future_births,
       CAST(count(*) FILTER (WHERE de > {AS_OF}) AS BIGINT) AS future_deaths,
       CAST(count(*) FILTER (WHERE ssn IS NOT NULL AND NOT regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}'))
            AS BIGINT) AS invalid_ssn
FROM t
"""

TOP_AMBIGUOUS_CODES = f"""
SELECT code, description_count, CAST(row_number() OVER (ORDER BY description_count DESC, code) AS INTEGER) AS rank
FROM ({DESCRIPTIONS_PER_CODE}) ORDER BY description_count DESC, code LIMIT 5
"""

DQ_EXAMPLE_ROWS = f"""
WITH d AS (SELECT DISTINCT id, {_utc('start')} AS s, {_utc('stop')} AS e FROM (SELECT DISTINCT * FROM encounters)),
p AS (SELECT 'start_after_stop' AS problem, id, s, e FROM d WHERE s > e
      UNION ALL SELECT 'long_stay', id, s, e FROM d WHERE epoch_us(e) - epoch_us(s) > 5 * 86400000000)
SELECT problem, CAST(rank AS INTEGER) AS rank, id, s AS start, e AS stop FROM (
  SELECT *, row_number() OVER (PARTITION BY problem ORDER BY id NULLS LAST, s NULLS LAST, e NULLS LAST) AS rank
  FROM p) WHERE rank <= 5
"""

COMPARE_FEEDS = f"""
SELECT m.id, {_utc('m.start')} AS main_start, {_epoch_ms('b.start')} AS batch_start,
       {_utc('m.stop')} AS main_stop, {_epoch_ms('b.stop')} AS batch_stop,
       m.encounterclass AS main_class, b.encounter_type AS batch_class,
       m.organization AS main_organization, b.organization AS batch_organization,
       m.provider AS main_provider, b.provider AS batch_provider,
       m.base_encounter_cost AS main_base_encounter_cost, b.base_encounter_cost AS batch_base_encounter_cost,
       m.total_claim_cost AS main_total_claim_cost, b.total_claim_cost AS batch_total_claim_cost,
       m.payer_coverage AS main_payer_coverage, b.payer_coverage AS batch_payer_coverage,
       m.code AS main_code, b.code AS batch_code, m.description AS main_description,
       b.description AS batch_description, m.reasoncode AS main_reasoncode, b.reasoncode AS batch_reasoncode,
       m.reasondescription AS main_reasondescription, b.reasondescription AS batch_reasondescription,
       b.source_system AS batch_source_system
FROM encounters m JOIN encounters_schema_change_batch b ON m.id = b.id
"""

MASTER_PATIENT_CLUSTERS = f"""
WITH RECURSIVE k AS (
  SELECT DISTINCT patient_id, regexp_replace(first_name, '[0-9]+', '', 'g') || '|' ||
         regexp_replace(last_name, '[0-9]+', '', 'g') || '|' || CAST(birthdate AS VARCHAR) || '|' || ssn AS key
  FROM ({STAGE_PATIENTS})
  WHERE patient_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND birthdate IS NOT NULL AND ssn IS NOT NULL),
e AS (SELECT DISTINCT a.patient_id AS x, b.patient_id AS y FROM k a JOIN k b ON a.key = b.key),
ids AS (SELECT DISTINCT patient_id FROM ({STAGE_PATIENTS}) WHERE patient_id IS NOT NULL),
r(x, y) AS (SELECT patient_id, patient_id FROM ids UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
c AS (SELECT x AS patient_id, min(y) AS cluster_id FROM r GROUP BY x)
SELECT patient_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM c
"""

MONTHLY_FREQUENT_ATTENDERS = f"""
WITH f AS (SELECT patient_id, date_trunc('month', CAST(enc_start_dt AS DATE)) AS vm FROM ({ENCOUNTER_FACT})
           WHERE encntr_id IS NOT NULL AND enc_start_dt IS NOT NULL),
months AS (SELECT DISTINCT CAST(vm + INTERVAL (k) MONTH AS DATE) AS m FROM f, range(0, 12) t(k)),
c AS (SELECT months.m, f.patient_id, count(*) AS n FROM months JOIN f
        ON f.vm <= months.m AND f.vm > CAST(months.m - INTERVAL 12 MONTH AS DATE)
      GROUP BY months.m, f.patient_id)
SELECT last_day(m) AS month_end, patient_id, CAST(n AS BIGINT) AS visits_12m FROM c
WHERE n >= 3 AND last_day(m) <= DATE '2024-07-01'
"""

STAGE_MEDICATIONS = f"""
SELECT DISTINCT *, CAST(CASE WHEN dq_reason IS NULL THEN 0 ELSE 1 END AS INTEGER) AS dq_ind FROM (
  SELECT *, CASE
      WHEN med_start_dt IS NULL THEN 'start_missing'
      WHEN med_start_dt > med_end_dt THEN 'start_after_stop'
      WHEN med_start_dt > {AS_OF} THEN 'future_start'
      WHEN med_cd IS NULL OR med_desc IS NULL THEN 'code_missing'
      WHEN encntr_id IS NULL THEN 'encounter_missing' END AS dq_reason
  FROM (
    SELECT {_uuid('encounter')} AS encntr_id, {_uuid('patient')} AS patient_id, {_utc('start')} AS med_start_dt,
           {_utc('stop')} AS med_end_dt, {_code('code')} AS med_cd, description AS med_desc,
           TRY_CAST(CASE WHEN regexp_full_match(trim(dispenses), '-?[0-9]+') THEN trim(dispenses) END AS BIGINT) AS dispenses,
           {_code('reasoncode')} AS reason_snomed_cd
    FROM medications))
"""

CHECK_CONDITION_LINKS_NOT_NULL = f"""
WITH links AS (
  SELECT 'int_conditions_from_encounters_ed' AS model, encntr_id, con_snomed_cd FROM ({PRESENTING_CONDITIONS})
  UNION ALL
  SELECT 'fct_encounter_condition_relation', encntr_id, con_snomed_cd FROM ({ENCOUNTER_CONDITION_BRIDGE}))
SELECT model, 'encntr_id' AS column_name, encntr_id, con_snomed_cd FROM links WHERE encntr_id IS NULL
UNION ALL SELECT model, 'con_snomed_cd', encntr_id, con_snomed_cd FROM links WHERE con_snomed_cd IS NULL
"""

HOURLY_CENSUS_BY_CONDITION = f"""
WITH stays AS (
  SELECT encntr_id, coalesce(description, 'Not Specified') AS presenting_condition,
         date_trunc('hour', enc_start_dt) AS a, date_trunc('hour', enc_end_dt) AS d FROM ({LABELLED_ENCOUNTERS})),
hours AS (SELECT *, unnest(generate_series(a, d, INTERVAL 1 HOUR)) AS hour_start FROM stays)
SELECT h.*, o.all_present FROM (
  SELECT hour_start, presenting_condition, count(DISTINCT encntr_id) AS present,
         count(DISTINCT CASE WHEN hour_start = a THEN encntr_id END) AS arrivals,
         count(DISTINCT CASE WHEN hour_start = d THEN encntr_id END) AS departures
  FROM hours GROUP BY ALL) h
JOIN (SELECT hour_start, count(DISTINCT encntr_id) AS all_present FROM hours GROUP BY ALL) o USING (hour_start)
"""

ENCOUNTER_MASTER_INDEX = f"""
WITH main AS (SELECT * FROM ({STAGE_ENCOUNTERS}) WHERE dq_ind = 0),
legacy AS (SELECT *, date_trunc('second', enc_start_dt) AS s, date_trunc('second', enc_end_dt) AS e
           FROM ({STAGE_LEGACY_ENCOUNTERS}) WHERE dq_ind = 0),
pairs AS (
  SELECT l.encntr_id, m.encntr_id AS main_id FROM legacy l JOIN main m ON l.patient_id = m.patient_id
   AND ((l.s = m.enc_start_dt AND l.e = m.enc_end_dt)
     OR (l.s = m.enc_start_dt - INTERVAL 1 HOUR AND l.e = m.enc_end_dt - INTERVAL 1 HOUR)))
SELECT l.encntr_id, count(DISTINCT main_id) AS matches,
       CASE WHEN bool_or(main_id = l.encntr_id) THEN l.encntr_id ELSE coalesce(min(main_id), l.encntr_id) END AS master_id,
       CASE WHEN bool_or(main_id = l.encntr_id) THEN 'confirmed'
            WHEN l.encntr_id IN (SELECT encntr_id FROM main) THEN 'conflict'
            WHEN count(main_id) > 0 THEN 'remapped' ELSE 'new' END AS status
FROM (SELECT DISTINCT encntr_id FROM legacy) l LEFT JOIN pairs USING (encntr_id) GROUP BY l.encntr_id
"""


def _references() -> str:
    feeds, events = ["encounters", "encounters_schema_change_batch"], ["conditions", "medications", "observations"]
    tested = [(t, "patient") for t in feeds + events] + [(t, "encounter") for t in events]
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_uuid(c)} AS id FROM {t}" for t, c in tested)


ORPHAN_REFERENCES = f"""
WITH known AS (
  SELECT 'patient' AS column_name, {_uuid('id')} AS id FROM patients
  UNION SELECT 'encounter', {_uuid('id')} FROM encounters
  UNION SELECT 'encounter', {_uuid('id')} FROM encounters_schema_change_batch)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (r.id IS NULL) AS missing,
       count(*) FILTER (r.id IS NOT NULL AND k.id IS NULL) AS orphans,
       count(DISTINCT r.id) FILTER (k.id IS NULL) AS orphan_ids
FROM ({_references()}) r LEFT JOIN known k USING (column_name, id) GROUP BY ALL
"""


def _daily(table: str, source: str, column: str) -> str:
    day = f"CAST(coalesce({_utc(column)}, TRY_CAST(CASE WHEN length({column}) = 10 THEN {column} END AS DATE)) AS DATE)"
    return f"SELECT '{table}' AS table_name, {day} AS day FROM (SELECT DISTINCT * FROM {source})"


DAILY_ACTIVITY_CHECK = f"""
WITH days AS (
  SELECT table_name, day, count(*) AS n FROM (
    {_daily('encounters', "(SELECT * FROM encounters WHERE encounterclass = 'emergency')", 'start')}
    UNION ALL {_daily('conditions', 'conditions', 'start')} UNION ALL {_daily('medications', 'medications', 'start')}
    UNION ALL {_daily('observations', 'observations', 'date')}) WHERE day < DATE '2024-07-01' GROUP BY ALL),
calendar AS (
  SELECT table_name, CAST(unnest(generate_series(min(day), DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS activity_date
  FROM days GROUP BY table_name)
SELECT c.table_name, c.activity_date, coalesce(d.n, 0) AS record_count,
       date_diff('day', max(d.day) OVER (PARTITION BY c.table_name ORDER BY c.activity_date), c.activity_date) AS silent_days
FROM calendar c LEFT JOIN days d ON c.table_name = d.table_name AND c.activity_date = d.day
"""

MAP_MASTER_IDS = f"""
SELECT f.encntr_id, f.patient_id, coalesce(l.master_id, f.patient_id) AS master_patient_id, f.enc_start_dt, f.enc_end_dt,
       f.los_minute, f.last_db_run
FROM ({ENCOUNTER_FACT}) f LEFT JOIN ({LINK_RECORDS}) l USING (patient_id)
"""

IDENTIFIED = f"""patient_id IS NOT NULL AND patient_id NOT IN (
  SELECT patient_id FROM ({PATIENT_DIMENSION})
  WHERE first_name = 'Unknown' AND last_name = 'Patient' AND patient_id IS NOT NULL)"""

MEDICATIONS_AT_ARRIVAL = f"""
SELECT f.encntr_id, f.patient_id, f.enc_start_dt, count(DISTINCT m.med_cd) AS drug_count,
       coalesce(list_sort(list(DISTINCT m.med_cd) FILTER (m.med_cd IS NOT NULL)), []) AS drugs
FROM (SELECT DISTINCT encntr_id, patient_id, enc_start_dt FROM ({ENCOUNTER_FACT}) WHERE {IDENTIFIED}) f
LEFT JOIN ({STAGE_MEDICATIONS}) m ON m.patient_id = f.patient_id AND m.med_start_dt < f.enc_start_dt
 AND (m.med_end_dt IS NULL OR m.med_end_dt > f.enc_start_dt)
GROUP BY ALL
"""

_INPATIENT = (STAGE_ENCOUNTERS.replace("encounterclass = 'emergency'", "encounterclass = 'inpatient'")
              .replace("> 5 * 86400000000", "> 1000000 * 86400000000"))

# Each stay is compared with every other one of its patient; a spell starts where no earlier stay reaches.
HOSPITAL_SPELLS = f"""
WITH stays AS (
  SELECT DISTINCT encntr_id, patient_id, enc_start_dt AS s, enc_end_dt AS e, ed FROM (
    SELECT *, true AS ed FROM ({STAGE_ENCOUNTERS}) UNION ALL SELECT *, false FROM ({_INPATIENT}))
  WHERE dq_ind = 0 AND {IDENTIFIED}),
starts AS (
  SELECT DISTINCT patient_id, s FROM stays a WHERE NOT EXISTS (
    SELECT 1 FROM stays b WHERE b.patient_id = a.patient_id AND b.s < a.s AND b.e + INTERVAL 24 HOUR >= a.s))
SELECT patient_id, spell_start, max(e) AS spell_end, count(DISTINCT encntr_id) FILTER (ed) AS ed_visits,
       count(DISTINCT encntr_id) FILTER (NOT ed) AS inpatient_stays,
       coalesce(max(s) FILTER (NOT ed) >= min(s) FILTER (ed), false) AS admitted
FROM (SELECT t.*, (SELECT max(x.s) FROM starts x WHERE x.patient_id = t.patient_id AND x.s <= t.s) AS spell_start FROM stays t)
GROUP BY ALL
"""

_RAW_ENCOUNTERS, _RAW_LEGACY, _RAW_CONDITIONS = (
    sql.replace("SELECT DISTINCT", "SELECT") for sql in (STAGE_ENCOUNTERS, STAGE_LEGACY_ENCOUNTERS, STAGE_CONDITIONS))

ROW_ACCOUNTING = f"""
WITH fact AS MATERIALIZED (SELECT * FROM ({ENCOUNTER_FACT})),
main AS (SELECT coalesce(dq_reason, 'loaded') AS fate, * FROM ({_RAW_ENCOUNTERS})),
legacy AS (SELECT coalesce(dq_reason, CASE WHEN encntr_id IN (SELECT encntr_id FROM main WHERE fate = 'loaded')
                                           THEN 'superseded' END, 'loaded') AS fate, * FROM ({_RAW_LEGACY})),
onsets AS (
  SELECT CASE WHEN encntr_id IS NULL OR encntr_id NOT IN (SELECT encntr_id FROM fact) THEN 'no_ed_encounter'
              WHEN con_start_dt IS NULL OR con_start_dt > (
                SELECT max(enc_start_dt) FROM fact f WHERE f.encntr_id = c.encntr_id) THEN 'not_presenting'
              WHEN con_snomed_cd IS NULL THEN 'code_missing' ELSE 'loaded' END AS fate, *
  FROM ({_RAW_CONDITIONS}) c)
SELECT 'encounters' AS table_name, fate, count(*) AS row_count, CASE WHEN fate = 'loaded' THEN
       count(DISTINCT (encntr_id, patient_id, enc_start_dt, enc_end_dt)) ELSE 0 END AS target_rows FROM main GROUP BY fate
UNION ALL
SELECT 'encounters_schema_change_batch', fate, count(*), CASE WHEN fate = 'loaded' THEN
       count(DISTINCT (encntr_id, patient_id, enc_start_dt, enc_end_dt)) ELSE 0 END FROM legacy GROUP BY fate
UNION ALL
SELECT 'encounters', 'other_class', count(*), 0 FROM encounters
WHERE encounterclass IS DISTINCT FROM 'emergency' HAVING count(*) > 0
UNION ALL
SELECT 'encounters_schema_change_batch', 'other_class', count(*), 0 FROM encounters_schema_change_batch
WHERE encounter_type IS DISTINCT FROM 'emergency' HAVING count(*) > 0
UNION ALL
SELECT 'conditions', fate, count(*), CASE WHEN fate = 'loaded' THEN count(DISTINCT (encntr_id, con_snomed_cd)) ELSE 0 END
FROM onsets GROUP BY fate
"""


def _watched(table: str, date: str, columns: list[str]) -> str:
    day = f"CAST(coalesce({_utc(date)}, TRY_CAST(CASE WHEN length({date}) = 10 THEN {date} END AS DATE)) AS DATE)"
    return " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{c}' AS column_name, date_trunc('month', {day}) AS month, "
                              f"{c} AS value FROM {table}" for c in columns)


VALUE_DRIFT_CHECK = f"""
WITH counts AS MATERIALIZED (
  SELECT table_name, column_name, CAST(month AS DATE) AS month, value, count(*) AS n FROM (
    {_watched('encounters', 'start', ['encounterclass', 'organization', 'payer', 'reasoncode'])}
    UNION ALL {_watched('conditions', 'start', ['code'])} UNION ALL {_watched('medications', 'start', ['code', 'payer'])}
    UNION ALL {_watched('observations', 'date', ['category', 'code', 'units'])})
  WHERE month IS NOT NULL GROUP BY ALL),
months AS (SELECT table_name, column_name, month, sum(n) AS total, coalesce(sum(n) FILTER (value IS NULL), 0) AS missing
           FROM counts GROUP BY ALL),
past AS MATERIALIZED (
  SELECT m.table_name, m.column_name, m.month, c.value, sum(c.n) AS n FROM months m JOIN counts c
    ON c.table_name = m.table_name AND c.column_name = m.column_name
   AND c.month < m.month AND c.month >= m.month - INTERVAL 12 MONTH GROUP BY ALL),
past_months AS (SELECT table_name, column_name, month, sum(n) AS total FROM past GROUP BY ALL),
both_sides AS (
  SELECT coalesce(c.table_name, p.table_name) AS table_name, coalesce(c.column_name, p.column_name) AS column_name,
         coalesce(c.month, p.month) AS month, coalesce(c.value, p.value) AS value, c.n AS now, p.n AS before
  FROM counts c FULL JOIN past p ON c.table_name = p.table_name AND c.column_name = p.column_name AND c.month = p.month
   AND c.value IS NOT DISTINCT FROM p.value)
SELECT m.table_name, m.column_name, m.month, any_value(m.total)::BIGINT AS row_count, any_value(m.missing)::BIGINT AS missing,
       CASE WHEN any_value(p.total) > 0 THEN count(*) FILTER (b.value IS NOT NULL AND b.before IS NULL) END AS new_values,
       sum(abs(coalesce(b.now, 0) / m.total - coalesce(b.before, 0) / p.total)) / 2 AS drift
FROM months m JOIN both_sides b ON b.table_name = m.table_name AND b.column_name = m.column_name AND b.month = m.month
LEFT JOIN past_months p ON p.table_name = m.table_name AND p.column_name = m.column_name AND p.month = m.month
GROUP BY m.table_name, m.column_name, m.month
"""

_ALL_VALUES = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, name AS column_name, value FROM "
    f"(UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {t}) ON COLUMNS(*) INTO NAME name VALUE value)"
    for t in ("patients", "encounters", "encounters_schema_change_batch", "conditions", "medications", "observations",
              "clinical_notes"))

COLUMN_RELATIONSHIPS = f"""
WITH held AS MATERIALIZED ({_ALL_VALUES}),
sizes AS (SELECT table_name, column_name, count(*) AS value_count FROM held GROUP BY ALL)
SELECT a.table_name, a.column_name, b.table_name AS other_table, b.column_name AS other_column, s.value_count,
       count(*) AS shared_values, count(*) / s.value_count AS share
FROM held a JOIN held b ON a.value = b.value AND (a.table_name, a.column_name) <> (b.table_name, b.column_name)
JOIN sizes s ON s.table_name = a.table_name AND s.column_name = a.column_name
GROUP BY a.table_name, a.column_name, b.table_name, b.column_name, s.value_count HAVING count(*) / s.value_count >= 0.9
"""


ORACLES: dict[str, str] = {
    "stage_encounters": STAGE_ENCOUNTERS,
    "stage_legacy_encounters": STAGE_LEGACY_ENCOUNTERS,
    "stage_conditions": STAGE_CONDITIONS,
    "stage_patients": STAGE_PATIENTS,
    "clean_encounters": CLEAN_ENCOUNTERS,
    "legacy_only_encounters": LEGACY_ONLY_ENCOUNTERS,
    "quarantine_encounters": QUARANTINE_ENCOUNTERS,
    "encounter_fact": ENCOUNTER_FACT,
    "presenting_conditions": PRESENTING_CONDITIONS,
    "encounter_condition_bridge": ENCOUNTER_CONDITION_BRIDGE,
    "code_vocabulary": CODE_VOCABULARY,
    "condition_dimension": CONDITION_DIMENSION,
    "patient_dimension": PATIENT_DIMENSION,
    "labelled_encounters": LABELLED_ENCOUNTERS,
    "avg_los_by_condition": AVG_LOS_BY_CONDITION,
    "frequent_attenders": FREQUENT_ATTENDERS,
    "rolling_attenders": ROLLING_ATTENDERS,
    "inverted_interval_rate": INVERTED_INTERVAL_RATE,
    "long_stay_rate": LONG_STAY_RATE,
    "missing_rate": MISSING_RATE,
    "key_profile": KEY_PROFILE,
    "feed_overlap": FEED_OVERLAP,
    "life_date_profile": LIFE_DATE_PROFILE,
    "ssn_format_profile": SSN_FORMAT_PROFILE,
    "check_costs_not_negative": CHECK_COSTS_NOT_NEGATIVE,
    "latest_load_version": LATEST_LOAD_VERSION,
    "source_freshness_check": SOURCE_FRESHNESS_CHECK,
    "check_fact_unique": CHECK_FACT_UNIQUE,
    "check_not_future": CHECK_NOT_FUTURE,
    "timestamp_offsets": TIMESTAMP_OFFSETS,
    "shared_records": SHARED_RECORDS,
    "new_records": NEW_RECORDS,
    "conflicting_duplicates": CONFLICTING_DUPLICATES,
    "missingness_by_group": MISSINGNESS_BY_GROUP,
    "trailing_year_encounters": TRAILING_YEAR_ENCOUNTERS,
    "los_by_condition_and_year": LOS_BY_CONDITION_AND_YEAR,
    "return_visits": RETURN_VISITS,
    "return_rate_by_condition": RETURN_RATE_BY_CONDITION,
    "hourly_census": HOURLY_CENSUS,
    "standardize_descriptions": STANDARDIZE_DESCRIPTIONS,
    "attender_conditions": ATTENDER_CONDITIONS,
    "audit_snapshot": AUDIT_SNAPSHOT,
    "check_ssn_regex": CHECK_SSN_REGEX,
    "code_cardinality": CODE_CARDINALITY,
    "descriptions_per_code": DESCRIPTIONS_PER_CODE,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "namespace_ids": NAMESPACE_IDS,
    "split_address": SPLIT_ADDRESS,
    "link_records": LINK_RECORDS,
    "flagged_patients": FLAGGED_PATIENTS,
    "flagged_conditions": FLAGGED_CONDITIONS,
    "check_fact_not_null": CHECK_FACT_NOT_NULL,
    "check_start_before_end": CHECK_START_BEFORE_END,
    "check_distinct_counts_equal": CHECK_DISTINCT_COUNTS_EQUAL,
    "check_activity_advanced": CHECK_ACTIVITY_ADVANCED,
    "check_sources_not_empty": CHECK_SOURCES_NOT_EMPTY,
    "encounter_quality_assessment": ENCOUNTER_QUALITY_ASSESSMENT,
    "patient_quality_assessment": PATIENT_QUALITY_ASSESSMENT,
    "top_ambiguous_codes": TOP_AMBIGUOUS_CODES,
    "dq_example_rows": DQ_EXAMPLE_ROWS,
    "compare_feeds": COMPARE_FEEDS,
    "master_patient_clusters": MASTER_PATIENT_CLUSTERS,
    "monthly_frequent_attenders": MONTHLY_FREQUENT_ATTENDERS,
    "stage_medications": STAGE_MEDICATIONS,
    "check_condition_links_not_null": CHECK_CONDITION_LINKS_NOT_NULL,
    "hourly_census_by_condition": HOURLY_CENSUS_BY_CONDITION,
    "encounter_master_index": ENCOUNTER_MASTER_INDEX,
    "orphan_references": ORPHAN_REFERENCES,
    "daily_activity_check": DAILY_ACTIVITY_CHECK,
    "map_master_ids": MAP_MASTER_IDS,
    "medications_at_arrival": MEDICATIONS_AT_ARRIVAL,
    "hospital_spells": HOSPITAL_SPELLS,
    "row_accounting": ROW_ACCOUNTING,
    "value_drift_check": VALUE_DRIFT_CHECK,
    "column_relationships": COLUMN_RELATIONSHIPS,
}
