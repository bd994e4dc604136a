"""Record-level hashes and fingerprints."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

FIELD_SEPARATOR = "||"

FINGERPRINT_COLUMNS = ("_fingerprint_1", "_fingerprint_2")


def record_hash(column_types: Mapping[str, str]) -> Column:
    """Return the hex SHA-256 of the non-null values joined by '||'. `column_types` maps column names to types.

    Nulls are skipped, so moving a value to an adjacent null column does not change the hash.
    Use `fingerprint` where equal hashes must mean equal records.
    """
    values_sql = ", ".join(
        _canonical_string_sql(name, data_type)
        for name, data_type in column_types.items()
    )
    return expr(f"sha2(concat_ws('{FIELD_SEPARATOR}', {values_sql}), 256)")


def fingerprint(columns: Iterable[str]) -> dict[str, Column]:
    """Return the two `FINGERPRINT_COLUMNS`: a null-aware 128-bit hash to shuffle in place of the full record."""
    fields_sql = ", ".join(f"isnull({name}), {name}" for name in columns)
    return {
        hash_col: expr(f"xxhash64({seed}, {fields_sql})")
        for seed, hash_col in enumerate(FINGERPRINT_COLUMNS)
    }


def _canonical_string_sql(name: str, data_type: str) -> str:
    """Build SQL that converts a column to its canonical string form.

    Persisted hashes must not depend on the session time zone or the Java version.
    """
    if data_type == "timestamp":
        return f"string(timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    if data_type == "double":
        has_exponent = f"abs({name}) >= 1e7 AND abs({name}) < double('inf') OR abs({name}) < 1e-3 AND {name} != 0"
        return f"if({has_exponent}, {_shortest_round_trip_sql(name)}, string({name}))"
    return f"string({name})"


def _shortest_round_trip_sql(name: str) -> str:
    """Build SQL that formats a double in scientific notation, using the first precision that round-trips.

    Java versions before 19 emit extra digits for some doubles in scientific notation.
    """
    candidates = [
        f"format_string('%.{precision}E', {name})" for precision in (14, 15, 16)
    ]
    cases = " ".join(
        f"WHEN double({candidate}) = {name} THEN {candidate}"
        for candidate in candidates
    )
    return f"regexp_replace(CASE {cases} END, '([.][0-9]+?)0*E[+]?(-?)0*', '$1E$2')"
