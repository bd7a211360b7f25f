"""Column expressions. All of them stay inside Spark's own expressions, so
they run in generated code next to the scan, in batch and streaming plans."""
from skytrail.functions.codec import decode_payload, encode_json, json_value, parse_json, stamp_time
from skytrail.functions.numbers import exact_mean, exact_mean_sql, mean_of_parts_sql, mean_parts_sql, parse_number, round_measure
from skytrail.functions.text import normalize_callsign

__all__ = [
    "decode_payload",
    "encode_json",
    "exact_mean",
    "exact_mean_sql",
    "mean_of_parts_sql",
    "mean_parts_sql",
    "normalize_callsign",
    "json_value",
    "parse_json",
    "parse_number",
    "round_measure",
    "stamp_time",
]
