"""Validation of scoring requests: JSON payloads carrying account features.

Payloads are parsed once into Spark's VARIANT type; field presence and JSON
types are read from it with JVM-side expressions, so validation is a
stateless projection that runs the same way on a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.schemas import MODEL_FEATURES

END_OF_PAYLOAD = "end of payload"
NUMERIC_JSON_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """JSON type of a payload field: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID (null)...; NULL if absent."""
    return F.schema_of_variant(_field(v, name))


def _is_number(t: Column) -> Column:
    return t.isin(list(NUMERIC_JSON_TYPES)) | t.startswith("DECIMAL")


def feature_value(v: Column, name: str) -> Column:
    """The feature as a double when it is a JSON number, else NULL."""
    return F.when(_is_number(_json_type(v, name)), F.try_variant_get(v, f"$.{name}", "double"))


def validate_requests(requests: DataFrame, payload: str = "payload", features=MODEL_FEATURES) -> DataFrame:
    """Adds account_id, valid and reason (first failed rule) to every request row.

    Rules, in order: the payload must be a JSON object ('malformed'); it must
    carry a non-blank string account_id ('missing_account_id'); every feature
    present and not null must be a JSON number >= 0 ('bad_feature:NAME' for
    the first that is not).  Missing or null features and unknown fields are
    allowed.  Also adds ``_v``, the parsed payload, for feature extraction.
    """
    # The parser stops after the first value; the marker behind it shows that nothing else followed.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(f',"{END_OF_PAYLOAD}"]')))
    parsed = requests.withColumn("_w", wrapped).withColumn("_v", F.try_variant_get("_w", "$[0]", "variant"))
    v = F.col("_v")
    whole = F.try_variant_get("_w", "$[1]", "string") == END_OF_PAYLOAD
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & whole, F.lit(False))
    acc_type = _json_type(v, "account_id")
    acc = F.when(acc_type == "STRING", F.try_variant_get(v, "$.account_id", "string"))
    missing_account = acc.isNull() | (F.regexp_replace(acc, r"^\s+|\s+$", "") == "")
    rules = [F.when(~is_object, F.lit("malformed")), F.when(missing_account, F.lit("missing_account_id"))]
    for name in features:
        t = _json_type(v, name)
        present = t.isNotNull() & (t != "VOID")
        bad = present & ~(_is_number(t) & (F.try_variant_get(v, f"$.{name}", "double") >= 0))
        rules.append(F.when(bad, F.lit(f"bad_feature:{name}")))
    reason = F.coalesce(*rules)
    return parsed.withColumns({"account_id": acc, "reason": reason}).withColumn("valid", F.col("reason").isNull()).drop("_w")


def request_features(validated: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Adds each model feature as a double column read from the parsed payload (NULL when absent)."""
    return validated.withColumns({name: feature_value(F.col("_v"), name) for name in features})


def first_deliveries(requests: DataFrame) -> DataFrame:
    """The earliest delivery of every request_id (later deliveries repeat the payload)."""
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct("received_at", "payload"), F.col("received_at")).alias("_r")
    )
    return first.select("request_id", "_r.received_at", "_r.payload")


def request_validation(requests: DataFrame) -> DataFrame:
    """Validity and rejection reason of every distinct request, judged on its first delivery."""
    checked = validate_requests(first_deliveries(requests))
    return checked.select("request_id", "received_at", "account_id", "valid", "reason")


def _request_validation_sql(features=MODEL_FEATURES) -> str:
    def bad(name: str) -> str:
        t = f"json_type(payload, '$.{name}')"
        return (
            f"WHEN {t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND CAST(json_extract(payload, '$.{name}') AS DOUBLE) >= 0) THEN 'bad_feature:{name}'"
        )

    acc = "CASE WHEN json_type(payload, '$.account_id') = 'VARCHAR' THEN json_extract_string(payload, '$.account_id') END"
    rules = "\n         ".join(bad(n) for n in features)
    return f"""
WITH f AS (
  SELECT request_id, min(received_at) AS received_at, arg_min(payload, received_at) AS payload
  FROM score_requests GROUP BY request_id
), j AS (
  SELECT request_id, received_at, coalesce(json_valid(payload), false) AS ok,
         CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE '{{}}' END AS payload
  FROM f
), o AS (
  SELECT *, ok AND json_type(payload) = 'OBJECT' AS obj FROM j
), r AS (
  SELECT request_id, received_at, CASE WHEN obj THEN {acc} END AS account_id,
    CASE WHEN NOT obj THEN 'malformed'
         WHEN coalesce(trim({acc}, ' \t\n\r'), '') = '' THEN 'missing_account_id'
         {rules}
    END AS reason
  FROM o
)
SELECT request_id, received_at, account_id, reason IS NULL AS valid, reason FROM r
"""


# Reference SQL of request validation, used by the tests.
REQUEST_VALIDATION_SQL = _request_validation_sql()
