"""User-directory payloads: validate JSON bodies, flatten every user, load new users keyed by email.

Runs as a task after the payloads are fetched::

    python -m tessera.plans.users --payloads <parquet> --target <parquet folder> --quarantine <folder>

Per email the first candidate (by fetch time, payload id, position in the results list) wins.  That choice
is one grouped ``min_by`` aggregate, computed partially per task, so a person recurring across many
payloads does not gather in one task.  Passwords are never selected.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import name_code
from tessera.session import checkpoint_root
from tessera.sources.tables import read_if_exists, read_table

# The user fields that are loaded; everything else in a payload (passwords included) is ignored.
USER_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StructType([T.StructField("first", T.StringType()),
                                        T.StructField("last", T.StringType())])),
    T.StructField("location", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("login", T.StructType([T.StructField("username", T.StringType())])),
])
PAYLOAD_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(USER_SCHEMA))])

USER_COLUMNS = ["email", "first_name", "last_name", "country", "username", "payload_id", "fetched_at"]


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``problem``: null for a good payload, else why it is set apart."""
    v = F.try_parse_json(F.col("body"))
    results = F.variant_get(v, "$.results", "variant")
    problem = (
        F.when(F.col("body").isNull(), "null body")
        .when(v.isNull(), "invalid json")
        .when(results.isNull() | ~F.schema_of_variant(results).startswith("ARRAY"), "no results array")
    )
    return payloads.withColumn("problem", problem)


def candidate_users(good: DataFrame) -> DataFrame:
    """One row per user in a good payload, with its position and normalised email."""
    parsed = good.select("payload_id", "fetched_at",
                         F.from_json("body", PAYLOAD_SCHEMA).alias("p"))
    users = parsed.select("payload_id", "fetched_at", F.posexplode("p.results").alias("pos", "u"))
    return users.select(
        F.lower(F.trim(F.col("u.email"))).alias("email"),
        F.col("u.name.first").alias("first_name"),
        F.col("u.name.last").alias("last_name"),
        F.col("u.location.country").alias("country"),
        F.col("u.login.username").alias("username"),
        "payload_id", "fetched_at", "pos",
    )


def load_users(payloads: DataFrame, target: DataFrame | None = None) -> dict[str, DataFrame]:
    """Returns ``new_users`` (not yet in ``target``), ``bad_payloads`` and ``rejected_users``."""
    checked = validate_payloads(payloads)
    bad = checked.where(F.col("problem").isNotNull()).select("payload_id", "fetched_at", "body", "problem")
    cands = candidate_users(checked.where(F.col("problem").isNull()))
    has_email = F.col("email").isNotNull() & (F.col("email") != "")
    rejected = cands.where(~has_email).withColumn("problem", F.lit("missing email"))
    order = F.struct("fetched_at", "payload_id", "pos")
    first = (
        cands.where(has_email)
        .groupBy("email")
        .agg(F.min_by(F.struct(*USER_COLUMNS[1:]), order).alias("u"))
        .select("email", "u.*")
    )
    if target is not None:
        first = first.join(target.select("email"), "email", "left_anti")
    return {"new_users": first.select(*USER_COLUMNS), "bad_payloads": bad, "rejected_users": rejected}


def append_new_users(spark: SparkSession, payloads: DataFrame, target_path: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """Append only new emails to the Parquet table at ``target_path``; quarantine the rest."""
    out = load_users(payloads, read_if_exists(spark, target_path))
    out["new_users"].write.mode("append").parquet(target_path)
    if quarantine_path:
        out["bad_payloads"].write.mode("append").parquet(f"{quarantine_path}/payloads")
        out["rejected_users"].write.mode("append").parquet(f"{quarantine_path}/users")
    return out["new_users"]


def user_payload_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load users into a new table, with unusable payloads and users in quarantine, and read the table."""
    root = f"{checkpoint_root(spark)}/tessera/users/{uuid.uuid4().hex}"
    append_new_users(spark, read_table(spark, folder, "user_payloads"), f"{root}/users", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/users")


def user_name_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short code per loaded user: last five characters of the first name, '--', first two."""
    users = user_payload_load(spark, folder)
    return users.select("email", "first_name", name_code("first_name").alias("name_code"))


def main(argv: list[str] | None = None) -> None:
    from tessera.session import build_session

    ap = argparse.ArgumentParser(description="Load new users from fetched user-directory payloads.")
    ap.add_argument("--payloads", required=True, help="Parquet table of fetched payloads")
    ap.add_argument("--target", required=True, help="Parquet folder of loaded users (appended)")
    ap.add_argument("--quarantine", default=None, help="folder for bad payloads and rejected users")
    args = ap.parse_args(argv)
    spark = build_session("load-users")
    n = append_new_users(spark, spark.read.parquet(args.payloads), args.target, args.quarantine)
    print(f"loaded into {args.target}: schema {n.schema.simpleString()}")


if __name__ == "__main__":
    main()


# --- the same results as DuckDB SQL, used by the tests -----------------------------------------

USER_PAYLOAD_LOAD_SQL = """
WITH good AS (
  SELECT payload_id, fetched_at, CAST(body AS JSON) AS j FROM user_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON), '$.results') = 'ARRAY'),
u AS (
  SELECT payload_id, fetched_at, i AS pos, json_extract(j, '$.results[' || i || ']') AS r
  FROM good, range(CAST(json_array_length(j, '$.results') AS BIGINT)) t(i)),
c AS (
  SELECT lower(trim(json_extract_string(r, '$.email'))) AS email,
         json_extract_string(r, '$.name.first') AS first_name, json_extract_string(r, '$.name.last') AS last_name,
         json_extract_string(r, '$.location.country') AS country, json_extract_string(r, '$.login.username') AS username,
         payload_id, fetched_at, pos
  FROM u),
r AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY fetched_at, payload_id, pos) AS rn
      FROM c WHERE email IS NOT NULL AND email <> '')
SELECT email, first_name, last_name, country, username, payload_id, fetched_at FROM r WHERE rn = 1
"""

USER_NAME_CODES_SQL = "WITH l AS (" + USER_PAYLOAD_LOAD_SQL + """)
SELECT email, first_name,
       CASE WHEN first_name IS NULL THEN NULL
            ELSE (CASE WHEN length(first_name) <= 5 THEN first_name ELSE right(first_name, 5) END)
                 || '--' || left(first_name, 2) END AS name_code
FROM l
"""
