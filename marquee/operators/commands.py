"""The point-of-sale request log: de-duplication, parsing, normalisation and role rules.

The log is the largest table.  Exact re-deliveries share a ``seq`` and are
dropped with one shuffle on ``seq``; client retries (same ``request_id``,
later ``seq``) stay as commands of their own and are only marked.  Every check
here is a column expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import json_fields as J
from marquee.functions.text import is_missing_text, norm_code, utrim
from marquee.schemas import COMMAND_KINDS
from marquee.sources.snapshots import write_and_read
from marquee.sources.tables import load_table, load_tables

# Kinds only an admin may send.
ADMIN_KINDS = ("upsert", "delete", "register_employee", "toggle_employee")


def distinct_commands(log: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """One row per distinct ``seq`` (rows sharing a seq are identical copies), optionally of some kinds."""
    if kinds is not None:
        log = log.filter(F.col("kind").isin(*kinds))
    return log.dropDuplicates(["seq"])


def dedupe_commands(log: DataFrame) -> DataFrame:
    """(seq, request_id, kind, ts, retry_of): copies dropped, retries pointing at the first seq of their request."""
    unique = distinct_commands(log).select("seq", "request_id", "kind", "ts")
    first = unique.groupBy("request_id").agg(F.min("seq").alias("first_seq"))
    return unique.join(first, "request_id").select(
        "seq", "request_id", "kind", "ts",
        F.when(F.col("first_seq") < F.col("seq"), F.col("first_seq")).alias("retry_of"),
    )


def payload_ok(kind: Column, items_json: Column, body: Column) -> Column:
    """False when a present basket is not a JSON array of objects, or a present body is not a JSON object."""
    basket = J.as_array(J.parse(items_json))
    basket_ok = basket.isNotNull() & J.all_objects(basket)
    body_ok = J.is_object(J.parse(body))
    return (
        F.when((kind == "sell_concessions") & items_json.isNotNull(), F.coalesce(basket_ok, F.lit(False)))
        .when(kind.isin("upsert", "register_employee") & body.isNotNull(), F.coalesce(body_ok, F.lit(False)))
        .otherwise(F.lit(True))
    )


def kind_known(kind: Column) -> Column:
    return F.coalesce(kind.isin(*COMMAND_KINDS), F.lit(False))


def read_commands(log: DataFrame) -> DataFrame:
    """Every log row (copies included) with parse_ok and kind_known flags."""
    return log.select(
        "*",
        payload_ok(F.col("kind"), F.col("items_json"), F.col("body")).alias("parse_ok"),
        kind_known(F.col("kind")).alias("kind_known"),
    )


def quarantine(flagged: DataFrame, log_columns: list[str]) -> DataFrame:
    """The malformed rows of :func:`read_commands`, unchanged."""
    return flagged.filter(~F.col("parse_ok") | ~F.col("kind_known")).select(*log_columns)


def authorize(commands: DataFrame, employees: DataFrame, actor: str = "actor_id") -> DataFrame:
    """Add ``auth_reason``: UNAUTHENTICATED, INACTIVE_ACTOR, FORBIDDEN or NULL.

    Cashiers sell, cancel, click seats and edit carts; admins may also change
    the catalogue and staff.  Unknown kinds are forbidden to everyone.
    """
    staff = employees.select(F.col("employee_id").alias("_actor"), F.col("role").alias("_role"),
                             F.col("active").alias("_active"))
    joined = commands.join(staff, F.col(actor) == F.col("_actor"), "left")
    reason = (
        F.when(F.col("_actor").isNull(), F.lit("UNAUTHENTICATED"))
        .when(~F.coalesce(F.col("_active"), F.lit(False)), F.lit("INACTIVE_ACTOR"))
        .when(~kind_known(F.col("kind")), F.lit("FORBIDDEN"))
        .when(F.col("kind").isin(*ADMIN_KINDS) & (F.coalesce(F.col("_role"), F.lit("")) != "admin"),
              F.lit("FORBIDDEN"))
    )
    return joined.withColumn("auth_reason", reason).withColumn(
        "actor_is_admin", F.coalesce(F.col("_role") == "admin", F.lit(False))).drop("_actor", "_role", "_active")


def authorize_commands(log: DataFrame, employees: DataFrame) -> DataFrame:
    return authorize(distinct_commands(log), employees).select("seq", "kind", F.col("auth_reason").alias("reason"))


def normalize_text(log: DataFrame) -> DataFrame:
    """Trimmed buyers, trimmed upper-cased codes, and registration usernames trimmed with case kept."""
    cmds = distinct_commands(log)
    body = J.parse(F.col("body"))
    username = F.when(
        (F.col("kind") == "register_employee") & F.coalesce(J.is_object(body), F.lit(False)),
        utrim(J.as_text(J.field(body, "username"))),
    )
    promo = norm_code(F.col("promo_code"))
    return cmds.select(
        "seq",
        utrim(F.col("buyer")).alias("buyer"),
        F.when(promo == "", F.lit(None).cast("string")).otherwise(promo).alias("promo_code"),
        norm_code(F.col("code")).alias("code"),
        username.alias("username"),
    )


def missing_sale_fields(show_id: Column, seat_ids: Column, buyer: Column) -> Column:
    return (show_id.isNull() | (show_id == 0) | seat_ids.isNull() | (F.size(seat_ids) == 0)
            | is_missing_text(buyer))


def basket_state(items_json: Column) -> Column:
    """'BAD_JSON' for a present basket that is not a JSON array, 'EMPTY' for NULL or [], else NULL."""
    arr = J.as_array(J.parse(items_json))
    return (
        F.when(items_json.isNull(), F.lit("EMPTY"))
        .when(arr.isNull(), F.lit("BAD_JSON"))
        .when(F.size(arr) == 0, F.lit("EMPTY"))
    )


def check_required(log: DataFrame) -> DataFrame:
    """MISSING_FIELD or BAD_JSON for sale, cancellation and concession requests lacking what they need."""
    cmds = distinct_commands(log, ("sell_tickets", "cancel_ticket", "sell_concessions"))
    kind = F.col("kind")
    basket = basket_state(F.col("items_json"))
    reason = (
        F.when((kind == "sell_tickets") & missing_sale_fields(F.col("show_id"), F.col("seat_ids"), F.col("buyer")),
               F.lit("MISSING_FIELD"))
        .when((kind == "cancel_ticket") & is_missing_text(F.col("code")), F.lit("MISSING_FIELD"))
        .when((kind == "sell_concessions") & (basket == "BAD_JSON"), F.lit("BAD_JSON"))
        .when((kind == "sell_concessions") & (is_missing_text(F.col("buyer")) | (basket == "EMPTY")),
              F.lit("MISSING_FIELD"))
    )
    return cmds.select("seq", "kind", reason.alias("reason"))


# Typed body fields per entity: (field, kind of value).  Kinds: id, int, money, date, time, bool, text.
BODY_FIELDS = {
    "movies": [("movie_id", "id"), ("title", "text"), ("duration_min", "int"), ("genre", "text"),
               ("synopsis", "text"), ("image_url", "text")],
    "shows": [("show_id", "id"), ("movie_id", "id"), ("room_id", "id"), ("show_date", "date"),
              ("show_time", "time")],
    "promotions": [("promo_id", "id"), ("code", "text"), ("description", "text"), ("kind", "text"),
                   ("amount", "money"), ("start_date", "date"), ("end_date", "date"), ("active", "bool")],
    "products": [("product_id", "id"), ("name", "text"), ("price", "money"), ("image_url", "text")],
    "employees": [("username", "text"), ("name", "text"), ("role", "text")],
}

TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def castable(v: Column, value_kind: str) -> Column:
    """Whether a present, non-null JSON value can be cast to the column's type."""
    t = J.json_type(v)
    text = J.as_text(v)
    if value_kind in ("id", "int"):
        return J.leading_integer(v).isNotNull()
    if value_kind == "money":
        return J.leading_number(v, "decimal(20,2)").isNotNull()
    if value_kind == "date":
        return (t == "STRING") & text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    if value_kind == "time":
        return (t == "STRING") & text.rlike(TIME_PATTERN)
    if value_kind == "bool":
        return t == "BOOLEAN"
    return t == "STRING"


def conform_changes(log: DataFrame) -> DataFrame:
    """(seq, entity, field, raw) for every present body field whose JSON value cannot be cast.

    One pass over the request log: each row builds the list of its bad fields
    for its own entity, and a single explode emits them.
    """
    cmds = distinct_commands(log, ("upsert", "register_employee")).select(
        "seq", "entity", "body", J.parse(F.col("body")).alias("v"))
    is_obj = F.coalesce(J.is_object(F.col("v")), F.lit(False))
    checks = []
    for entity, fields in BODY_FIELDS.items():
        for name, value_kind in fields:
            fv = J.field(F.col("v"), name)
            bad = ((F.col("entity") == entity) & is_obj & fv.isNotNull() & ~F.is_variant_null(fv)
                   & ~F.coalesce(castable(fv, value_kind), F.lit(False)))
            checks.append(F.when(bad, F.struct(F.lit(name).alias("field"), J.as_text(fv).alias("raw"))))
    whole = F.when(F.col("body").isNotNull() & ~is_obj,
                   F.struct(F.lit("*").alias("field"), F.col("body").alias("raw")))
    bad_fields = F.array_compact(F.array(whole, *checks))
    return cmds.select("seq", "entity", F.explode(bad_fields).alias("bad")).select(
        "seq", "entity", F.col("bad.field").alias("field"), F.col("bad.raw").alias("raw"))


def dedupe_commands_job(spark: SparkSession, source: str) -> DataFrame:
    """De-duplicate the log and write the command table."""
    out = dedupe_commands(load_table(spark, source, "pos_commands"))
    return write_and_read(spark, out, "commands", "deduped-commands")


def read_commands_job(spark: SparkSession, source: str) -> DataFrame:
    """Flag malformed log rows, write them unchanged to a quarantine table, return the flags."""
    log = load_table(spark, source, "pos_commands", verify=True)
    flagged = read_commands(log)
    write_and_read(spark, quarantine(flagged, log.columns), "pos_commands", "quarantine")
    return flagged.select("seq", "request_id", "kind", "parse_ok", "kind_known")


def authorize_commands_job(spark: SparkSession, source: str) -> DataFrame:
    return authorize_commands(*load_tables(spark, source, "pos_commands", "employees"))


def normalize_text_job(spark: SparkSession, source: str) -> DataFrame:
    return normalize_text(load_table(spark, source, "pos_commands"))


def check_required_job(spark: SparkSession, source: str) -> DataFrame:
    return check_required(load_table(spark, source, "pos_commands"))


def conform_changes_job(spark: SparkSession, source: str) -> DataFrame:
    return conform_changes(load_table(spark, source, "pos_commands"))


DEDUPE_COMMANDS_SQL = """
WITH u AS (SELECT DISTINCT seq, request_id, kind, ts FROM pos_commands)
SELECT seq, request_id, kind, ts,
       CASE WHEN min(seq) OVER (PARTITION BY request_id) < seq THEN min(seq) OVER (PARTITION BY request_id) END AS retry_of
FROM u
"""

AUTHORIZE_COMMANDS_SQL = """
WITH u AS (SELECT DISTINCT seq, kind, actor_id FROM pos_commands)
SELECT u.seq, u.kind,
  CASE WHEN e.employee_id IS NULL THEN 'UNAUTHENTICATED'
       WHEN NOT e.active THEN 'INACTIVE_ACTOR'
       WHEN u.kind IS NULL OR u.kind NOT IN ('seat_click','cart_event','sell_tickets','sell_concessions','cancel_ticket',
                                             'upsert','delete','register_employee','toggle_employee') THEN 'FORBIDDEN'
       WHEN u.kind IN ('upsert','delete','register_employee','toggle_employee') AND e.role <> 'admin' THEN 'FORBIDDEN'
  END AS reason
FROM u LEFT JOIN employees e ON e.employee_id = u.actor_id
"""

CHECK_REQUIRED_SQL = """
WITH u AS (SELECT DISTINCT ON (seq) * FROM pos_commands
           WHERE kind IN ('sell_tickets', 'cancel_ticket', 'sell_concessions')),
j AS (SELECT *, CASE WHEN items_json IS NULL THEN NULL WHEN json_valid(items_json) THEN json_type(items_json::JSON) END AS jt
      FROM u)
SELECT seq, kind,
  CASE WHEN kind = 'sell_tickets' AND (show_id IS NULL OR show_id = 0 OR seat_ids IS NULL OR len(seat_ids) = 0
                                       OR buyer IS NULL OR buyer = '') THEN 'MISSING_FIELD'
       WHEN kind = 'cancel_ticket' AND (code IS NULL OR code = '') THEN 'MISSING_FIELD'
       WHEN kind = 'sell_concessions' AND items_json IS NOT NULL AND coalesce(jt, '') <> 'ARRAY' THEN 'BAD_JSON'
       WHEN kind = 'sell_concessions' AND (buyer IS NULL OR buyer = '' OR items_json IS NULL
                                           OR json_array_length(items_json::JSON) = 0) THEN 'MISSING_FIELD'
  END AS reason
FROM j
"""
